"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a new policy (a named, versioned choice
of rules) or an ablation study reads a few numbers per document and never the
texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.words import covered, hash_windows, hash_words, repeated, split_words, text_slices
from cadenza.session import ship_package

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails``, a condition on the measurements, holds."""

    name: str
    fails: str


#: The position of a rule is its bit in every stored ledger: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("mostly_capitals", "2 * n_capitals > n_letters"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)

#: Policies by version; a document is kept if it fails none of the policy's rules.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "mostly_capitals", "repeated_lines"),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(97, 123))
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80
_CHARACTERS[[9, 10, 11, 12, 13, 32]] = False


def _counts(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _measure(batches):
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        phrases = hash_windows(hash_words(words), WINDOW)
        repeats, lines, duplicates = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
        for row, (a, b) in enumerate(words.rows()):
            found = repeated(phrases[a : max(a, b - WINDOW + 1)])
            repeats[row] = covered(found, WINDOW, b - a).sum() if len(found) else 0
            written = [line for line in words.text(row).split(b"\n") if line.strip()]
            lines[row], duplicates[row] = len(written), len(written) - len(set(written))
        by_byte = {name: _counts(table[words.data], words.offsets) for name, table in (
            ("word_chars", _CHARACTERS), ("n_symbols", _SYMBOLS), ("n_letters", _LETTERS), ("n_capitals", _CAPITALS))}
        columns = by_byte | {"n_words": np.diff(words.first), "n_dup_lines": duplicates, "n_repeat_words": repeats, "n_lines": lines}
        yield pa.RecordBatch.from_arrays(
            [pc.cast(batch.column("doc_id"), pa.int64()), *(pa.array(columns[name], pa.int64()) for name in MEASURES)], ["doc_id", *MEASURES]
        )


def rule_bits(names: tuple[str, ...]) -> int:
    """The bit mask of the named rules."""
    known = [rule.name for rule in RULES]
    return sum(1 << known.index(name) for name in names)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Evaluate every rule on every document: ``doc_id``, the measurements and ``failures``, a long with one bit per failed rule.

    A null or empty text has no words and fails ``few_words``.  Repeated rows
    are measured each on its own; columns other than ``doc_id`` and ``text``
    are not read.  Ten thousand times the data needs ten thousand times the
    tasks and nothing else: there is no shuffle.
    """
    ship_package(docs.sparkSession)
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    failures = sum((F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES)), F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: one row per rule with ``failing`` documents, and ``only_this``, those that the policy would keep without the rule.

    One pass over the ledger with partial sums; an empty ledger gives zeros.
    """
    mask, names = rule_bits(POLICIES[policy]), POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    sums = []
    for name in names:
        bit = F.lit(rule_bits((name,)))
        sums += [F.count_if(failed.bitwiseAND(bit) != 0).alias(f"{name}_any"), F.count_if(failed == bit).alias(f"{name}_only")]
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(f"{n}_any").alias("failing"), F.col(f"{n}_only").alias("only_this")) for n in names)))
    return ledger.agg(*sums).select(rows.alias("r")).select("r.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table by the current policy: its measurements, ``base_failed``, and whether it is ``kept``."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures",
    )
