"""Removal of passages that an earlier document already holds, by looking up every run of words.

The reference is the set of all runs of ``WINDOW`` words, each with the smallest id of a document that holds it.
Documents are dealt to piles.  A pile asks for each distinct run once, however many of its documents hold it, and names
the first of them.  Index blocks, chosen by a hash, answer with one bit per run: whether another pile has an
earlier holder.  So what travels grows with the distinct runs of each pile, and no task has to hold the corpus.
Known runs that begin at neighbouring words form one duplicate span, a factor.  Its runs may come from different
documents, so no single document need hold the whole factor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.blocks import block_of, from_planes, planes
from cadenza.llm.words import Words, covered, hash_windows, hash_words, mix, split_words
from cadenza.session import ship_package

WINDOW = 13
#: Words of the shorter runs that choose a run's index block; no more than the window.
PART = 4
#: Bytes of text whose runs share one index block, about, and of the texts in one pile, at most on average.
BLOCK_BYTES = 24 << 20
PILE_BYTES = 8 << 20


def least_part(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words, the least hash of the shorter runs in it.

    Runs that overlap mostly agree on it, so those of one passage meet in few index blocks.
    """
    parts = hash_windows(hashes, PART)
    n = max(0, len(hashes) - window + 1)
    least = parts[:n].copy()
    for j in range(1, window - PART + 1):
        np.minimum(least, parts[j : j + n], out=least)
    return mix(least)


@dataclass
class Runs:
    """The runs of a pile: where each begins, whose it is, and its number among the distinct ones.

    Distinct runs are in the order of their blocks and hashes, which does not depend on the order of the texts.
    """

    words: Words
    starts: np.ndarray
    docs: np.ndarray
    number: np.ndarray
    keys: np.ndarray
    blocks: np.ndarray
    first: np.ndarray


def pile_runs(table: pa.Table, window: int, blocks: int) -> Runs:
    """Find the runs of all texts with a ``doc_id``, and the smallest id that holds each of them in this pile."""
    words = split_words(table.column("text").combine_chunks())
    hashes, ids = hash_words(words), table.column("doc_id")
    row = np.repeat(np.arange(table.num_rows), np.diff(words.first))
    named = ids.is_valid().to_numpy()
    inside = row[: max(0, len(row) - window + 1)]
    starts = np.flatnonzero((inside == row[window - 1 :]) & named[inside])
    docs = ids.fill_null(0).to_numpy()[row[starts]]
    runs, places = hash_windows(hashes, window)[starts], block_of(least_part(hashes, window)[starts], blocks)
    order = np.lexsort((runs, places))
    runs, places = runs[order], places[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (places[1:] != places[:-1])
    number = np.empty(len(runs), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(docs[order], np.flatnonzero(new)) if len(runs) else docs
    return Runs(words, starts, docs, number, runs[new], places[new], first)


def _ask(window: int, blocks: int):
    """One question for each index block that a pile has runs in."""
    def ask(table: pa.Table) -> pa.Table:
        runs = pile_runs(table, window, blocks)
        heads = np.flatnonzero(np.append(True, runs.blocks[1:] != runs.blocks[:-1])) if len(runs.keys) else np.zeros(0, np.int64)
        parts = list(zip(heads.tolist(), [*heads[1:].tolist(), len(runs.keys)]))
        return pa.table({
            "block": pa.array(runs.blocks[heads], pa.int32()),
            "pile": pa.array([table.column("pile")[0].as_py()] * len(parts), pa.int64()),
            "keys": pa.array([planes(runs.keys[i:j]) for i, j in parts], pa.binary()),
            "first": pa.array([planes(runs.first[i:j]) for i, j in parts], pa.binary()),
        })

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For every run that a pile asked for, a bit: whether a document of another pile with a smaller id has it."""
    keys = [from_planes(k, np.uint64) for k in table.column("keys")]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    runs, docs = np.concatenate(keys), np.concatenate([from_planes(f, np.int64) for f in table.column("first")])
    order = np.argsort(runs)
    runs, docs = runs[order], docs[order]
    heads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    known = np.empty(len(runs), dtype=bool)
    known[order] = docs > np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(runs))))
    bits = [np.packbits(part).tobytes() for part in np.split(known, edges)]
    return pa.table([table.column("pile"), table.column("block"), pa.array(bits, pa.binary())], ["pile", "block", "known"])


def _parse(window: int, blocks: int):
    """Cut each document of a pile into factors and keep what none of them covers."""
    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = pile_runs(table, window, blocks)
        known = np.zeros(len(runs.keys), dtype=bool)
        for block, bits in zip(answers.column("block").to_pylist(), answers.column("known")):
            i, j = np.searchsorted(runs.blocks, [block, block + 1])
            known[i:j] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=j - i)
        found = runs.starts[known[runs.number] | (runs.first[runs.number] < runs.docs)]
        gone = covered(found, window, len(runs.words.starts))
        removed, kept, factors = [], [], []
        for row, (a, b) in enumerate(runs.words.rows()):
            i, j = np.searchsorted(found, [a, b])
            starts, text = found[i:j] - a, runs.words.text(row).split()
            breaks = np.flatnonzero(np.diff(starts) > 1)
            ends = zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist()) if i < j else ()
            factors.append([{"start": first, "length": last - first + window} for first, last in ends])
            removed.append(int(gone[a:b].sum()) if i < j else 0)
            kept.append(b" ".join([w for w, g in zip(text, gone[a:b].tolist()) if not g] if i < j else text).decode())
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": pa.array(np.diff(runs.words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.string()), "factors": pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
        })

    return parse


def remove_known_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also stands in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left, joined by single spaces) and ``factors``,
    the duplicate spans as first word and length.  Runs are judged on the documents as they are given, not on what is left of them.
    A null or empty text has no words; repeated rows of one document do not count as earlier; rows without a ``doc_id``
    are neither indexed nor changed.  Other columns are not read.

    There are as many piles and index blocks as the text needs, so memory per task stays the same at any size but for
    the longest text.  A passage that very many documents share reaches its block once per pile.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    piles = max(math.ceil(size / PILE_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Piles follow from the rows alone: a task that runs again asks the same questions in the same order.
    dealt = texts.withColumn("pile", F.pmod(F.xxhash64("doc_id", "text"), F.lit(piles).cast("long"))).groupBy("pile")
    asked = dealt.applyInArrow(_ask(window, blocks), "block int, pile long, keys binary, first binary")
    answers = asked.groupBy("block").applyInArrow(_answer, "pile long, block int, known binary")
    columns = "doc_id long, n_words long, n_removed long, kept_text string, factors array<struct<start:int,length:int>>"
    return dealt.cogroup(answers.groupBy("pile")).applyInArrow(_parse(window, blocks), columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a digest of what is left."""
    left = remove_known_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "factors")
