"""Byte-pair encoding with an automaton compiled from the merge list.

The merges are compiled once.  At first the automaton accepts every sequence
of single bytes: each state has an arc for each byte.  Each merge of ``a`` and
``b`` then adds one gadget: the state behind ``a`` loses its arc ``b``, and
every state with an arc ``a`` gains an arc ``ab``, which leads where ``b`` led.
After the last merge exactly one path spells any given word, and its arc
labels are the word's tokens.  Copying 50,000 states of up to 50,000 arcs is out
of the question, so a gadget is stored as the one arc it removes and the time it does
so; whether an arc is left is replayed when it is first asked for.

Texts are cut into words by the vocabulary's split pattern first, words repeat
a lot, and each worker keeps the tokens of words it has seen.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.llm.words import text_slices
from cadenza.session import ship_package

#: How byte-level vocabularies cut a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words a worker remembers before it starts afresh.
REMEMBERED = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """The compiled merges: ``encode`` follows arcs, ``decode`` emits their labels."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = _byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in vocabulary if token not in special}
        self.labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        self.arcs: dict[bytes, int] = {}
        for token, label in spelled.items():
            self.labels[vocabulary[token]] = label
            self.arcs[label] = vocabulary[token]
        for token, at in special.items():
            self.labels[at] = token.encode()
        for label in list(self.arcs):
            for end in range(1, len(label)):
                self.arcs.setdefault(label[:end], -1)
        self.special = special
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(merges):
            left, right, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.removed.setdefault((left, right), time)
            if both not in self.parts:
                self.parts[both], self.made[both] = (left, right), time
        self.start()

    def start(self) -> None:
        """Forget every word and arc looked up so far."""
        self.open: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("open", "words", "split", "marks")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.start()

    def has_arc(self, before: int, token: int) -> bool:
        """Whether the state behind ``before`` still has the arc ``token`` after the last merge.

        The state behind a merged token began as that of its right part, and the arc
        began as that of its left part.  So the arc is gone if some merge joined a
        right part of ``before`` with a left part of ``token`` while both were whole.
        """
        left, left_until = before, len(self.removed) + 1
        while True:
            right, right_until = token, len(self.removed) + 1
            while True:
                time = self.removed.get((left, right))
                if time is not None and time < left_until and time <= right_until:
                    return False
                if right not in self.parts:
                    break
                right, right_until = self.parts[right][0], self.made[right]
            if left not in self.parts:
                return True
            left, left_until = self.parts[left][1], self.made[left]

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``."""
        arcs, known, n = self.arcs, self.open, len(word)
        if (whole := arcs.get(word, -1)) >= 0:
            return [whole]
        last, begins = [-1] * (n + 1), [0] * (n + 1)
        for i in range(n):
            before = last[i]
            for j in range(i + 1, n + 1):
                token = arcs.get(word[i:j])
                if token is None:
                    break
                if token < 0 or last[j] >= 0:
                    continue
                if i:
                    open_ = known.get((before, token))
                    if open_ is None:
                        open_ = known[before, token] = self.has_arc(before, token)
                    if not open_:
                        continue
                last[j], begins[j] = token, i
        out, at = [], n
        while at:
            out.append(last[at])
            at = begins[at]
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        known, out = self.words, []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for word in self.split.findall(part):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = np.array(self.path(word.encode()), dtype="<u4").tobytes()
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text that the arc labels spell; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def load_automaton(path: str) -> Automaton:
    """Compile the merges of a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in saved["model"]["merges"]]
    return Automaton(saved["model"]["vocab"], merges, {t["content"]: t["id"] for t in saved["added_tokens"]})


def encode_texts(docs: DataFrame, automaton: Automaton, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``token_ids``, an array of ints, and the columns named in ``keep``.

    A null or empty text has no tokens.  Repeated rows give repeated results;
    other columns are not read.  The automaton is broadcast: its size is that
    of the vocabulary, whatever the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(automaton)

    def encode(batches):
        machine = shared.value
        for batch in text_slices(batches):
            ids = [machine.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, *map(batch.column, keep)], ["doc_id", "token_ids", *keep])

    read = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    encoded = [read.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType())), *(read.schema[c] for c in keep)]
    return read.mapInArrow(encode, StructType(encoded))


def decode_tokens(encoded: DataFrame, automaton: Automaton) -> DataFrame:
    """Turn ``token_ids`` back into ``text``; the ids stay beside it as ``packed_ids``, little-endian unsigned 32-bit integers.

    Null ids give an empty text.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(automaton)

    def decode(batches):
        machine = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.zeros(0, "<i4") if not row.is_valid else row.values.to_numpy() for row in part.column("token_ids")]
                texts = [machine.decode(row.tolist()) for row in ids]
                packed = [row.astype("<u4").tobytes() for row in ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(packed, pa.binary())], ["doc_id", "text", "packed_ids"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string, packed_ids binary")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text and return the digests of both, to compare runs and tokenizer versions without the texts.

    ``tokenizer`` is a file in the format that ``load_automaton`` reads; by
    default the 50,000-merge byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names.
    """
    automaton = load_automaton(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = decode_tokens(encode_texts(docs, automaton), automaton)
    return decoded.select(
        "doc_id", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
