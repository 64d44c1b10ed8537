"""A Merkle manifest of a corpus: one root for the whole, and for every document a witness that it belongs to it.

Leaves are appended in order to a tree whose nodes have up to ``FANOUT`` children.  A leaf starts without a witness.
Whenever a run of siblings is complete, it becomes one node of the next level, and each of its members hands the digests
beside it to all leaves below it: their witnesses grow by one step, and nothing is computed twice.  Runs that stay
short are completed when the appending ends.

Appending is split at places where whole subtrees end, so that every block of ``BLOCK`` leaves is one small task.  Block roots
are then appended in the same way, level of blocks by level of blocks, and on the way back each block passes its own
witness on to what lies below it.  Trees of single sources are joined to one tree in the end.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.indexing import ranked_within
from cadenza.session import checkpointed, ship_package

FANOUT = 16
#: Levels that one task closes, and the nodes that it reads for them.
LEVELS = 3
BLOCK = FANOUT**LEVELS
WITNESS = "array<struct<before:string,after:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*values: Column) -> Column:
    """The digest of a record: each value as its length in bytes, ``:`` and itself, or ``-`` where it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and the digests beside its way up."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class Appender:
    """A tree of ``levels`` levels that grows leaf by leaf, with the witnesses of all leaves so far."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, list[int]]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, below: list[int]) -> None:
        self.open[level].append((digest, below))
        if len(self.open[level]) == FANOUT and level < len(self.open) - 1:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        text = "".join(digest for digest, _ in run)
        for i, (digest, below) in enumerate(run):
            beside = text[: i * 64], text[(i + 1) * 64 :]
            for number in below:
                self.witnesses[number].append(beside)
        self._add(level + 1, sha256(text.encode()).hexdigest(), [number for _, below in run for number in below])

    def finish(self) -> str:
        """Complete the runs that are still open; the root."""
        for level in range(len(self.open) - 1):
            # Read here: closing the level below may have filled and closed this one.
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def _grown(block: pa.Table) -> tuple[pa.Table, Appender, str]:
    """The nodes of a block in order, appended to a tree as high as the number of nodes in the whole tree asks for."""
    block, levels = block.sort_by("place"), 0
    while FANOUT**levels < min(block.column("total")[0].as_py(), BLOCK):
        levels += 1
    tree = Appender(levels)
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    return block, tree, tree.finish()


def _block_root(block: pa.Table) -> pa.Table:
    block, _, root = _grown(block)
    first = block.slice(0, 1)
    return pa.table(
        {
            "tree": first.column("tree"),
            "place": first.column("block"),
            "total": pa.array([-(-first.column("total")[0].as_py() // BLOCK)], pa.int64()),
            "digest": [root],
        }
    )


def _witnessed(keep: list[str], roots: list[str], block: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a block with their witnesses up to the root, given the block's own witness and ``roots``."""
    block, tree, _ = _grown(block)
    rest = [(step["before"], step["after"]) for step in above.column("witness")[0].as_py()]
    steps = [step for witness in tree.witnesses for step in (*witness, *rest)]
    ends = [0]
    for witness in tree.witnesses:
        ends.append(ends[-1] + len(witness) + len(rest))
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
    rows = block.select(keep).append_column("witness", witnesses)
    for name in roots:
        rows = rows.append_column(name, pa.array([above.column(name)[0].as_py()] * len(block), pa.string()))
    return rows


def _schema(df: DataFrame, keep: list[str]) -> str:
    return ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in keep)


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append the ``nodes`` of many trees: levels of block roots from the leaves up, and the roots.

    ``nodes`` has ``tree`` (not null), ``place`` from 0, ``total`` (nodes of the tree) and ``digest``.
    """
    levels = [nodes.withColumn("block", F.floor(F.col("place") / BLOCK))]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        blocks = levels[-1].select("tree", "block", "place", "total", "digest").groupBy("tree", "block")
        roots = checkpointed(blocks.applyInArrow(_block_root, "tree string, place long, total long, digest string"))
        if most <= BLOCK:
            return levels, roots
        levels.append(roots.withColumn("block", F.floor(F.col("place") / BLOCK)))
        most = -(-most // BLOCK)


def witness(levels: list[DataFrame], above: DataFrame, keep: list[str], roots: list[str]) -> DataFrame:
    """The leaves of ``levels`` with the columns ``keep``, their ``witness`` and ``roots``, where ``above`` has these per ``tree``."""
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "witness", *roots)
    for level in reversed(levels):
        kept = keep if level is levels[0] else ["tree", "place"]
        columns = list(dict.fromkeys(["tree", "block", "place", "total", "digest", *kept]))
        beneath = level.select(columns).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        above = beneath.applyInArrow(
            partial(_witnessed, kept, roots), ", ".join([_schema(level, kept), f"witness {WITNESS}", *(f"{name} string" for name in roots)])
        )
        if level is not levels[0]:
            above = checkpointed(above.withColumnRenamed("place", "block"))
    return above


def manifest(docs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every row of ``docs`` as a leaf: ``doc_id``, ``leaf``, ``subroot`` of its source, ``witness`` and the corpus' ``root``.

    A leaf is the digest of ``doc_id, source, lang, n_chars, text``.  Within a source, leaves follow each other by
    ``doc_id`` (null first), and rows that repeat one by their digests; each repeated row is a leaf of its own.  Sources
    follow each other bytewise, the null source first.  ``witness`` lists, from the leaf up, the digests
    before and after each node on its way: ``fold(leaf, witness)`` is the root exactly if the record is unchanged.  A table without
    rows gives no rows.  ``extra`` adds columns computed from ``docs``; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    extra = extra or {}
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    more = [column.alias(name) for name, column in extra.items()]
    leaves = checkpointed(docs.select(tree.alias("tree"), "doc_id", leaf(*map(F.col, FIELDS)).alias("digest"), *more))
    levels, subroots = grow(ranked_within(leaves, "tree", ["doc_id", "digest"], "place", "total"))
    # The roots of the sources are the leaves of one more tree.
    sources = subroots.select(F.lit("").alias("corpus"), F.col("tree").alias("source"), "digest")
    sources = ranked_within(sources, "corpus", ["source"], "place", "total").withColumnRenamed("corpus", "tree")
    upper, top = grow(sources)
    top = top.select("tree", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("root"))
    joined = witness(upper, top, ["source", "digest"], ["root"]).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "witness")
    rows = witness(levels, checkpointed(joined), ["doc_id", "digest", *extra], ["subroot", "root"])
    return rows.withColumnRenamed("digest", "leaf")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, and a check that finds changed texts.

    A fifth of the documents, chosen by a checksum of their ids, is checked with a text whose capital letters A to Z were made small:
    ``verified`` tells whether the record as checked still leads to the root.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = F.when(changed, leaf(*(small if name == "text" else F.col(name) for name in FIELDS)))
    rows = manifest(docs, {"changed_leaf": seen})
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    checked = rows.select(
        *("doc_id leaf subroot root".split()),
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("changed_leaf", "leaf"), F.col("witness")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
