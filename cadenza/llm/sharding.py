"""Shards of nearly equal bytes through sampled splitters.

Records are ordered by a hash of the text and then of the document id, so copies
of a text lie side by side.  A size-weighted sample of these keys gives splitters that cut
the order into ranges of similar bytes; a range that still holds too much is
subdivided.  Ranges are then small enough for one task each, and exact byte
sums over the ranges place every record: shard boundaries are exact, however
rough the sample was.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import checkpointed

SHARDS = 16
#: Sampled keys per range.
SAMPLES_PER_RANGE = 30
MOST_RANGES = 2000
#: Rows that one task should order at most.
RANGE_ROWS = 200_000


def _splitters(keys: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of a sample in which a record's chance grows with its bytes."""
    wanted = ranges * SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("doc_id", F.lit("splitters")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = sorted(row.key for row in keys.where(draw * total < F.col("size") * wanted).select("key").collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _range_of(splitters: list[int]) -> Column:
    """How many splitters lie at or below ``key``, found by halving."""
    if not splitters:
        return F.lit(0)
    table = F.lit(splitters)
    steps = F.lit([1 << i for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= len(splitters)) & (F.get(table, at + step - 1) <= F.col("key")), at + step).otherwise(at),
    )


def shard_by_size(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, the record's place in its shard from 0.  Shards differ by
    less than twice the largest record.  Copies of a text share a shard unless a
    boundary falls among them.  A null text counts as an empty one; repeated
    rows each get their own slot; an empty table gives an empty result;
    columns other than ``doc_id`` and ``text`` are not read.

    Texts are read once; only keys and sizes are stored and shuffled.  The driver holds a sample of
    ``SAMPLES_PER_RANGE`` keys for each of at most ``MOST_RANGES`` ranges.
    """
    text = F.coalesce("text", F.lit(""))
    high, low = F.shiftright(F.xxhash64(text), 32), F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    keys = checkpointed(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), (F.shiftleft(high, 32) + low).alias("key"),
    ))
    count, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = _splitters(keys, min(MOST_RANGES, max(4 * shards, math.ceil(count / RANGE_ROWS))), total)
    # As a generated column: Spark would copy the search itself to the other side of later joins, where there is no key.
    ranged = keys.select("*", F.explode(F.array(_range_of(splitters))).alias("range"))

    # A range that still holds too many rows is subdivided.
    filled = {row.range: row["count"] for row in ranged.groupBy("range").count().collect()}
    pieces = F.get(F.lit([math.ceil(filled.get(i, 1) / (2 * RANGE_ROWS)) for i in range(len(splitters) + 1)]), F.col("range"))
    placed = checkpointed(ranged.withColumn("piece", F.pmod(F.xxhash64("doc_id", "size", "key"), pieces).cast("int")))

    # Exact sums over the ranges, plus sums inside each range, give every record's place in the whole order.
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "range", "piece", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size", "text_crc32")
    sharded = (
        placed.withColumn("number", F.row_number().over(inside))
        .withColumn("bytes_inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(F.broadcast(offsets), ["range", "piece"])
        .withColumn("shard", F.floor((F.col("bytes_before") + F.col("bytes_inside")) / F.lit(max(total, 1) / shards)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("number") - 1)
    )
    first = {row.shard: row.place for row in sharded.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    first_place = F.get(F.lit([first.get(i, 0) for i in range(shards)]).cast("array<long>"), F.col("shard"))
    return sharded.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first_place).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, for training jobs that read one shard each."""
    sharded = shard_by_size(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
