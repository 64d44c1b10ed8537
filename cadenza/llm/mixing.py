"""Interleaving sources so that every stretch of the corpus holds them in their target weights.

Each source is cut into blocks of documents.  As in Pfair scheduling, block k of
a source with weight w may not start before slot ``floor(k / w)`` and has to be out by
slot ``ceil((k + 1) / w)``; taking the released block with the earliest deadline
keeps every source within one block of its exact share at every slot.
The weights are whole shares of a cycle, so the schedule of one cycle repeats
and the driver plans a single cycle, not the corpus.  When a source runs out,
a new cycle shares its slots among the others in proportion.  Every document
appears exactly once.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
#: Slots of a cycle; a weight is rounded to a whole number of them, at least one.
CYCLE = 1000
#: Rows of one source that a single task numbers, about.
BUCKET_ROWS = 100_000
#: Without given weights, a source weighs its number of blocks to this power: large sources are damped, small ones raised.
DAMPING = 0.7


def edf_cycle(shares: dict[str, int]) -> list[str]:
    """The sources of one cycle's slots in earliest-deadline-first order; a source with share a gets a slots of the cycle."""
    length = sum(shares.values())
    waiting = [(0, -(-length // share), name, 0) for name, share in shares.items()]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, k))
        _, name, k = heapq.heappop(ready)
        slots.append(name)
        if (k := k + 1) < shares[name]:
            heapq.heappush(waiting, (k * length // shares[name], -(-(k + 1) * length // shares[name]), name, k))
    return slots


def plan_phases(blocks: dict[str, int], weights: dict[str, float], cycle: int = CYCLE) -> list[tuple]:
    """Cycles for as long as each set of sources lasts.

    Returns one row for each phase and source: the source, its first block in the phase and the first one after it, its
    share of the cycle, the cycle's length, the phase's first slot, and the source's slots in the cycle.
    """
    left, rows, start = {name: n for name, n in blocks.items() if n}, [], 0
    done = dict.fromkeys(left, 0)
    while left:
        total = sum(weights[name] for name in left)
        shares = {name: max(1, round(cycle * weights[name] / total)) for name in left}
        slots = edf_cycle(shares)
        used = {name: min(left[n] // shares[n] for n in left) * shares[name] for name in left}
        whole = used[next(iter(used))] // shares[next(iter(used))] * len(slots)
        spent = 0
        for name in slots:  # the last, partial cycle ends where a source has no block left for its slot
            if used[name] == left[name]:
                break
            used[name] += 1
            spent += 1
        places: dict[str, list[int]] = {name: [] for name in left}
        for slot, name in enumerate(slots):
            places[name].append(slot)
        rows += [(name, done[name], done[name] + used[name], shares[name], len(slots), start, places[name]) for name in left]
        start += whole + spent
        for name, n in used.items():
            done[name] += n
            left[name] -= n
        left = {name: n for name, n in left.items() if n}
    return rows


PHASES = "phase_source string, from_block long, to_block long, share int, cycle int, first_slot long, places array<int>"


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``mix_slot``, the slot of each document's block, and ``mix_place``, its place in the block.

    ``weights`` gives each source's target weight; sources it leaves out weigh as much as the
    lightest one in it.  Without it, weights follow from the number of blocks and ``DAMPING``.
    A null source counts as the empty name.  All rows and columns are kept, repeated rows as well,
    but for columns already named ``mix_slot`` or ``mix_place``, which are replaced; an empty table stays empty.

    Rows are numbered in buckets of a source, so a source with a third of all rows is
    spread over many tasks.  The driver sees one count per source and plans at most ``CYCLE``
    slots, or one per source if there are more, for each source that runs out.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), name.alias("source"))
    counts = {row.source: row.n for row in keyed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    buckets = max(1, math.ceil(sum(counts.values()) / BUCKET_ROWS))
    blocks = {name: math.ceil(n / block_rows) for name, n in sorted(counts.items())}
    if weights is None:
        weights = {name: n**DAMPING for name, n in blocks.items()}
    weights = {name: weights.get(name, min(weights.values())) for name in blocks}
    phases = docs.sparkSession.createDataFrame(plan_phases(blocks, weights), PHASES)

    dealt = keyed.withColumn("hash", F.xxhash64("row")).withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("hash")) - 1 + F.col("before")
    numbered = (
        dealt.join(F.broadcast(offsets), ["source", "bucket"])
        .withColumn("number", number)
        .withColumn("block", F.floor(F.col("number") / block_rows))
    )
    in_phase = F.col("block") - F.col("from_block")
    slot = F.col("first_slot") + F.floor(in_phase / F.col("share")) * F.col("cycle") + F.get("places", (in_phase % F.col("share")).cast("int"))
    planned = (F.col("source") == F.col("phase_source")) & (F.col("block") >= F.col("from_block")) & (F.col("block") < F.col("to_block"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("mix_slot", "mix_place")]
    return numbered.join(F.broadcast(phases), planned).select(
        *kept, slot.cast("long").alias("mix_slot"), (F.col("number") % block_rows).cast("int").alias("mix_place")
    )


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents themselves, ordered as mixed: each file they are written to holds a stretch of slots.

    A scan may read the files in another order, so readers take the order from ``written_place``.
    """
    mixed = mix_sources(docs, weights)
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place").select(*docs.columns)


def written_place() -> Column:
    """Where a row stands in the table of files that it is read from; sorting by it gives the order in which the rows were written."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("int")
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents: each one's source, slot and place in the slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_place")
