"""Dense ids and running offsets in a declared order, without a one-partition window.

A window ``row_number().over(Window.orderBy(...))`` with no partition moves
every row into a single task.  These helpers range-partition on the order
instead, number rows inside each partition, and add each partition's offset,
which comes from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import checkpointed


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_index(df: DataFrame, order: list, out: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order``.

    ``order`` must be unique.  The range-partitioned, sorted frame is
    checkpointed because range bounds are sampled and could differ if the
    plan were evaluated again.
    """
    n = _partitions(df, partitions)
    ranged = checkpointed(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__gi_mid", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn("__gi_part", F.shiftright("__gi_mid", 33))
    sizes = ranged.groupBy("__gi_part").agg(F.count(F.lit(1)).alias("__gi_n"))
    # one row per partition: the window below is bounded by the partition count
    offsets = sizes.select(
        "__gi_part",
        (F.sum("__gi_n").over(Window.orderBy("__gi_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__gi_n")).alias("__gi_off"),
    )
    local = F.col("__gi_mid") - F.shiftleft(F.col("__gi_part"), 33)
    return (
        ranged.join(F.broadcast(offsets), "__gi_part")
        .withColumn(out, (F.col("__gi_off") + local).cast("long"))
        .drop("__gi_part", "__gi_mid", "__gi_off")
    )


def index_within(df: DataFrame, group: list[str], order: list, out: str = "index") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` in ``order``.

    Large groups are spread over many tasks, unlike a window partitioned by
    the group: the global index is computed over ``group + order`` and each
    group's first index is subtracted.
    """
    indexed = global_index(df, [*group, *order], out="__iw_idx")
    firsts = indexed.groupBy(*group).agg(F.min("__iw_idx").alias("__iw_first"))
    return indexed.join(firsts, group).withColumn(out, F.col("__iw_idx") - F.col("__iw_first")).drop("__iw_idx", "__iw_first")


def ranked_within(df: DataFrame, group: str, order: list[str], out: str, total: str) -> DataFrame:
    """Add ``out``, the 0-based position of each row within its ``group`` in ``order``, and ``total``, the group's
    number of rows.

    ``group`` must not be null; ``order`` may have ties, whose positions follow each other.  A group may hold most of all rows:
    it is spread over range partitions, and every slice of it learns its first position from a table with one row per
    partition and group.
    """
    ranged = checkpointed(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("__rw_row", F.monotonically_increasing_id())
    ).withColumn("__rw_part", F.shiftright("__rw_row", 33))
    slices = ranged.groupBy(group, "__rw_part").agg(F.min("__rw_row").alias("__rw_first"), F.count("*").alias("__rw_n"))
    of_group = Window.partitionBy(group)
    earlier = of_group.orderBy("__rw_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slices.select(
        group,
        "__rw_part",
        (F.sum("__rw_n").over(earlier) - F.col("__rw_n") - F.col("__rw_first")).alias("__rw_shift"),
        F.sum("__rw_n").over(of_group).alias(total),
    )
    joined = ranged.join(placed, [group, "__rw_part"])
    return joined.withColumn(out, F.col("__rw_row") + F.col("__rw_shift")).drop("__rw_row", "__rw_part", "__rw_shift")


def running_offset(df: DataFrame, order: list, size: Column | str, out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``size`` over all rows before this one in ``order``.

    Meant for tables with one row per group (per score, per invoice): the
    within-partition running sum shuffles such a table once more by partition.
    """
    size_col = F.col(size) if isinstance(size, str) else size
    n = _partitions(df, partitions)
    ranged = checkpointed(
        df.withColumn("__ro_size", size_col.cast("long"))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__ro_mid", F.monotonically_increasing_id())
    ).withColumn("__ro_part", F.shiftright("__ro_mid", 33))
    within = Window.partitionBy("__ro_part").orderBy("__ro_mid").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("__ro_local", F.sum("__ro_size").over(within) - F.col("__ro_size"))
    totals = ranged.groupBy("__ro_part").agg(F.sum("__ro_size").alias("__ro_total"))
    offsets = totals.select(
        "__ro_part",
        (F.sum("__ro_total").over(Window.orderBy("__ro_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__ro_total")).alias("__ro_off"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__ro_part")
        .withColumn(out, (F.col("__ro_off") + F.col("__ro_local")).cast("long"))
        .drop("__ro_part", "__ro_mid", "__ro_off", "__ro_local", "__ro_size")
    )


def running_sum_within(
    df: DataFrame, group: list[str], order: list, value: Column | str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``group`` in ``order``,
    through the current row.

    A segmented scan: rows are range-partitioned on ``group + order``; each
    task sums its own slice of a group, and the slices of one group that lie
    in earlier partitions add a carry taken from a table with one row per
    (partition, group) slice.  No task holds more than its range partition,
    however large the group, and sums never mix groups.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    n = _partitions(df, partitions)
    full = [*group, *order]
    ranged = checkpointed(
        df.withColumn("__rs_v", value_col.cast("double"))
        .repartitionByRange(n, *full)
        .sortWithinPartitions(*full)
        .withColumn("__rs_mid", F.monotonically_increasing_id())
    ).withColumn("__rs_part", F.shiftright("__rs_mid", 33))
    slice_key = ["__rs_part", *group]
    local = Window.partitionBy(*slice_key).orderBy("__rs_mid").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("__rs_local", F.sum("__rs_v").over(local))
    totals = ranged.groupBy(*slice_key).agg(F.sum("__rs_v").alias("__rs_total"))
    earlier = Window.partitionBy(*group).orderBy("__rs_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*slice_key, F.coalesce(F.sum("__rs_total").over(earlier), F.lit(0.0)).alias("__rs_carry"))
    return (
        ranged.join(carries, slice_key)
        .withColumn(out, F.col("__rs_carry") + F.col("__rs_local"))
        .drop("__rs_v", "__rs_mid", "__rs_part", "__rs_local", "__rs_carry")
    )


def previous_value(
    df: DataFrame, group: list[str], order: list[str], value: str, out: str, span: float, index: str | None = None, first: str | None = None
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row within ``group`` in ``order`` (null for the first row).

    Groups are cut into slices of ``span`` units of the first, numeric order column, and each slice is a window of its own.  What
    its first row needs to know of the rows before comes from a table with one row per slice.  So all rows are shuffled once, and a
    group that holds most of them is spread over its slices.  ``index`` keeps the 0-based position within the group under that
    name.  ``first`` is a column of ``group``: of groups that are equal in the others, only that with its smallest value is kept.
    """
    at = F.col(order[0]).cast("double")
    # Slices follow each other as rows do: null first, NaN last.
    slice_of = F.when(at.isNull(), F.lit(-(2**63))).when(F.isnan(at), F.lit(2**63 - 1)).otherwise(F.floor(at / span))
    sliced = df.withColumn("__pv_slice", slice_of)
    keys = [*group, "__pv_slice"]
    slices = sliced.groupBy(*keys).agg(F.max(F.struct(*order, F.col(value).alias("__pv_value"))).alias("__pv_last"), F.count("*").alias("__pv_n"))
    before = Window.partitionBy(*group).orderBy("__pv_slice")
    carried = slices.select(
        *keys,
        F.lag("__pv_last.__pv_value").over(before).alias("__pv_carry"),
        (F.sum("__pv_n").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__pv_n")).alias("__pv_before"),
    )
    if first:
        least = F.min(first).over(Window.partitionBy(*(c for c in group if c != first)))
        carried = carried.withColumn("__pv_first", least).where(F.col(first) == F.col("__pv_first")).drop("__pv_first")
    within = Window.partitionBy(*keys).orderBy(*order)
    placed = sliced.withColumn("__pv_row", F.row_number().over(within)).withColumn(out, F.lag(value).over(within)).join(carried, keys)
    placed = placed.withColumn(out, F.when(F.col("__pv_row") == 1, F.col("__pv_carry")).otherwise(F.col(out)))
    if index:
        placed = placed.withColumn(index, F.col("__pv_before") + F.col("__pv_row") - 1)
    return placed.drop("__pv_slice", "__pv_carry", "__pv_before", "__pv_row")
