"""Keyed, partitioned Parquet stores that jobs append to.

An append first removes keys the store already holds (a left anti join), so a rerun
or a restart after a stop adds nothing twice.  That join reads only the part of the store that the batch can meet: the
partitions it has rows for, where the partition column belongs to the key, and otherwise the files whose keys lie in
its range.  Writes go through a rebalance
on the partition column: adaptive execution then splits a hot period over
several tasks and packs small periods together, instead of one file per
task and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_if_exists


def read_store(spark: SparkSession, path: str, schema, where=None) -> DataFrame:
    """Read a store with its declared schema and column order.

    ``where`` is applied right at the scan, so a filter on the partition
    column reads only the matching partitions.
    """
    df = read_if_exists(spark, path, schema)
    if where is not None:
        df = df.where(where)
    return df.select(*schema.fieldNames())


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "append") -> None:
    """Write ``df`` partitioned by ``partition_by``, balanced across tasks."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored_near(batch: DataFrame, path: str, key: list[str], schema, partition_by: list[str]) -> DataFrame:
    """The stored rows that may share a ``key`` with the batch, read from as few files as its keys allow.

    Periods are few, so those of the batch become a literal filter that Spark applies before it lists files.  A range of keys is
    compared with the statistics that every Parquet file holds of its columns.
    """
    store = read_store(batch.sparkSession, path, schema)
    near = F.lit(True)
    for column in key:
        if column in partition_by:
            found = [row[0] for row in batch.select(column).distinct().collect()]
            near &= F.col(column).isin([value for value in found if value is not None]) | (F.col(column).isNull() if None in found else F.lit(False))
        elif schema[column].dataType.typeName() == "long":
            low, high = batch.agg(F.min(column), F.max(column)).first()
            near &= F.col(column).between(low, high) if low is not None else F.lit(False)
    return store.where(near)


def append_new(batch: DataFrame, path: str, key: list[str], schema, partition_by: list[str]) -> None:
    """Append the rows of ``batch`` whose ``key`` the store does not hold yet.

    ``batch`` must already hold one row per key.
    """
    stored = stored_near(batch, path, key, schema, partition_by).select(*key)
    fresh = batch.join(stored, key, "left_anti").select(*schema.fieldNames())
    write_partitioned(fresh, path, partition_by)


def append_rejects(rejects: DataFrame, path: str, identity: list[str], partition_by: list[str] | None = None) -> None:
    """Append quarantined rows, skipping those with an identity already quarantined."""
    spark = rejects.sparkSession
    existing = read_if_exists(spark, path, rejects.schema).select(*identity)
    fresh = rejects.join(existing, identity, "left_anti").select(*rejects.columns)
    if partition_by:
        write_partitioned(fresh, path, partition_by)
    else:
        fresh.write.mode("append").parquet(path)


def quarantine_batch(rejects: DataFrame, path: str, batch: int) -> None:
    """Write what a numbered batch of a stream rejects, once.

    It is judged against the store before the batch is merged.  A replayed batch meets a store that may hold its own rows already, so what
    was written the first time stays.
    """
    spark = rejects.sparkSession
    if read_if_exists(spark, f"{path}_written", "batch long").where(F.col("batch") == batch).isEmpty():
        rejects.write.mode("overwrite").parquet(f"{path}/batch={batch}")
        spark.range(batch, batch + 1).toDF("batch").write.mode("append").parquet(f"{path}_written")


def latest_value(df: DataFrame, column: str):
    """The largest value of ``column``: one scalar, for a partition filter."""
    row = df.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]
