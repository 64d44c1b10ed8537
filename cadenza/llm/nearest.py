"""Exact top-k search by inner product as a Voronoi join.

Queries are grouped by the nearest of a few pivots.  Each group is summed up by its
pivot, its radius and a score that each of its queries is sure to reach k times over.  From
these follows, for every row of the data, which groups it could still matter to;
it is sent to those alone, and each group is solved where its rows meet.  Bounds only ever
spare work: without any structure in the vectors all rows go to all groups, and results are exact all the same.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import ship_package

#: Queries of a group, about; larger groups are cut.
GROUP_QUERIES = 1000
MOST_PIVOTS = 256
#: Rows whose scores with every query give the first bound.
PROBES = 2000
#: Rows that meet a group in one task.
SLICE_ROWS = 20_000
SCALE = 256


def whole_components(vector: Column) -> Column:
    """floor(256 * x) of every component; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows; missing trailing components count as zero."""
    out = np.zeros((len(column), width))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(out)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point while every sum fits its 53 bits."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def _solve(k: int, width: int):
    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        order = np.argsort(ids := data.column("vec_id").to_numpy())
        ids, rows = ids[order], _matrix(data.column("vector"), width)[order]
        asked, points = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"), width)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, len(asked) if len(ids) else 0, 100):
            for query, scores in zip(asked[at : at + 100], _products(points[at : at + 100], rows)):
                limit = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else scores.min()
                best = np.flatnonzero(scores >= limit)
                best = best[ids[best] != query]
                best = best[np.argsort(-scores[best], kind="stable")[:k]]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return solve


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``, never the query itself.

    Both have ``vec_id`` and ``embedding``; the product is taken over ``floor(256 * x)`` of the
    components.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  Vectors that are null or hold null or non-finite components take no part, nor do rows
    without a ``vec_id``; rows that repeat one count once.  Vectors of unequal length are filled up with zeros.
    A query with fewer than ``k`` others gets them all.  Other columns are not read.

    The driver holds ``PROBES`` rows and one summary per group; a task holds ``SLICE_ROWS``
    rows and one group, about, however many rows are alike.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def valid(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding")).alias("vector")).where("vector is not null and vec_id is not null")
        return whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    data, asked = valid(vectors), valid(queries)
    count, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    probes = data.orderBy(F.xxhash64("vec_id")).limit(PROBES).toArrow()
    probe_ids, probe_rows = probes.column("vec_id").to_numpy(), _matrix(probes.column("vector"), width)
    n_queries = asked.count()
    pivots = probe_rows[: min(MOST_PIVOTS, max(1, math.ceil(n_queries / GROUP_QUERIES)))]

    def group(batches):
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            far = np.sqrt(np.maximum(((points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)), 0))
            scores = points @ probe_rows.T
            scores[batch.column("vec_id").to_numpy()[:, None] == probe_ids] = -np.inf
            sure = np.partition(scores, -k, axis=1)[:, -k] if len(probe_ids) >= k else np.full(len(points), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1, initial=np.inf)), pa.array(sure)],
                ["vec_id", "vector", "cell", "distance", "sure"],
            )

    if not count or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    grouped = asked.mapInArrow(group, "vec_id long, vector array<double>, cell int, distance double, sure double")
    cells = grouped.groupBy("cell").agg(F.max("distance").alias("radius"), F.min("sure").alias("sure"), F.count("*").alias("n")).collect()
    parts = {row.cell: math.ceil(row.n / (2 * GROUP_QUERIES)) for row in cells}
    numbers = np.array([row.cell for row in cells])
    radius, sure = np.array([row.radius for row in cells]), np.array([row.sure for row in cells])

    def needed(batches):
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            lengths = np.linalg.norm(points, axis=1)[:, None]
            most = points @ pivots[numbers].T + lengths * radius
            rounding = 1 + 1e-7 * lengths * (np.linalg.norm(pivots[numbers], axis=1) + radius)
            row, cell = np.nonzero(most + rounding >= sure)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(numbers[cell], pa.int32())], ["vec_id", "vector", "cell"])

    # A group meets its rows in slices, and a group that outgrew its size is cut, so that no pair of them is large.
    slices = math.ceil(count / SLICE_ROWS)
    part_of = F.element_at(F.create_map(*(F.lit(x) for item in parts.items() for x in item)), F.col("cell"))
    sent = (
        data.mapInArrow(needed, "vec_id long, vector array<double>, cell int")
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), part_of - 1)))
    )
    spread = (
        grouped.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of).cast("int"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
        .select("vec_id", "vector", "cell", "slice", "part")
    )
    keys = ["cell", "part", "slice"]
    local = sent.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(_solve(k, width), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings``, among all rows."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
