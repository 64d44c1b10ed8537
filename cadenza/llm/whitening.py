"""Whitening of embeddings: projections on the directions of largest spread, each scaled to a deviation of one.

The directions are right singular vectors of the table of centred vectors, found by Golub-Kahan-Lanczos bidiagonalisation.
Each step sends one direction ``v`` to the data and gets one back: every task multiplies its rows ``X`` with it, and the outcome ``u = Xv``
again with the transposed rows, so that only ``Xᵀu`` travels.  Orthogonality is restored in full at each
step.  A left vector as long as the table is never stored: it is ``X`` times a short vector that the driver keeps, and its
products with earlier ones follow from the answers these gave.

Vectors are rounded to whole numbers first, so that sums, means and distances from the mean are exact in any order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import checkpointed, ship_package

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
#: A direction has converged when its error is below this share of the largest deviation.
PRECISION = 1e-15
#: Deviations below this share of the largest one are rounding errors of none.
NO_SPREAD = 1e-12


def whole_vector(vector: Column) -> Column:
    """floor(1024 * c) + 100000 of every component c; null if the vector is null, empty or has a null or non-finite component."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A batch of vectors as one row, so that later steps read whole matrices."""
    for batch in batches:
        if len(batch):
            values = batch.column("vector").flatten().to_numpy().astype(np.int64).tobytes()
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("vec_id"))
            yield pa.RecordBatch.from_arrays([ids, pa.array([values], pa.binary())], ["vec_id", "vectors"])


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, data in zip(batch.column("vec_id"), batch.column("vectors")):
            yield ids.values, np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a matrix.  Tasks add up their own, and Spark the rest."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(x) for _, x in _matrices(batches, width)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    sums = blocks.mapInArrow(added, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))])


def singular_directions(product: Callable[[np.ndarray], np.ndarray], width: int, squares: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a matrix X with ``width`` columns, and their right singular vectors as columns.

    ``product`` gives XᵀXh for a vector h, and ``squares`` is the sum of all squared entries.  There are fewer than
    ``count`` values if X has a lower rank.
    """
    rng, scale = np.random.default_rng(0), np.sqrt(squares)
    right = np.zeros((width, 0))  # v_1, v_2, ...
    left = np.zeros((width, 0))  # u_j = X left_j
    back = np.zeros((width, 0))  # Xᵀu_j
    diagonal, above = [], [0.0]

    def fresh(v: np.ndarray) -> tuple[np.ndarray, float]:
        """``v`` made orthogonal to all directions so far, with length one, and the length it had."""
        for _ in range(3):
            v = v - right @ (right.T @ v)
        length = np.linalg.norm(v)
        return v / (length or 1), length

    v, _ = fresh(rng.standard_normal(width))
    while True:
        h = v - (above[-1] * left[:, -1] if diagonal else 0)
        for _ in range(2):
            h = h - left @ (back.T @ h)
        answer = product(h)
        alpha = np.sqrt(max(h @ answer, 0))
        known = alpha > NO_SPREAD * scale
        right = np.column_stack([right, v])
        left = np.column_stack([left, h / alpha if known else 0 * h])
        back = np.column_stack([back, answer / alpha if known else 0 * h])
        diagonal.append(alpha if known else 0.0)
        v, beta = fresh(back[:, -1])
        bidiagonal = np.diag(diagonal) + np.diag(above[1:], 1)
        p, sigma, q = np.linalg.svd(bidiagonal)
        # What is left of the squares bounds every direction that the steps so far have not met.
        unseen = squares - (sigma**2).sum()
        done = len(sigma) > count and beta * np.abs(p[-1, :count]).max() <= PRECISION * sigma[0] and unseen < sigma[count - 1] ** 2
        if done or len(diagonal) == width:
            keep = min(count, int((sigma > NO_SPREAD * scale).sum()))
            return sigma[:keep], right @ q[:keep].T
        if beta <= NO_SPREAD * scale:
            # These directions are a world of their own: go on outside it.
            (v, _), beta = fresh(rng.standard_normal(width)), 0.0
        above.append(beta)


def _squared_distances(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares, as decimals: they may be larger than any long."""
    most = int(np.abs(centred).max(initial=0))
    if most**2 * centred.shape[1] < 2**63:
        return pa.array((centred**2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(c) ** 2 for c in row)) for row in centred], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row's coordinates on up to ``components`` directions of largest spread: a row per vector and direction.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows whose vector is null or empty or holds null or non-finite components take no
    part, nor do those whose length is not the most frequent one (the longer of two).  Rows that repeat one count each time.
    Returns ``vec_id``; ``component`` from 1; ``n``, the number of vectors; ``deviation``, the squared distance from the mean times n
    squared, exactly; ``whitened``, the coordinate; ``explained``, the direction's share of the whole spread; and
    ``identity_error``, by how much the coordinates' covariances differ from 0 and 1 at most.  Directions without spread are left
    out, so vectors that are all alike give no rows.  Other columns are not read.

    A vector's length bounds the steps over the data, and its square what the driver holds.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), whole_vector(F.col("embedding")).alias("vector")).where("vector is not null")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, n = lengths
    blocks = checkpointed(rows.where(F.size("vector") == width).mapInArrow(_packed, "vec_id array<long>, vectors binary"))
    sums = _total(blocks, width, lambda x: x.sum(0), "long")
    # n times the distance from the mean is a whole number, and so free of rounding.
    centred = lambda x: (n * x - sums) / n
    squares = _total(blocks, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0]

    def product(h: np.ndarray) -> np.ndarray:
        return _total(blocks, width, lambda x: centred(x).T @ (centred(x) @ h))

    sigma, directions = singular_directions(product, width, squares, components)
    if not len(sigma):
        return spark.createDataFrame([], schema)
    weights = directions * (np.sqrt(n) / sigma)
    count = len(sigma)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ weights
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    found = _total(blocks, width, moments) / n
    mean, covariance = found[:count], found[count:].reshape(count, count)
    error = float(np.abs(covariance - np.outer(mean, mean) - np.eye(count)).max())
    explained = sigma**2 / squares

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches, width):
            each = np.repeat(np.arange(len(x)), count)
            columns = {
                "vec_id": ids.take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n, np.int64)),
                "deviation": _squared_distances(n * x - sums).take(pa.array(each)),
                "whitened": pa.array((centred(x) @ weights).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened coordinates of every row of ``embeddings``; ``deviation`` is null where it does not fit a long."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").try_cast("long"))
