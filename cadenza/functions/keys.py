"""Seeded draws that depend only on a seed and a row's keys.

``rand()`` and ``randomSplit`` depend on partitioning and row order, so a
recomputed partition (a lost executor, a different file split) would draw
other values.  ``uniform`` hashes the seed and the keys instead: the same
inputs give the same draw on any cluster, in Spark and in DuckDB alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed, *keys) -> Column:
    """A draw in (0, 1): ``(h + 0.5) / 2**32`` where ``h`` is the first 32 bits of
    ``md5(seed|key1|key2...)``."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)
