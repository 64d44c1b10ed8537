"""Listings of files under a root folder, as a table.

Spark's ``binaryFile`` source lists files in parallel and filters names by a
glob; only path, size and modification time are selected, so file contents
are never read.  Zero-length files are not listed (Spark's file scan skips
them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, suffix: str, recursive: bool = True) -> DataFrame:
    """Files under ``root`` whose names end with ``suffix`` (case counts):
    ``path, folder, file_name, depth, length, modified``.  ``depth`` counts the
    folders between ``root`` and the file (0 directly in it); with
    ``recursive`` false only files directly in ``root`` are listed."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(root).select("path", "length", F.col("modificationTime").alias("modified"))
    prefix = F.regexp_replace(F.lit(root.rstrip("/")), r"^file:", "")
    local = F.regexp_replace(F.col("path"), r"^file:", "")
    rest = F.substring(local, F.length(prefix) + F.lit(2), 1 << 20)
    return files.select(
        "path",
        F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"),
        (F.size(F.split(rest, "/")) - F.lit(1)).cast("int").alias("depth"),
        "length",
        "modified",
    )
