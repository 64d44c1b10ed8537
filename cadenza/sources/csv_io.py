"""CSV exports and scans that lose nothing.

Writing keeps outer spaces (Spark trims them by default when writing),
quotes every text that needs it, writes null as an unquoted empty field and
empty text as ``""``, and keeps timestamps to the microsecond.  Reading uses a
declared schema and multi-line records, so quoted line breaks survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
}


# Stands for a quoted empty field while reading, so that empty text and null
# (an unquoted empty field) stay apart.
_EMPTY_MARK = "\u0000"


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    single_file: bool = False,
    quote_all: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as CSV files with a header row.

    ``single_file`` coalesces to one part file, for small reports only;
    ``partition_by`` writes one folder per value of those columns.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.partitionBy(*partition_by) if partition_by else out.write
    (
        writer.mode(mode)
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, with_source: bool = False) -> DataFrame:
    """Read CSV files at ``path`` (a file, a folder or a glob) with ``schema``.

    ``with_source`` adds ``source_file``, the file name of each row, taken
    from the scan's metadata in the same single scan.
    """
    reader = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    df = reader.csv(path)
    # Quoted empty text arrives as the marker; unquoted empty fields are null.
    df = df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ],
        *(["_metadata"] if with_source else []),
    )
    if with_source:
        df = df.select(*schema.fieldNames(), F.col("_metadata.file_name").alias("source_file"))
    return df


def render_list(c: Column | str) -> Column:
    """Render an array of numbers as ``[a, b]`` text (``[]`` when empty)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ", "), F.lit("]"))
