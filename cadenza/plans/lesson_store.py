"""The lesson tables on storage and the steps that fill them.

Layout below a base folder (large tables partitioned by ``week_start``):

- ``lessons``: raw records accepted by the keyed append, 13 columns;
- ``lesson_rejects``: quarantined raw rows with ``reason`` (not partitioned);
- ``clean``: the clean lesson table;
- ``clean_csv``: its CSV copy;
- ``features`` (+ ``features_csv``): the feature table;
- ``student_ids``, ``state_maxima``, ``state_levels``, ``state_vocab``: the
  id mapping and the fitted state, small tables keyed by week;
- ``finished_weeks``: one marker row per week whose features are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import lessons as L
from cadenza.sources.schemas import LESSON_CLEAN, LESSON_RAW
from cadenza.sources.store import append_new, append_rejects, read_store, stored_near, write_partitioned
from cadenza.sources.tables import read_if_exists

REJECT_SCHEMA = T.StructType([*LESSON_RAW.fields, T.StructField("reason", T.StringType())])


def append_lessons(raw: DataFrame, base: str) -> None:
    """Keyed append of a batch of raw records into ``base/lessons``.

    Every row is validated before anything is written.  Rejected rows go to
    ``base/lesson_rejects`` with their reason, including valid rows whose key
    an earlier batch already stored.  Rerunning the same batch adds nothing
    to either table.
    """
    lessons_path = f"{base}/lessons"
    existing = stored_near(raw, lessons_path, L.KEY, LESSON_RAW, ["week_start"]).select(*L.KEY, F.col("entry_id").alias("_stored_id"))
    candidates = L.first_valid_lessons(raw)
    late_duplicates = (
        candidates.join(existing, L.KEY)
        .where(F.col("entry_id") != F.col("_stored_id"))
        .select(*L.RAW_COLUMNS, F.lit("duplicate_key").alias("reason"))
    )
    rejects = L.classify_lessons(raw).where(F.col("reason").isNotNull()).unionByName(late_duplicates)
    append_rejects(rejects, f"{base}/lesson_rejects", ["entry_id", "entered_at", "reason"])
    append_new(candidates, lessons_path, L.KEY, LESSON_RAW, ["week_start"])


def stored_lessons(spark: SparkSession, base: str, where=None) -> DataFrame:
    return read_store(spark, f"{base}/lessons", LESSON_RAW, where)


def rejected_lessons(spark: SparkSession, base: str) -> DataFrame:
    return read_store(spark, f"{base}/lesson_rejects", REJECT_SCHEMA)


def write_clean(stored: DataFrame, base: str) -> None:
    """Clean stored records into ``base/clean``, replacing the weeks present."""
    write_partitioned(L.clean_lessons(stored), f"{base}/clean", ["week_start"], mode="overwrite")


def clean_lessons_table(spark: SparkSession, base: str, where=None) -> DataFrame:
    return read_store(spark, f"{base}/clean", LESSON_CLEAN, where)


def merge_latest(batch: DataFrame, base: str) -> None:
    """Merge records into ``base/lessons`` so that each key keeps its latest row
    (``entered_at``, then ``entry_id``).

    Only the weeks present in the batch are read and rewritten.  The merged
    weeks are checkpointed before the overwrite, since they are read from the
    partitions being replaced.  Merging the same batch twice changes nothing.
    """
    from cadenza.session import checkpointed

    spark = batch.sparkSession
    path = f"{base}/lessons"
    named = batch.where(F.col("name").isNotNull()).select(*L.RAW_COLUMNS)
    weeks = named.select("week_start").distinct()
    current = read_if_exists(spark, path, LESSON_RAW).select(*L.RAW_COLUMNS).join(weeks, "week_start", "left_semi")
    merged = checkpointed(L.current_lessons(current.unionByName(named)))
    write_partitioned(merged, path, ["week_start"], mode="overwrite")
