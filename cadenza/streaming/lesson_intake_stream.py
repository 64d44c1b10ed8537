"""Lesson intake over records that keep arriving.

New raw files in a folder are read as a stream.  Each micro-batch is merged
into the stored lesson table: for every key ``(week_start, name)`` the stored
row is the first valid row in ``(entered_at, entry_id)`` order among the
stored row and the batch's rows, so the result does not depend on how rows
are cut into batches, late rows simply rewrite their week, and replaying a
batch after a stop changes nothing.  Only the weeks a batch touches are read
and rewritten (dynamic partition overwrite), for the lesson table and for
the clean table.  Progress lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import lessons as L
from cadenza.plans.lesson_store import REJECT_SCHEMA
from cadenza.session import checkpointed
from cadenza.sources.schemas import LESSON_CLEAN, LESSON_RAW
from cadenza.sources.store import quarantine_batch, read_store, write_partitioned
from cadenza.sources.tables import read_if_exists


def merge_batch(batch: DataFrame, base: str, number: int) -> None:
    """Merge the stream's batch ``number`` of raw records into ``base/lessons``, quarantine every row that is not or no longer
    stored in ``base/lesson_rejects`` and refresh ``base/clean`` for the weeks the batch touches.

    Each row counts: of an exact repeat one row is stored and one quarantined, as is a stored row that an earlier one displaces.
    """
    spark = batch.sparkSession
    batch = checkpointed(batch.select(*L.RAW_COLUMNS))
    broken = batch.withColumn("reason", L.rule_violation()).where("reason is not null")
    valid = batch.where(L.rule_violation().isNull())
    weeks = valid.select("week_start").distinct()
    lessons_path = f"{base}/lessons"
    stored = read_if_exists(spark, lessons_path, LESSON_RAW).select(*L.RAW_COLUMNS).join(weeks, "week_start", "left_semi")
    # Kept before the overwrite: these rows come from the partitions that are replaced.
    rivals = checkpointed(stored.unionByName(valid).withColumn("_row", F.monotonically_increasing_id()))
    merged = L.first_per_key(rivals, L.KEY, ["entered_at", "entry_id"], [*L.RAW_COLUMNS, "_row"])
    displaced = rivals.join(merged.select("_row"), "_row", "left_anti").withColumn("reason", F.lit("duplicate_key"))
    rejects = broken.unionByName(displaced.drop("_row")).select(*REJECT_SCHEMA.fieldNames())
    quarantine_batch(rejects, f"{base}/lesson_rejects", number)
    write_partitioned(merged.drop("_row"), lessons_path, ["week_start"], mode="overwrite")
    write_partitioned(L.clean_lessons(merged), f"{base}/clean", ["week_start"], mode="overwrite")


def run_lesson_intake_stream(
    spark: SparkSession,
    source_dir: str,
    base: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (or resume) the intake stream over raw Parquet files arriving in
    ``source_dir``.  With ``available_now`` the query processes what is there
    and stops; otherwise it keeps running.  Returns the streaming query."""
    stream = (
        spark.readStream.schema(LESSON_RAW)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, number: merge_batch(df, base, number)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean lesson table the stream maintains."""
    return read_store(spark, f"{base}/clean", LESSON_CLEAN)
