"""Weekly billed totals kept current while service lines arrive.

New raw files in a folder are read as a stream.  Each micro-batch merges its
valid lines into the stored line table, keeping for every service_id the
first valid line in ``(entered_at, service_id)`` order among the stored line
and the batch; rejected lines are quarantined.  The weeks touched by the
batch (including a week a replaced line moves out of) are rewritten, and
their totals recomputed from the stored lines, so a late line updates its
week's total and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import invoices as I
from cadenza.operators.lessons import first_per_key
from cadenza.plans.invoices import REJECT_SCHEMA, STORED_LINE
from cadenza.session import checkpointed
from cadenza.sources.schemas import SERVICE_LINE_RAW
from cadenza.sources.store import quarantine_batch, read_store, write_partitioned

TOTALS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("total_duration", T.LongType()),
    ]
)


def merge_batch(batch: DataFrame, base: str, number: int) -> None:
    """Merge the stream's batch ``number`` of raw lines into ``base/lines``, quarantine every line that is not or no longer stored in
    ``base/line_rejects``, and refresh ``base/totals`` for the weeks it touches.

    An earlier line that arrives late may move its service to another week.  A week that loses all lines keeps an empty row in both
    tables, since replacing partitions never removes one; ``stored_lines`` and ``totals_table`` leave such rows out.
    """
    spark = batch.sparkSession
    lines = checkpointed(I.normalise_lines(batch))
    valid = lines.where("service_date is not null").withColumn("week_start", I.monday_on_or_before("service_date"))
    lines_path = f"{base}/lines"
    stored = stored_lines(spark, base)
    same_ids = stored.join(valid.select("service_id"), "service_id", "left_semi")
    # materialised now: it is derived from partitions that this batch rewrites
    weeks = checkpointed(valid.select("week_start").unionByName(same_ids.select("week_start")).distinct())
    in_weeks = stored.join(weeks, "week_start", "left_semi").withColumn("service_date_text", F.date_format("service_date", "M/d/yyyy"))
    rivals = checkpointed(in_weeks.unionByName(valid).withColumn("_row", F.monotonically_increasing_id()))
    merged = first_per_key(rivals, ["service_id"], ["entered_at"], [*STORED_LINE.fieldNames(), "_row"])
    displaced = rivals.join(merged.select("_row"), "_row", "left_anti").withColumn("reason", F.lit("duplicate_key"))
    bad = lines.where("service_date is null").withColumn("reason", F.lit("bad_date"))
    quarantine_batch(bad.unionByName(displaced, allowMissingColumns=True).select(*REJECT_SCHEMA.fieldNames()), f"{base}/line_rejects", number)

    kept = merged.select(*STORED_LINE.fieldNames())
    emptied = weeks.join(kept, "week_start", "left_anti")
    write_partitioned(kept.unionByName(emptied, allowMissingColumns=True), lines_path, ["week_start"], mode="overwrite")
    totals = I.weekly_totals(kept).select(*TOTALS.fieldNames()).unionByName(emptied, allowMissingColumns=True)
    write_partitioned(totals, f"{base}/totals", ["week_start"], mode="overwrite")


def run_service_totals_stream(
    spark: SparkSession,
    source_dir: str,
    base: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (or resume) the totals stream over raw Parquet files arriving in
    ``source_dir``; returns the streaming query."""
    stream = (
        spark.readStream.schema(SERVICE_LINE_RAW)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(lambda df, number: merge_batch(df, base, number)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_lines(spark: SparkSession, base: str) -> DataFrame:
    """The stored lines, one per service."""
    return read_store(spark, f"{base}/lines", STORED_LINE, F.col("service_id").isNotNull())


def totals_table(spark: SparkSession, base: str) -> DataFrame:
    """The weekly totals the stream maintains."""
    return read_store(spark, f"{base}/totals", TOTALS, F.col("n_lines") > 0)
