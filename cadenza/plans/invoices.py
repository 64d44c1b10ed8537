"""Invoice jobs over billed service lines, each a function of ``(spark, data_dir)``.

All of them start from the lines the append stores: the first line per
service_id with a real ``M/d/yyyy`` date, in ``(entered_at, service_id)``
order, account trimmed and lower-cased.  Weeks start on Monday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import invoices as I
from cadenza.session import run_dir
from cadenza.sources.store import append_new, append_rejects, read_store, stored_near, write_partitioned
from cadenza.sources.tables import read_table

STORED_LINE = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("service_rendered", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("week_start", T.DateType()),
    ]
)

ROUTED_LINE = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("week_label", T.StringType()),
    ]
)

# ------------------------------------------------------------------ SQL

STORED_LINES_SQL = r"""
SELECT service_id, account, service_date, service_rendered, duration, entered_at FROM (
  SELECT service_id, lower(regexp_replace(account, '^\s+|\s+$', '', 'g')) AS account,
    CASE WHEN regexp_matches(regexp_replace(service_date, '^\s+|\s+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN try_strptime(regexp_replace(service_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')::DATE END AS service_date,
    service_rendered, duration, entered_at
  FROM service_lines)
WHERE service_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY entered_at) = 1
"""

ROUTED_LINES_SQL = f"""
SELECT service_id, account, service_date, ws AS week_start, date_trunc('month', ws)::DATE AS month_start,
  'week_of_' || month(ws) || '_' || day(ws) || '_' || year(ws) AS week_label
FROM (SELECT *, date_trunc('week', service_date)::DATE AS ws FROM ({STORED_LINES_SQL}))
"""

WEEKLY_TOTALS_SQL = f"""
SELECT account, date_trunc('week', service_date)::DATE AS week_start, count(*) AS n_lines,
  coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM ({STORED_LINES_SQL}) GROUP BY ALL
"""

_LATEST_LINES_SQL = STORED_LINES_SQL.replace("ORDER BY entered_at", "ORDER BY entered_at DESC")

INVOICE_CORRECTIONS_SQL = f"""
SELECT account, week_start, sum(billed)::BIGINT AS billed_duration, sum(corrected)::BIGINT AS corrected_duration,
  (sum(corrected) - sum(billed))::BIGINT AS difference
FROM (
  SELECT account, date_trunc('week', service_date)::DATE AS week_start, coalesce(duration, 0) AS billed, 0 AS corrected
  FROM ({STORED_LINES_SQL})
  UNION ALL
  SELECT account, date_trunc('week', service_date)::DATE, 0, coalesce(duration, 0) FROM ({_LATEST_LINES_SQL}))
GROUP BY account, week_start HAVING sum(corrected) <> sum(billed)
"""

INVOICE_REPORT_SQL = f"""
WITH s AS ({STORED_LINES_SQL}),
r AS (
  SELECT s.*, date_trunc('week', service_date)::DATE AS week_start,
    'week_of_' || month(date_trunc('week', service_date)) || '_' || day(date_trunc('week', service_date)) || '_'
      || year(date_trunc('week', service_date)) AS week_label
  FROM s),
n AS (
  SELECT r.*, row_number() OVER (PARTITION BY account, week_start ORDER BY service_date, service_id) AS line_no,
    count(*) OVER (PARTITION BY account, week_start) AS n_lines,
    coalesce(sum(duration) OVER (PARTITION BY account, week_start), 0) AS tot
  FROM r)
SELECT 'studio_' || account || '_invoice_for_' || week_label AS report_key, account, week_start,
  replace(substr(week_label, 9), '_', '/') AS display_date, line_no::INT AS line_no, service_id, service_date,
  service_rendered, duration, CASE WHEN line_no = 1 THEN tot::BIGINT END AS total_week_duration,
  (floor((line_no - 1) / n_lines) + 1)::INT AS page,
  'Part-' || (floor((line_no - 1) / n_lines) + 1)::INT || 'x1: Page-' || (floor((line_no - 1) / n_lines) + 1)::INT AS page_label
FROM n
"""

INVOICE_MESSAGE_MAP_SQL = f"""
SELECT report_key, '{{' || string_agg(to_json(service_id::VARCHAR) || ':' || json_object(
    'service_date', month(service_date) || '/' || day(service_date) || '/' || year(service_date),
    'service_rendered', service_rendered, 'duration', duration)::VARCHAR, ',' ORDER BY service_id) || '}}' AS message
FROM ({INVOICE_REPORT_SQL}) GROUP BY report_key
"""

INVOICE_FLAT_TEXT_SQL = f"""
SELECT report_key, replace(' ' || string_agg(
    coalesce(service_id::VARCHAR, '') || ', ' ||
    coalesce(month(service_date) || '/' || day(service_date) || '/' || year(service_date), '') || ', ' ||
    coalesce(service_rendered, '') || ', ' || coalesce(duration::VARCHAR, '') || ', ', '' ORDER BY line_no), '/', '') AS text
FROM ({INVOICE_REPORT_SQL}) GROUP BY report_key
"""

INVOICE_PAGES_SQL = f"""
WITH r AS (SELECT report_key, line_no, max(line_no) OVER (PARTITION BY report_key) AS n FROM ({INVOICE_REPORT_SQL})),
c AS (SELECT unnest(['line_no', 'service_date', 'service_rendered', 'duration', 'total_week_duration']) AS column_name,
             unnest([0, 1, 2, 3, 4]) AS k),
p AS (
  SELECT r.report_key, r.line_no, c.column_name,
    floor((r.line_no - 1) / ceil(r.n / 2))::INT AS i, floor(c.k / 3)::INT AS j
  FROM r, c)
SELECT report_key, line_no, column_name, i * 2 + j + 1 AS page,
  'Part-' || (i + 1) || 'x' || (j + 1) || ': Page-' || (i * 2 + j + 1) AS page_label
FROM p
"""

# ------------------------------------------------------------------ jobs

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("service_date_text", T.StringType()),
        T.StructField("service_rendered", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def append_service_lines(raw: DataFrame, base: str) -> None:
    """Keyed append of a batch into ``base/lines`` (partitioned by week);
    rejected lines, with their reason, go to ``base/line_rejects``.  Lines
    whose service_id an earlier batch stored are rejected as duplicates; a
    rerun of the same batch adds nothing."""
    path = f"{base}/lines"
    existing = stored_near(raw, path, ["service_id"], STORED_LINE, ["week_start"]).select("service_id", F.col("entered_at").alias("_stored_at"))
    batch_rejects = I.classify_lines(raw).where(F.col("reason").isNotNull())
    candidates = I.stored_lines(raw)
    late = (
        candidates.join(existing, "service_id")
        .where(F.col("entered_at") != F.col("_stored_at"))
        .select(
            "service_id",
            "account",
            F.date_format("service_date", "M/d/yyyy").alias("service_date_text"),
            "service_rendered",
            "duration",
            "entered_at",
            F.lit("duplicate_key").alias("reason"),
        )
    )
    rejects = batch_rejects.select(*REJECT_SCHEMA.fieldNames()).unionByName(late)
    append_rejects(rejects, f"{base}/line_rejects", ["service_id", "entered_at", "reason"])
    fresh = candidates.withColumn("week_start", I.monday_on_or_before("service_date"))
    append_new(fresh, path, ["service_id"], STORED_LINE, ["week_start"])


def service_line_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all service lines as one batch; return the stored lines."""
    return _stored_at(spark, data_dir, run_dir(spark, "service_line_append")).select(*I.STORED_COLUMNS)


def period_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stored lines to their billing week and month, label the week, and
    write them partitioned by month and week."""
    base = run_dir(spark, "period_routing")
    lines = I.stored_lines(read_table(spark, data_dir, "service_lines"))
    routed = I.route_periods(lines).select(*ROUTED_LINE.fieldNames())
    write_partitioned(routed, f"{base}/periods", ["month_start", "week_start"])
    return read_store(spark, f"{base}/periods", ROUTED_LINE)


def read_period(spark: SparkSession, path: str, week_start) -> DataFrame:
    """One billing week of routed lines, read through its partition only."""
    return read_store(spark, path, ROUTED_LINE, where=F.col("week_start") == F.lit(week_start))


def weekly_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed minutes per account and Monday week."""
    lines = I.stored_lines(read_table(spark, data_dir, "service_lines"))
    return I.weekly_totals(I.route_periods(lines))


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices to issue again, since corrections to their lines change the weekly total."""
    return I.corrected_totals(read_table(spark, data_dir, "service_lines"))


def build_report(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Append new lines (quarantining rejects), build every invoice's report
    rows in one job, and write them grouped per invoice."""
    stored = _stored_at(spark, data_dir, base)
    report = I.report_rows(I.route_periods(stored.select(*I.STORED_COLUMNS)))
    (
        report.repartition("report_key")
        .sortWithinPartitions("report_key", "line_no")
        .write.mode("overwrite")
        .parquet(f"{base}/report")
    )
    return spark.read.parquet(f"{base}/report")


def _stored_at(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    append_service_lines(read_table(spark, data_dir, "service_lines"), base)
    return read_store(spark, f"{base}/lines", STORED_LINE)


def invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of every weekly invoice: titles, labels, line numbers,
    totals on the first line and pages."""
    return build_report(spark, data_dir, run_dir(spark, "invoice_report"))


def _report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = I.stored_lines(read_table(spark, data_dir, "service_lines"))
    return I.report_rows(I.route_periods(lines))


def invoice_message_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per invoice, service id to the line's other fields."""
    return I.message_map(_report_rows(spark, data_dir))


def invoice_flat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's cells flattened into one line of text."""
    return I.flat_text(_report_rows(spark, data_dir))


def invoice_pages(spark: SparkSession, data_dir: str, nh: int = 2, nv: int = 2) -> DataFrame:
    """Every cell of every invoice report on one page of an ``nh x nv`` grid."""
    return I.cell_pages(_report_rows(spark, data_dir), nh, nv)
