"""Billed service lines to weekly invoice reports.

An invoice is ``(account, week_start)`` with weeks starting on Monday.  One
shuffle on the invoice key serves totals, line counts and pages; line
numbers come from a distributed sort, so a very large invoice is never
numbered inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.calendar import mdy_text, monday_on_or_before, parse_mdy, strip_outer_space, week_label
from cadenza.operators.indexing import index_within
from cadenza.operators.lessons import first_per_key

STORED_COLUMNS = ["service_id", "account", "service_date", "service_rendered", "duration", "entered_at"]
INVOICE = ["account", "week_start"]

# Owner name that starts every report key.
DEFAULT_OWNER = "studio"

# Columns of a report line that are laid out on pages, in page order.
PAGE_COLUMNS = ["line_no", "service_date", "service_rendered", "duration", "total_week_duration"]


def normalise_lines(raw: DataFrame) -> DataFrame:
    """Account trimmed and lower-cased, ``service_date`` parsed (null if bad),
    original date text kept as ``service_date_text``."""
    return raw.select(
        "service_id",
        F.lower(strip_outer_space("account")).alias("account"),
        parse_mdy("service_date").alias("service_date"),
        F.col("service_date").alias("service_date_text"),
        "service_rendered",
        "duration",
        "entered_at",
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Normalised lines with ``reason``: ``bad_date``, ``duplicate_key`` for a
    later valid row of a service_id in ``(entered_at, service_id)`` order, or
    null when the line is stored."""
    norm = normalise_lines(raw).withColumn("_row", F.monotonically_increasing_id())
    firsts = (
        norm.where(F.col("service_date").isNotNull())
        .groupBy("service_id")
        .agg(F.min(F.struct("entered_at", "_row")).alias("_first"))
    )
    mine = F.struct("entered_at", "_row")
    reason = (
        F.when(F.col("service_date").isNull(), F.lit("bad_date"))
        .when(mine != F.col("_first"), F.lit("duplicate_key"))
    )
    return norm.join(firsts, "service_id", "left").withColumn("reason", reason).drop("_row", "_first")


def stored_lines(raw: DataFrame) -> DataFrame:
    """The first valid line per service_id, as the invoice line table stores it."""
    valid = normalise_lines(raw).where(F.col("service_date").isNotNull()).drop("service_date_text")
    return first_per_key(valid, ["service_id"], ["entered_at"], STORED_COLUMNS)


def route_periods(lines: DataFrame) -> DataFrame:
    """Add ``week_start`` (Monday on or before the date), ``month_start`` and
    ``week_label``."""
    week = monday_on_or_before("service_date")
    return lines.withColumn("week_start", week).withColumn("month_start", F.trunc(week, "month")).withColumn(
        "week_label", week_label(week)
    )


def weekly_totals(lines: DataFrame) -> DataFrame:
    """Per account and week: ``n_lines`` and ``total_duration`` (non-null
    durations summed as a long, 0 when all are null)."""
    return lines.groupBy(*INVOICE).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.col("duration").cast("long")), F.lit(0)).cast("long").alias("total_duration"),
    )


def corrected_totals(raw: DataFrame) -> DataFrame:
    """Invoices whose total changes when each service_id counts with its latest valid
    line instead of its first: both totals and their ``difference``.

    A correction may move a line to another invoice, so an invoice may have no lines on one
    side; its total there is 0.  Both lines of a service_id come from one partial aggregate.
    """
    line = F.struct("entered_at", "account", "service_date", "duration")
    valid = normalise_lines(raw).where(F.col("service_date").isNotNull())
    both = valid.groupBy("service_id").agg(F.min(line).alias("billed"), F.max(line).alias("corrected"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("line")) for side in ("billed", "corrected")])
    lines = both.select(F.explode(sides).alias("_s")).select("_s.side", "_s.line.*")

    def total(side: str) -> Column:
        minutes = F.when(F.col("side") == F.lit(side), F.col("duration").cast("long"))
        return F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias(f"{side}_duration")

    totals = lines.groupBy("account", monday_on_or_before("service_date").alias("week_start")).agg(total("billed"), total("corrected"))
    difference = F.col("corrected_duration") - F.col("billed_duration")
    return totals.withColumn("difference", difference).where(F.col("difference") != F.lit(0))


def page_of(line_band: Column, column_band: Column, nv: int) -> Column:
    return line_band * F.lit(nv) + column_band + F.lit(1)


def page_label(line_band: Column, column_band: Column, page: Column) -> Column:
    return F.format_string("Part-%dx%d: Page-%d", line_band + F.lit(1), column_band + F.lit(1), page)


def report_rows(routed: DataFrame, owner: str = DEFAULT_OWNER, nh: int = 1, nv: int = 1) -> DataFrame:
    """One report row per stored line: title key, display date, line number,
    the invoice total on line 1 only, and the page of the line's first column
    band in an ``nh x nv`` grid."""
    numbered = index_within(routed, INVOICE, ["service_date", "service_id"], out="_idx")
    totals = weekly_totals(routed)
    rows = numbered.join(totals, INVOICE)
    line_no = (F.col("_idx") + F.lit(1)).cast("int")
    band = F.ceil(F.col("n_lines") / F.lit(nh))
    i = F.floor((line_no - F.lit(1)) / band).cast("int")
    page = page_of(i, F.lit(0), nv)
    return rows.select(
        F.concat(F.lit(f"{owner}_"), F.col("account"), F.lit("_invoice_for_"), F.col("week_label")).alias("report_key"),
        "account",
        "week_start",
        F.translate(F.substring(F.col("week_label"), 9, 1000), "_", "/").alias("display_date"),
        line_no.alias("line_no"),
        "service_id",
        "service_date",
        "service_rendered",
        "duration",
        F.when(line_no == F.lit(1), F.col("total_duration")).cast("long").alias("total_week_duration"),
        page.cast("int").alias("page"),
        page_label(i, F.lit(0), page).alias("page_label"),
    )


def message_map(report: DataFrame) -> DataFrame:
    """One JSON message per invoice mapping each service id (ascending) to the
    line's date (``M/d/yyyy``), description and duration; nulls are kept."""
    entry = F.struct(
        F.col("service_id"),
        F.struct(
            mdy_text("service_date").alias("service_date"),
            F.col("service_rendered").alias("service_rendered"),
            F.col("duration").alias("duration"),
        ).alias("fields"),
    )
    grouped = report.groupBy("report_key").agg(F.array_sort(F.collect_list(entry)).alias("_lines"))
    as_map = F.map_from_entries(F.transform("_lines", lambda s: F.struct(s["service_id"].cast("string"), s["fields"])))
    return grouped.select("report_key", F.to_json(as_map, {"ignoreNullFields": "false"}).alias("message"))


def flat_text(report: DataFrame) -> DataFrame:
    """Each invoice's cells in line order (id, date, description, duration),
    each followed by ``, ``, after one leading space, with every ``/`` removed."""
    cells = [
        F.col("service_id").cast("string"),
        mdy_text("service_date"),
        F.col("service_rendered"),
        F.col("duration").cast("string"),
    ]
    line_text = F.concat(*[F.concat(F.coalesce(c, F.lit("")), F.lit(", ")) for c in cells])
    grouped = report.groupBy("report_key").agg(F.array_sort(F.collect_list(F.struct("line_no", line_text.alias("t")))).alias("_l"))
    joined = F.concat(F.lit(" "), F.array_join(F.transform("_l", lambda s: s["t"]), ""))
    return grouped.select("report_key", F.translate(joined, "/", "").alias("text"))


def cell_pages(report: DataFrame, nh: int = 2, nv: int = 2) -> DataFrame:
    """Every cell (line x page column) of every invoice on exactly one page of
    an ``nh x nv`` grid; bands are rounded up so no cell is lost."""
    n_lines = report.groupBy("report_key").agg(F.max("line_no").alias("_n"))
    col_band = -(-len(PAGE_COLUMNS) // nv)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("col_idx")) for k, c in enumerate(PAGE_COLUMNS)])
    cells = report.select("report_key", "line_no").join(n_lines, "report_key").select(
        "report_key", "line_no", "_n", F.explode(columns).alias("_c")
    )
    band = F.ceil(F.col("_n") / F.lit(nh))
    i = F.floor((F.col("line_no") - F.lit(1)) / band).cast("int")
    j = F.floor(F.col("_c.col_idx") / F.lit(col_band)).cast("int")
    page = page_of(i, j, nv).cast("int")
    return cells.select(
        "report_key",
        "line_no",
        F.col("_c.column_name").alias("column_name"),
        page.alias("page"),
        page_label(i, j, page).alias("page_label"),
    )
