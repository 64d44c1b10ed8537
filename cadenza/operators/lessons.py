"""Lesson record rules: validation, first row per key, corrections, defaults
and the clean projection.

A lesson record is keyed by ``(week_start, name)``, names compared exactly as
entered.  Deduplication is expressed as an aggregation (``min`` of a struct
led by the order columns), so Spark combines rows map-side before the shuffle
and a student with a huge number of rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import is_missing_number, is_missing_text

RAW_COLUMNS = [
    "entry_id",
    "week_start",
    "name",
    "instrument",
    "lesson_location",
    "contact_info",
    "lesson_time",
    "day_of_study",
    "age",
    "lesson_material",
    "keyword_comments",
    "status",
    "entered_at",
]

KEY = ["week_start", "name"]

# Longest value, in characters, that the lesson table accepts per text column.
LENGTH_LIMITS = {
    "name": 25,
    "instrument": 25,
    "lesson_location": 10,
    "contact_info": 40,
    "day_of_study": 25,
    "lesson_material": 200,
    "keyword_comments": 50,
}

# Defaults of the clean table: the text 'NaN' or null in contact_info and
# day_of_study, and null lesson_time and age, become these values.
CONTACT_DEFAULT = "contact thru store"
DAY_DEFAULT = "Thursday"
TIME_DEFAULT = 440.0
AGE_DEFAULT = 14.6

# Defaults of a partial record entered with only a few fields.
PARTIAL_TEXT_DEFAULT = "NONE"
PARTIAL_STATUS_DEFAULT = 0.0

# The ten lesson fields (everything but the intake bookkeeping columns).
LESSON_FIELDS = [
    "name",
    "instrument",
    "lesson_location",
    "contact_info",
    "lesson_time",
    "day_of_study",
    "age",
    "lesson_material",
    "keyword_comments",
    "status",
]


def rule_violation() -> Column:
    """The first table rule a raw record breaks, or null.

    Order: ``null_name``, ``null_material``, ``too_long``.
    """
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False)) for c, n in LENGTH_LIMITS.items()],
    )
    return (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("lesson_material").isNull(), F.lit("null_material"))
        .when(too_long, F.lit("too_long"))
    )


def _first_struct(order: list[str], rest: list[str]) -> Column:
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))


def first_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep the first row of each key in ``order`` (ties: the remaining columns).

    A ``min`` over a struct led by the order columns is a partial aggregate,
    so duplicates collapse before the shuffle.
    """
    rest = [c for c in columns if c not in order and c not in key]
    agg = df.groupBy(*key).agg(_first_struct(order, rest).alias("_first"))
    return agg.select(*[F.col(k) for k in key], *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*columns)


def last_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep the last row of each key in ``order``."""
    rest = [c for c in columns if c not in order and c not in key]
    agg = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_last"))
    return agg.select(*[F.col(k) for k in key], *[F.col(f"_last.{c}").alias(c) for c in order + rest]).select(*columns)


def classify_lessons(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: null when the row is accepted, else the first
    rule broken, or ``duplicate_key`` for a row whose key already has an
    earlier valid row in ``(entered_at, entry_id)`` order.

    The first valid row per key comes from an aggregate and is joined back;
    of two identical rows at most one is accepted.
    """
    tagged = raw.withColumn("_row", F.monotonically_increasing_id()).withColumn("_rule", rule_violation())
    firsts = (
        tagged.where(F.col("_rule").isNull())
        .groupBy(*KEY)
        .agg(F.min(F.struct("entered_at", "entry_id", "_row")).alias("_first"))
    )
    mine = F.struct("entered_at", "entry_id", "_row")
    reason = F.coalesce(F.col("_rule"), F.when(mine != F.col("_first"), F.lit("duplicate_key")))
    return tagged.join(firsts, KEY, "left").select(*RAW_COLUMNS, reason.alias("reason"))


def validate_lessons(raw: DataFrame) -> DataFrame:
    """One row per input row: ``entry_id, week_start, name, accepted, reason``."""
    return classify_lessons(raw).select(
        "entry_id", "week_start", "name", F.col("reason").isNull().alias("accepted"), "reason"
    )


def first_valid_lessons(raw: DataFrame) -> DataFrame:
    """The rows a keyed append stores: the first valid row per key in
    ``(entered_at, entry_id)`` order, all 13 columns unchanged."""
    valid = raw.where(rule_violation().isNull())
    return first_per_key(valid, KEY, ["entered_at", "entry_id"], RAW_COLUMNS)


def current_lessons(raw: DataFrame) -> DataFrame:
    """One row per key: the latest ``entered_at``, ties to the larger ``entry_id``."""
    named = raw.where(F.col("name").isNotNull())
    return last_per_key(named, KEY, ["entered_at", "entry_id"], RAW_COLUMNS)


def complete_partial(raw: DataFrame) -> DataFrame:
    """Fill the defaults of a partial record: text ``NONE`` for instrument,
    location and material, status 0.0 for null or NaN.  One row per entry_id."""
    named = raw.where(F.col("name").isNotNull())
    filled = named.select(
        *[
            F.coalesce(F.col(c), F.lit(PARTIAL_TEXT_DEFAULT)).alias(c)
            if c in ("instrument", "lesson_location", "lesson_material")
            else F.when(is_missing_number("status"), F.lit(PARTIAL_STATUS_DEFAULT)).otherwise(F.col("status")).alias(c)
            if c == "status"
            else F.col(c)
            for c in RAW_COLUMNS
        ]
    )
    return first_per_key(filled, ["entry_id"], ["entered_at"], RAW_COLUMNS)


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep rows where none of the ten lesson fields is null, NaN or the text 'NaN'."""
    missing = []
    for c in LESSON_FIELDS:
        if c in ("age", "status"):
            missing.append(is_missing_number(c))
        elif c == "lesson_time":
            missing.append(F.col(c).isNull())
        else:
            missing.append(is_missing_text(c))
    return raw.where(~reduce(lambda a, b: a | b, missing))


def clean_lessons(stored: DataFrame) -> DataFrame:
    """Impute the defaults and standardise names and types of stored records."""
    return stored.select(
        "week_start",
        "name",
        "instrument",
        "lesson_location",
        "lesson_material",
        "keyword_comments",
        F.nanvl(F.col("status"), F.lit(None).cast("double")).alias("status"),
        F.when(is_missing_text("contact_info"), F.lit(CONTACT_DEFAULT)).otherwise(F.col("contact_info")).alias("contact"),
        F.when(is_missing_text("day_of_study"), F.lit(DAY_DEFAULT)).otherwise(F.col("day_of_study")).alias("lesson_day"),
        F.coalesce(F.col("lesson_time").cast("double"), F.lit(TIME_DEFAULT)).alias("time_of_lesson"),
        F.when(is_missing_number("age"), F.lit(AGE_DEFAULT)).otherwise(F.col("age")).alias("age"),
    )
