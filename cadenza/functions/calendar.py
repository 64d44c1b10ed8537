"""Calendar helpers for billing periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A billed date as entered: one- or two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_mdy(c: Column | str) -> Column:
    """``M/d/yyyy`` text (outer white space ignored) to a date; null for any
    other form (ISO text, empty text) or an impossible calendar date."""
    text = strip_outer_space(c)
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday on or before a date (``dayofweek``: Sunday 1 ... Saturday 7)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))


def mdy_text(d: Column | str) -> Column:
    """A date as ``M/d/yyyy`` without leading zeros."""
    col = F.col(d) if isinstance(d, str) else d
    return F.concat_ws("/", F.month(col).cast("string"), F.dayofmonth(col).cast("string"), F.year(col).cast("string"))


def week_label(week_start: Column | str) -> Column:
    """``week_of_{month}_{day}_{year}`` of a week's first day, without leading zeros."""
    col = F.col(week_start) if isinstance(week_start, str) else week_start
    return F.concat(
        F.lit("week_of_"),
        F.concat_ws("_", F.month(col).cast("string"), F.dayofmonth(col).cast("string"), F.year(col).cast("string")),
    )
