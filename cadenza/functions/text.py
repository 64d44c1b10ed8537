"""Text helpers shared by the lesson encoders and the lemmatiser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for an absent value once lesson text columns are encoded.
NO_ENTRY = "no entry added"


def tokenize(c: Column | str) -> Column:
    """Lower-case and split on runs of white space; empty tokens are dropped and
    punctuation is kept.  A null text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.lower(col), r"\s+"), lambda t: t != F.lit(""))


def is_missing_text(c: Column | str) -> Column:
    """Null, or exactly the text ``NaN`` (how a spreadsheet export writes a gap)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit("NaN"))


def is_missing_number(c: Column | str) -> Column:
    """Null or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)
