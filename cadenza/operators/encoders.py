"""Feature encoders whose fitted state is a table.

- maxima: ``X / max(X)`` per fitting group (signed maximum, null on a zero
  maximum);
- levels: categories ranked by descending count, ties in codepoint order,
  rendered as the text of a sparse one-hot vector with the last level dropped;
- vocabularies: distinct tokens numbered from 1 in codepoint order, and each
  text's token ids in order.

Every ``fit_*`` returns a DataFrame keyed by the fitting group (for example
``week_start``), so state can be stored and applied later to other data.
Applying joins the state back on equality keys; adaptive execution
broadcasts the state when its measured size is small and sort-merges
otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import NO_ENTRY, tokenize
from cadenza.operators.indexing import index_within

# Replaces a scaled status of exactly 0.0, so that it differs from "absent".
ZERO_STATUS_REPLACEMENT = 0.1


def fit_maxima(df: DataFrame, columns: list[str], group: list[str]) -> DataFrame:
    """Per group, the maximum of each column (NaN ignored): ``max_<c>``."""
    return df.groupBy(*group).agg(*[F.max(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(f"max_{c}") for c in columns])


def scale_by_max(value: Column, maximum: Column) -> Column:
    """``value / maximum``; null when either is null or the maximum is 0."""
    return F.try_divide(F.nanvl(value.cast("double"), F.lit(None).cast("double")), maximum)


def replace_zero(c: Column, replacement: float = ZERO_STATUS_REPLACEMENT) -> Column:
    """An exact 0.0 becomes ``replacement``; other values stay."""
    return F.when(c == F.lit(0.0), F.lit(replacement)).otherwise(c)


def stack_levels(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Long form ``keep..., column, level`` of several category columns; null
    reads as the no-entry text."""
    entries = [F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(NO_ENTRY)).alias("level")) for c in columns]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_s")).select(*keep, "_s.column", "_s.level")


def fit_levels(df: DataFrame, columns: list[str], group: list[str]) -> DataFrame:
    """Per group and column: ``level, n, rank`` (0-based, descending count,
    ties in codepoint order) and ``k``, the number of levels.

    One scan serves every column; counting is a partial aggregate, and the
    rank window runs over the small table of distinct levels.
    """
    counts = stack_levels(df, columns, group).groupBy(*group, "column", "level").agg(F.count(F.lit(1)).alias("n"))
    by_column = Window.partitionBy(*group, "column")
    return counts.withColumn("rank", F.row_number().over(by_column.orderBy(F.desc("n"), F.asc("level"))) - 1).withColumn(
        "k", F.count(F.lit(1)).over(by_column)
    )


def one_hot_text(rank: Column, k: Column) -> Column:
    """Text of a one-hot vector of size ``k - 1`` whose last level is all zeros:
    ``(k-1,[i],[1.0])`` or ``(k-1,[],[])``.  A null rank (unseen level) gives
    the all-zero vector."""
    size = (k - F.lit(1)).cast("string")
    hot = F.concat(F.lit("("), size, F.lit(",["), rank.cast("string"), F.lit("],[1.0])"))
    cold = F.concat(F.lit("("), size, F.lit(",[],[])"))
    return F.when(rank < k - F.lit(1), hot).otherwise(cold)


def apply_levels(df: DataFrame, levels: DataFrame, columns: list[str], group: list[str]) -> DataFrame:
    """Add ``<c>_ohv`` for each column from level state fitted per ``group``."""
    out = df
    for c in columns:
        state = levels.where(F.col("column") == F.lit(c))
        ranks = state.select(*group, F.col("level").alias("_level"), F.col("rank").alias("_rank"))
        sizes = state.select(*group, F.col("k").alias("_k")).distinct()
        out = (
            out.withColumn("_level", F.coalesce(F.col(c), F.lit(NO_ENTRY)))
            .join(ranks, [*group, "_level"], "left")
            .join(sizes, group, "left")
            .withColumn(f"{c}_ohv", one_hot_text(F.col("_rank"), F.col("_k")))
            .drop("_level", "_rank", "_k")
        )
    return out


def explode_tokens(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Long form ``keep..., column, pos, token`` of the tokens of text columns
    (null text reads as the no-entry text)."""
    parts = [
        df.select(*keep, F.lit(c).alias("column"), F.posexplode(tokenize(F.coalesce(F.col(c), F.lit(NO_ENTRY)))).alias("pos", "token"))
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def fit_vocab(tokens: DataFrame, group: list[str]) -> DataFrame:
    """Per group and column, the distinct tokens as ``term`` numbered from 1 in
    codepoint order as ``term_id``.  Distinct runs first, so repeated tokens
    collapse map-side; numbering is a distributed index, so a large
    vocabulary is not numbered inside one task."""
    distinct = tokens.select(*group, "column", F.col("token").alias("term")).distinct()
    numbered = index_within(distinct, [*group, "column"], ["term"], out="_i")
    return numbered.withColumn("term_id", (F.col("_i") + F.lit(1)).cast("long")).drop("_i")


def apply_vocab(
    df: DataFrame,
    tokens: DataFrame,
    vocab: DataFrame,
    columns: list[str],
    row_key: list[str],
    group: list[str],
    unknown_id: int | None = None,
) -> DataFrame:
    """Add ``<c>_vect``: each text's token ids in text order, repeats kept.

    Tokens join the vocabulary on equality keys and regroup per row; an
    unknown token gives ``unknown_id`` (null when it is None).  Texts without
    tokens give an empty list.
    """
    ids = tokens.join(
        vocab.withColumnRenamed("term", "token"),
        [*group, "column", "token"],
        "left",
    ).withColumn("term_id", F.coalesce(F.col("term_id"), F.lit(unknown_id).cast("long")))
    per_row = ids.groupBy(*row_key).agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("column") == F.lit(c), F.struct("pos", "term_id")))).alias(f"_{c}")
            for c in columns
        ]
    )
    per_row = per_row.select(*row_key, *[F.transform(F.col(f"_{c}"), lambda s: s["term_id"]).alias(f"{c}_vect") for c in columns])
    out = df.join(per_row, row_key, "left")
    for c in columns:
        out = out.withColumn(f"{c}_vect", F.coalesce(F.col(f"{c}_vect"), F.array().cast("array<bigint>")))
    return out


def fixed_width(ids: Column, n: int, divisor: Column) -> Column:
    """The first ``n`` ids padded with 0 to length ``n``, each divided by
    ``divisor``; padding stays 0.0."""
    padded = F.slice(F.concat(ids.cast("array<double>"), F.array_repeat(F.lit(0.0), n)), 1, n)
    return F.transform(padded, lambda x: F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x / divisor.cast("double")))
