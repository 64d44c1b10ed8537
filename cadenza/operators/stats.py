"""Column statistics: profiles, pairwise correlation, percentile cutoffs and
trimmed histograms.

Each is a single aggregation (partial on the map side) over the input, so
only small summaries cross the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, text_columns: list[str], numeric_columns: list[str], order: list[str]) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_missing, n_distinct, min,
    max, mean, stddev`` (sample standard deviation; the last four null for
    text columns)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in order:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__missing"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
        if c in numeric_columns:
            aggs += [
                F.min(c).cast("double").alias(f"{c}__min"),
                F.max(c).cast("double").alias(f"{c}__max"),
                F.avg(c).alias(f"{c}__mean"),
                F.stddev_samp(c).alias(f"{c}__stddev"),
            ]
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    entries = []
    for c in order:
        numeric = c in numeric_columns
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_n").cast("long").alias("n_rows"),
                F.col(f"{c}__missing").cast("long").alias("n_missing"),
                F.col(f"{c}__distinct").cast("long").alias("n_distinct"),
                (F.col(f"{c}__min") if numeric else null).alias("min"),
                (F.col(f"{c}__max") if numeric else null).alias("max"),
                (F.col(f"{c}__mean") if numeric else null).alias("mean"),
                (F.col(f"{c}__stddev") if numeric else null).alias("stddev"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per pair ``(column_a, column_b)``, a before b in ``columns``:
    ``n`` complete rows and their Pearson correlation, null when ``n < 2`` or
    either column is constant on those rows.

    Written as ``covar_pop / (stddev_pop * stddev_pop)`` over each pair's
    complete rows, since ``corr`` raises on a constant column under ANSI mode.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(F.col(a)) & ~F.isnan(F.col(b))
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        tag = f"{a}__{b}"
        aggs += [
            F.count(x).alias(f"{tag}__n"),
            F.covar_pop(x, y).alias(f"{tag}__cov"),
            F.stddev_pop(x).alias(f"{tag}__sa"),
            F.stddev_pop(y).alias(f"{tag}__sb"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for a, b in pairs:
        tag = f"{a}__{b}"
        n = F.col(f"{tag}__n").cast("long")
        denom = F.col(f"{tag}__sa") * F.col(f"{tag}__sb")
        corr = F.when((n >= 2) & (denom > 0), F.try_divide(F.col(f"{tag}__cov"), denom))
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.alias("n"), corr.alias("correlation")))
    return wide.select(F.inline(F.array(*entries)))


def stack_measures(df: DataFrame, measures: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form ``keep..., measure, value`` of several numeric columns."""
    keep = keep or []
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_m")).select(*keep, "_m.measure", "_m.value")


def exact_percentile(df: DataFrame, measures: list[str], q: float, bins: int = 4096) -> DataFrame:
    """``measure, cutoff``: the ``q`` quantile of each measure with linear
    interpolation between the two nearest ranks (nulls and NaN ignored).

    No value is sorted.  Values are counted in equal bins, then those of the bin that holds the wanted rank are counted in
    finer bins, until a bin has a single value: a few passes, each a partial aggregate.  The driver sees ``bins`` counts per measure.
    """
    values = stack_measures(df, measures).where(F.col("value").isNotNull() & ~F.isnan("value")).persist()
    try:
        ranges = {
            row.measure: _Range(row.lo, row.hi, row.n, int(q * (row.n - 1)))
            for row in values.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n")).collect()
        }
        fractions = {measure: q * (r.n - 1) % 1 for measure, r in ranges.items()}
        while open_ranges := {measure: r for measure, r in ranges.items() if r.lo < r.hi}:
            bin_of = F.lit(None).cast("long")
            for measure, r in open_ranges.items():
                inside = (F.col("measure") == measure) & F.col("value").between(r.lo, r.hi)
                # Halves, so that the width of a range is never infinite.
                share = (F.col("value") / 2 - r.lo / 2) / (r.hi / 2 - r.lo / 2)
                bin_of = F.when(inside, F.floor(share * bins)).otherwise(bin_of)
            binned = values.withColumn("bin", bin_of).where("bin is not null").groupBy("measure", "bin")
            counts = binned.agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n")).orderBy("measure", "bin").collect()
            for measure, r in open_ranges.items():
                r.narrow([(row.lo, row.hi, row.n) for row in counts if row.measure == measure])
    finally:
        values.unpersist()
    cutoffs = [(measure, r.lo + fractions[measure] * (r.following() - r.lo)) for measure, r in ranges.items()]
    return df.sparkSession.createDataFrame(cutoffs, "measure string, cutoff double")


@dataclass
class _Range:
    """The ``n`` values from ``lo`` to ``hi``, among them that of the wanted ``rank``, counted from the first one in the range."""

    lo: float
    hi: float
    n: int
    rank: int
    #: The smallest value beyond the range, if any.
    above: float | None = None

    def narrow(self, bins: list[tuple[float, float, int]]) -> None:
        """Go on with the bin (its least and largest value and its count) that holds the rank."""
        for (lo, hi, n), following in zip(bins, [*bins[1:], None]):
            if self.rank < n:
                self.lo, self.hi, self.n = lo, hi, n
                self.above = following[0] if following else self.above
                if self.rank == n - 1:
                    self.lo, self.n, self.rank = hi, 1, 0
                return
            self.rank -= n

    def following(self) -> float:
        """The value at the next rank, once the range is down to one value; that value itself if there is none."""
        return self.lo if self.rank + 1 < self.n or self.above is None else self.above


def approx_percentile(df: DataFrame, measures: list[str], q: float, relative_error: float = 0.001) -> DataFrame:
    """``measure, cutoff``: a value whose rank is within ``relative_error * n`` of
    ``q * (n - 1)``, from a mergeable quantile sketch of bounded size."""
    accuracy = int(round(1.0 / relative_error))
    long = stack_measures(df, measures).where(F.col("value").isNotNull())
    return long.groupBy("measure").agg(F.percentile_approx(F.col("value"), F.lit(q), F.lit(accuracy)).alias("cutoff"))


def equal_bins(values: DataFrame, bounds: DataFrame, bins: int) -> DataFrame:
    """Count ``values`` (``measure, value``) in ``bins`` equal bins per measure.

    ``bounds`` holds ``measure, lo, hi``.  Values outside ``[lo, hi]`` are left
    out; ``hi`` falls in the last bin; when ``lo = hi`` every value in range
    falls in bin 1.  ``bounds`` has one row per measure and is broadcast, so
    values stay where they are until they are counted.  Empty bins count 0.  Output: ``measure, bin, lower,
    upper, n``.
    """
    joined = values.join(F.broadcast(bounds), "measure").where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.try_divide(F.col("value") - F.col("lo"), width) * F.lit(bins)).cast("int") + F.lit(1)
    binned = joined.withColumn(
        "bin", F.when(width == F.lit(0.0), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - F.lit(1)) * step).alias("lower"),
        (F.col("lo") + F.col("bin") * step).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
