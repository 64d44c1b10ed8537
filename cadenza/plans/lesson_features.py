"""Clean lessons to model-ready feature rows, fitted per week or from saved state.

A feature row holds a dense ``student_id`` (the rank of the name within its
week), three max-scaled numbers, the one-hot text of four categories, and
the token id lists of the two text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.keys import uniform
from cadenza.operators import encoders as E
from cadenza.operators.indexing import index_within
from cadenza.session import checkpointed
from cadenza.sources.csv_io import render_list, write_csv
from cadenza.sources.store import write_partitioned

NUMERIC = ["time_of_lesson", "age", "status"]
CATEGORIES = ["instrument", "lesson_location", "contact", "lesson_day"]
TEXTS = ["keyword_comments", "lesson_material"]
WEEK = ["week_start"]
ROW_KEY = ["week_start", "name"]

FEATURE_COLUMNS = [
    "week_start",
    "student_id",
    "normalized_time_of_lesson",
    "normalized_age",
    "normalized_status",
    "instrument_ohv",
    "lesson_location_ohv",
    "contact_ohv",
    "lesson_day_ohv",
    "keyword_comments_vect",
    "lesson_material_vect",
]


def student_ids(clean: DataFrame) -> DataFrame:
    """``week_start, name, student_id``: the 0-based rank of the name within its
    week in codepoint order."""
    return index_within(clean.select(*ROW_KEY), WEEK, ["name"], out="student_id")


def fit_state(clean: DataFrame, group: list[str] = WEEK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit maxima, level ranks and vocabularies per ``group``."""
    maxima = E.fit_maxima(clean, NUMERIC, group)
    levels = E.fit_levels(clean, CATEGORIES, group)
    vocab = E.fit_vocab(E.explode_tokens(clean, TEXTS, group), group)
    return maxima, levels, vocab


def _scaled(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC:
        out = out.withColumn(f"normalized_{c}", E.scale_by_max(F.col(c), F.col(f"max_{c}")))
    return out.withColumn("normalized_status", E.replace_zero(F.col("normalized_status")))


def encode_weekly(clean: DataFrame, ids: DataFrame, maxima: DataFrame, levels: DataFrame, vocab: DataFrame) -> DataFrame:
    """Encode each week with the state fitted on that same week."""
    tokens = E.explode_tokens(clean, TEXTS, ROW_KEY)
    rows = _scaled(clean.join(maxima, WEEK, "left"))
    rows = E.apply_levels(rows, levels, CATEGORIES, WEEK)
    rows = E.apply_vocab(rows, tokens, vocab, TEXTS, ROW_KEY, WEEK)
    return rows.join(ids, ROW_KEY).select(*FEATURE_COLUMNS)


def lesson_features_from_clean(clean: DataFrame) -> DataFrame:
    """Feature rows of every week, each week fitted and encoded alone."""
    maxima, levels, vocab = fit_state(clean)
    return encode_weekly(clean, student_ids(clean), maxima, levels, vocab)


def write_features(clean: DataFrame, base: str, batch: int = 0) -> None:
    """Fit and encode the weeks of ``clean`` and write: the student_id to name
    mapping, the fitted maxima, level ranks and vocabularies (small tables
    keyed by week), the feature table partitioned by week, and a CSV export of these weeks
    with lists as ``[a, b]``.

    The small tables and the export have a folder per ``batch``.  Repeating a stopped batch under its number replaces all that it
    left there, even if its weeks have other records by now.
    """
    spark = clean.sparkSession
    state = []
    for name, table in zip(("student_ids", "state_maxima", "state_levels", "state_vocab"), (student_ids(clean), *fit_state(clean))):
        table.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch}")
        state.append(spark.read.parquet(f"{base}/{name}/batch={batch}"))
    features = checkpointed(encode_weekly(clean, *state))
    write_partitioned(features, f"{base}/features", WEEK, "overwrite")
    csv_rows = features.select(*[render_list(c).alias(c) if c.endswith("_vect") else F.col(c) for c in FEATURE_COLUMNS])
    write_csv(csv_rows, f"{base}/features_csv/batch={batch}")


def read_features(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/features").select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- saved state


def save_state(reference: DataFrame, state_dir: str) -> None:
    """Fit maxima, levels and vocabularies on all ``reference`` rows together and
    store them as three tables below ``state_dir``."""
    maxima, levels, vocab = fit_state(reference, [])
    maxima.write.mode("overwrite").parquet(f"{state_dir}/maxima")
    levels.write.mode("overwrite").parquet(f"{state_dir}/levels")
    vocab.write.mode("overwrite").parquet(f"{state_dir}/vocab")


def encode_with_state(clean: DataFrame, state_dir: str) -> DataFrame:
    """Feature rows of every week, encoded with the state stored in ``state_dir``."""
    return add_encoded(clean, state_dir).join(student_ids(clean), ROW_KEY).select(*FEATURE_COLUMNS)


def add_encoded(clean: DataFrame, state_dir: str) -> DataFrame:
    """Add the encoded columns to clean rows, from the state stored in ``state_dir``.

    The maxima and the number of levels per category are fitted summaries of
    a handful of numbers and are read to the driver as literals; level ranks
    and vocabularies stay tables and are joined.  Unseen levels give the
    all-zero vector; unseen tokens give id 0.
    """
    spark = clean.sparkSession
    maxima_row = spark.read.parquet(f"{state_dir}/maxima").first()
    levels = spark.read.parquet(f"{state_dir}/levels")
    vocab = spark.read.parquet(f"{state_dir}/vocab")
    k_by_column = {r["column"]: r["k"] for r in levels.select("column", "k").distinct().collect()}

    rows = clean
    for c in NUMERIC:
        maximum = maxima_row[f"max_{c}"] if maxima_row is not None else None
        rows = rows.withColumn(f"normalized_{c}", E.scale_by_max(F.col(c), F.lit(maximum).cast("double")))
    rows = rows.withColumn("normalized_status", E.replace_zero(F.col("normalized_status")))
    for c in CATEGORIES:
        ranks = levels.where(F.col("column") == F.lit(c)).select(F.col("level").alias("_level"), F.col("rank").alias("_rank"))
        k = F.lit(k_by_column.get(c, 0)).cast("long")
        rows = (
            rows.withColumn("_level", F.coalesce(F.col(c), F.lit(E.NO_ENTRY)))
            .join(ranks, "_level", "left")
            .withColumn(f"{c}_ohv", E.one_hot_text(F.col("_rank"), k))
            .drop("_level", "_rank")
        )
    tokens = E.explode_tokens(clean, TEXTS, ROW_KEY)
    return E.apply_vocab(rows, tokens, vocab, TEXTS, ROW_KEY, [], unknown_id=0)


# ---------------------------------------------------------------- training sets

TRAINING_SET_COLUMNS = ["week_start", "name", "split", *FEATURE_COLUMNS[2:]]


def assign_student_split(seed: int) -> Column:
    """``train``, ``validation`` or ``test`` for 80, 10 and 10 % of the names, drawn
    from the seed and the name alone, so that a student is on one side only."""
    draw = uniform(seed, "name")
    return F.when(draw < 0.8, F.lit("train")).when(draw < 0.9, F.lit("validation")).otherwise(F.lit("test"))


def write_training_sets(clean: DataFrame, base: str, seed: int) -> None:
    """Write one folder of encoded rows per split below ``base/sets``.  The state comes from
    the training rows alone and is stored below ``base/state``, to encode later lessons alike."""
    divided = clean.withColumn("split", assign_student_split(seed))
    save_state(divided.where(F.col("split") == F.lit("train")), f"{base}/state")
    encoded = add_encoded(divided, f"{base}/state").select(*TRAINING_SET_COLUMNS)
    write_partitioned(encoded, f"{base}/sets", ["split"])


def vocab_sizes(vocab: DataFrame, group: list[str] = WEEK) -> DataFrame:
    """Per group, the number of terms of each text column's vocabulary."""
    return vocab.groupBy(*group).agg(
        *[F.count(F.when(F.col("column") == F.lit(c), F.lit(1))).alias(f"{c}_terms") for c in TEXTS]
    )


def fixed_width_from_features(features: DataFrame, sizes: DataFrame, n: int = 8) -> DataFrame:
    """First ``n`` ids of both lists, padded with 0 and divided by the week's
    vocabulary size."""
    rows = features.join(sizes, WEEK, "left")
    return rows.select(
        "week_start",
        "student_id",
        E.fixed_width(F.col("keyword_comments_vect"), n, F.col("keyword_comments_terms")).alias("keyword_fixed"),
        E.fixed_width(F.col("lesson_material_vect"), n, F.col("lesson_material_terms")).alias("material_fixed"),
    )

