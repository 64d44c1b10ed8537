"""Lesson record jobs, each a function of ``(spark, data_dir)``.

Every job reads ``lesson_records`` (and ``word_lemmas`` for lemmatising)
below ``data_dir``, writes its stores into a fresh folder below the shared
folder of the session, and returns its result read back from storage.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables registered as views; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import tokenize
from cadenza.operators import lessons as L
from cadenza.operators import stats as S
from cadenza.plans import lesson_features as LF
from cadenza.plans import lesson_store as LS
from cadenza.session import checkpointed, run_dir
from cadenza.sources.csv_io import read_csv, write_csv
from cadenza.sources.schemas import JOURNAL, LESSON_CLEAN
from cadenza.sources.store import append_new, latest_value, read_store
from cadenza.sources.tables import read_if_exists, read_table

# ------------------------------------------------------------------ SQL parts

_VALID_LESSON = """name IS NOT NULL AND lesson_material IS NOT NULL
      AND NOT (coalesce(length(name) > 25, false) OR coalesce(length(instrument) > 25, false)
        OR coalesce(length(lesson_location) > 10, false) OR coalesce(length(contact_info) > 40, false)
        OR coalesce(length(day_of_study) > 25, false) OR coalesce(length(lesson_material) > 200, false)
        OR coalesce(length(keyword_comments) > 50, false))"""

_RAW_COLUMNS = ", ".join(L.RAW_COLUMNS)

STORED_LESSONS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start, name ORDER BY entered_at, entry_id) AS rn
  FROM lesson_records WHERE {_VALID_LESSON}) WHERE rn = 1
"""

CLEAN_LESSONS_SQL = f"""
SELECT week_start, name, instrument, lesson_location, lesson_material, keyword_comments,
  CASE WHEN isnan(status) THEN NULL ELSE status END AS status,
  CASE WHEN contact_info IS NULL OR contact_info = 'NaN' THEN 'contact thru store' ELSE contact_info END AS contact,
  CASE WHEN day_of_study IS NULL OR day_of_study = 'NaN' THEN 'Thursday' ELSE day_of_study END AS lesson_day,
  coalesce(CAST(lesson_time AS DOUBLE), 440.0) AS time_of_lesson,
  CASE WHEN age IS NULL OR isnan(age) THEN 14.6 ELSE age END AS age
FROM ({STORED_LESSONS_SQL})
"""

LESSON_VALIDATION_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER () AS rid,
    CASE WHEN name IS NULL THEN 'null_name' WHEN lesson_material IS NULL THEN 'null_material'
      WHEN NOT ({_VALID_LESSON}) THEN 'too_long' END AS rule
  FROM lesson_records),
r AS (
  SELECT *, CASE WHEN rule IS NULL THEN row_number() OVER (
      PARTITION BY week_start, name, rule IS NULL ORDER BY entered_at, entry_id, rid) END AS rn
  FROM t)
SELECT entry_id, week_start, name,
  rule IS NULL AND rn = 1 AS accepted,
  CASE WHEN rule IS NOT NULL THEN rule WHEN rn > 1 THEN 'duplicate_key' END AS reason
FROM r
"""

LESSON_UPSERT_SQL = f"""
SELECT {_RAW_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start, name ORDER BY entered_at DESC, entry_id DESC) AS rn
  FROM lesson_records WHERE name IS NOT NULL) WHERE rn = 1
"""

RAGGED_COMPLETION_SQL = """
SELECT DISTINCT entry_id, week_start, name, coalesce(instrument, 'NONE') AS instrument,
  coalesce(lesson_location, 'NONE') AS lesson_location, contact_info, lesson_time, day_of_study, age,
  coalesce(lesson_material, 'NONE') AS lesson_material, keyword_comments,
  CASE WHEN status IS NULL OR isnan(status) THEN 0.0 ELSE status END AS status, entered_at
FROM lesson_records WHERE name IS NOT NULL
"""

DROP_INCOMPLETE_SQL = f"""
SELECT {_RAW_COLUMNS} FROM lesson_records
WHERE name IS NOT NULL AND name <> 'NaN' AND instrument IS NOT NULL AND instrument <> 'NaN'
  AND lesson_location IS NOT NULL AND lesson_location <> 'NaN'
  AND contact_info IS NOT NULL AND contact_info <> 'NaN' AND lesson_time IS NOT NULL
  AND day_of_study IS NOT NULL AND day_of_study <> 'NaN' AND age IS NOT NULL AND NOT isnan(age)
  AND lesson_material IS NOT NULL AND lesson_material <> 'NaN'
  AND keyword_comments IS NOT NULL AND keyword_comments <> 'NaN'
  AND status IS NOT NULL AND NOT isnan(status)
"""

WEEK_SNAPSHOT_SQL = f"""
SELECT * FROM ({STORED_LESSONS_SQL})
WHERE week_start = (SELECT max(week_start) FROM lesson_records)
"""

COLUMN_PROFILE_SQL = f"""
WITH c AS ({CLEAN_LESSONS_SQL})
""" + "\nUNION ALL\n".join(
    [
        f"SELECT '{col}' AS column_name, count(*) AS n_rows, count(*) - count({col}) AS n_missing, "
        f"count(DISTINCT {col}) AS n_distinct, "
        + (
            f"min({col})::DOUBLE AS min, max({col})::DOUBLE AS max, avg({col}) AS mean, stddev_samp({col}) AS stddev"
            if col in ("status", "time_of_lesson", "age")
            else "NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev"
        )
        + " FROM c"
        for col in [
            "name",
            "instrument",
            "lesson_location",
            "lesson_material",
            "keyword_comments",
            "status",
            "contact",
            "lesson_day",
            "time_of_lesson",
            "age",
        ]
    ]
)

FEATURE_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_LESSONS_SQL})
""" + "\nUNION ALL\n".join(
    [
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
    THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS correlation
FROM c WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in [("time_of_lesson", "age"), ("time_of_lesson", "status"), ("age", "status")]
    ]
)

_TOKENS = "list_filter(regexp_split_to_array(lower({x}), '\\s+'), lambda t: t <> '')"

LEMMATIZE_COMMENTS_SQL = f"""
WITH e AS (SELECT DISTINCT entry_id, keyword_comments FROM lesson_records),
tok AS (
  SELECT entry_id, unnest({_TOKENS.format(x="keyword_comments")}) AS token,
    unnest(generate_series(1, len({_TOKENS.format(x="keyword_comments")}))) AS pos
  FROM e WHERE keyword_comments IS NOT NULL),
lem AS (
  SELECT entry_id, list(coalesce(w.lemma, tok.token) ORDER BY pos) AS tokens
  FROM tok LEFT JOIN word_lemmas w ON w.form = tok.token GROUP BY entry_id)
SELECT e.entry_id,
  CASE WHEN e.keyword_comments IS NULL THEN NULL ELSE coalesce(lem.tokens, []::VARCHAR[]) END AS tokens
FROM e LEFT JOIN lem USING (entry_id)
"""

_OHV = "CASE WHEN r < k - 1 THEN '(' || (k - 1) || ',[' || r || '],[1.0])' ELSE '(' || (k - 1) || ',[],[])' END"


def _levels_sql(col: str) -> str:
    return f"""lv_{col} AS (
  SELECT week_start, lvl, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, lvl) - 1 AS r,
    count(*) OVER (PARTITION BY week_start) AS k
  FROM (SELECT week_start, coalesce({col}, 'no entry added') AS lvl, count(*) AS n FROM c GROUP BY ALL))"""


def _tokens_sql(col: str) -> str:
    tokens = _TOKENS.format(x=f"coalesce({col}, 'no entry added')")
    return f"""SELECT week_start, name, '{col}' AS col, unnest({tokens}) AS token,
    unnest(generate_series(1, len({tokens}))) AS pos FROM c"""


LESSON_FEATURES_SQL = f"""
WITH c AS ({CLEAN_LESSONS_SQL}),
ids AS (SELECT week_start, name, row_number() OVER (PARTITION BY week_start ORDER BY name) - 1 AS student_id FROM c),
mx AS (SELECT week_start, max(time_of_lesson) AS mt, max(age) AS ma, max(status) AS ms FROM c GROUP BY week_start),
{_levels_sql("instrument")},
{_levels_sql("lesson_location")},
{_levels_sql("contact")},
{_levels_sql("lesson_day")},
tok AS ({_tokens_sql("keyword_comments")} UNION ALL {_tokens_sql("lesson_material")}),
voc AS (SELECT week_start, col, token, row_number() OVER (PARTITION BY week_start, col ORDER BY token) AS term_id
  FROM (SELECT DISTINCT week_start, col, token FROM tok)),
vec AS (
  SELECT t.week_start, t.name,
    list(v.term_id ORDER BY t.pos) FILTER (WHERE t.col = 'keyword_comments') AS kv,
    list(v.term_id ORDER BY t.pos) FILTER (WHERE t.col = 'lesson_material') AS mv
  FROM tok t JOIN voc v USING (week_start, col, token) GROUP BY t.week_start, t.name)
SELECT c.week_start, ids.student_id,
  CASE WHEN mx.mt = 0 THEN NULL ELSE c.time_of_lesson / mx.mt END AS normalized_time_of_lesson,
  CASE WHEN mx.ma = 0 THEN NULL ELSE c.age / mx.ma END AS normalized_age,
  CASE WHEN mx.ms = 0 THEN NULL WHEN c.status / mx.ms = 0.0 THEN 0.1 ELSE c.status / mx.ms END AS normalized_status,
  (SELECT {_OHV} FROM lv_instrument l WHERE l.week_start = c.week_start AND l.lvl = coalesce(c.instrument, 'no entry added')) AS instrument_ohv,
  (SELECT {_OHV} FROM lv_lesson_location l WHERE l.week_start = c.week_start AND l.lvl = coalesce(c.lesson_location, 'no entry added')) AS lesson_location_ohv,
  (SELECT {_OHV} FROM lv_contact l WHERE l.week_start = c.week_start AND l.lvl = coalesce(c.contact, 'no entry added')) AS contact_ohv,
  (SELECT {_OHV} FROM lv_lesson_day l WHERE l.week_start = c.week_start AND l.lvl = coalesce(c.lesson_day, 'no entry added')) AS lesson_day_ohv,
  coalesce(vec.kv, []::BIGINT[]) AS keyword_comments_vect,
  coalesce(vec.mv, []::BIGINT[]) AS lesson_material_vect
FROM c JOIN ids USING (week_start, name) JOIN mx USING (week_start) LEFT JOIN vec USING (week_start, name)
"""

FIXED_WIDTH_IDS_SQL = f"""
WITH f AS ({LESSON_FEATURES_SQL}),
c AS ({CLEAN_LESSONS_SQL}),
tok AS ({_tokens_sql("keyword_comments")} UNION ALL {_tokens_sql("lesson_material")}),
sz AS (SELECT week_start,
    count(DISTINCT token) FILTER (WHERE col = 'keyword_comments') AS nk,
    count(DISTINCT token) FILTER (WHERE col = 'lesson_material') AS nm
  FROM tok GROUP BY week_start)
SELECT f.week_start, f.student_id,
  list_transform((f.keyword_comments_vect || list_transform(range(8), lambda x: 0::BIGINT))[1:8], lambda x: CASE WHEN x = 0 THEN 0.0 ELSE x / sz.nk END) AS keyword_fixed,
  list_transform((f.lesson_material_vect || list_transform(range(8), lambda x: 0::BIGINT))[1:8], lambda x: CASE WHEN x = 0 THEN 0.0 ELSE x / sz.nm END) AS material_fixed
FROM f JOIN sz USING (week_start)
"""

# ------------------------------------------------------------------ jobs


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesson_records")


def lesson_keyed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all raw records as one batch under the key and table rules;
    return the stored table."""
    base = run_dir(spark, "lesson_keyed_append")
    LS.append_lessons(_raw(spark, data_dir), base)
    return LS.stored_lessons(spark, base)


def lesson_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per raw row, whether the keyed append accepts it and why not."""
    return L.validate_lessons(_raw(spark, data_dir))


def lesson_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records and their corrections: the latest row per key wins."""
    base = run_dir(spark, "lesson_record_upsert")
    LS.merge_latest(_raw(spark, data_dir), base)
    return LS.stored_lessons(spark, base)


def ragged_record_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the defaults of partial records, one row per entry_id."""
    return L.complete_partial(_raw(spark, data_dir))


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records missing any of the ten lesson fields."""
    return L.drop_incomplete(_raw(spark, data_dir))


def week_snapshot(spark: SparkSession, data_dir: str, week=None) -> DataFrame:
    """Read back one stored week (default: the latest week of the raw table)
    through its partition only."""
    raw = _raw(spark, data_dir)
    base = run_dir(spark, "week_snapshot")
    LS.append_lessons(raw, base)
    if week is None:
        week = latest_value(raw, "week_start")
    return LS.stored_lessons(spark, base, where=F.col("week_start") == F.lit(week))


def run_intake(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Append, clean, write the clean table per week and its CSV copy; return
    the clean table read back."""
    LS.append_lessons(raw, base)
    LS.write_clean(LS.stored_lessons(spark, base), base)
    clean = LS.clean_lessons_table(spark, base)
    write_csv(clean, f"{base}/clean_csv")
    return clean


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean rows of a batch, as the intake would store them, without
    writing anything: first valid row per key, then defaults and types."""
    return L.clean_lessons(L.first_valid_lessons(raw))


def lesson_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weekly records to the clean lesson table."""
    return run_intake(spark, _raw(spark, data_dir), run_dir(spark, "lesson_intake"))


def lesson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lessons to feature rows, each week fitted alone."""
    base = run_dir(spark, "lesson_features")
    # The clean table is read once per state table, so it is kept.
    LF.write_features(checkpointed(clean_rows(_raw(spark, data_dir))), base)
    return LF.read_features(spark, base)


def encode_with_saved_state(spark: SparkSession, data_dir: str, reference_week=None) -> DataFrame:
    """Encode every week with state fitted on one reference week (default:
    the earliest clean week) and stored as tables."""
    base = run_dir(spark, "encode_with_saved_state")
    clean = clean_rows(_raw(spark, data_dir))
    if reference_week is None:
        reference_week = clean.agg(F.min("week_start")).first()[0]
    LF.save_state(clean.where(F.col("week_start") == F.lit(reference_week)), f"{base}/state")
    return LF.encode_with_state(clean, f"{base}/state")


def lesson_training_sets(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Encoded lessons in training, validation and test sets divided by student, encoded from
    the training set alone, so that nothing about held-out students leaks into it."""
    base = run_dir(spark, "lesson_training_sets")
    # The clean table is read three times below, so it is written once.
    clean_rows(_raw(spark, data_dir)).write.parquet(f"{base}/clean")
    LF.write_training_sets(spark.read.parquet(f"{base}/clean"), base, seed)
    return spark.read.parquet(f"{base}/sets").select(*LF.TRAINING_SET_COLUMNS)


def fixed_width_ids(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Token id lists cut or padded to ``n`` and scaled by the week's
    vocabulary size."""
    base = run_dir(spark, "fixed_width_ids")
    LF.write_features(checkpointed(clean_rows(_raw(spark, data_dir))), base)
    sizes = LF.vocab_sizes(spark.read.parquet(f"{base}/state_vocab"))
    return LF.fixed_width_from_features(LF.read_features(spark, base), sizes, n)


def lemmatize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lesson comment tokens reduced to base forms with the word_lemmas table.

    word_lemmas is a fixed code table, so it is broadcast; tokens are joined
    with their position and regrouped per entry.
    """
    raw = _raw(spark, data_dir)
    entries = L.first_per_key(raw.select("entry_id", "keyword_comments"), ["entry_id"], ["keyword_comments"], ["entry_id", "keyword_comments"])
    lemmas = read_table(spark, data_dir, "word_lemmas")
    tokens = entries.select("entry_id", F.posexplode(tokenize("keyword_comments")).alias("pos", "token"))
    based = tokens.join(F.broadcast(lemmas), tokens["token"] == lemmas["form"], "left").select(
        "entry_id", "pos", F.coalesce(F.col("lemma"), F.col("token")).alias("token")
    )
    per_entry = based.groupBy("entry_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    return entries.join(per_entry, "entry_id", "left").select(
        "entry_id",
        F.when(F.col("keyword_comments").isNull(), F.lit(None).cast("array<string>"))
        .otherwise(F.coalesce(F.transform("_t", lambda s: s["token"]), F.array().cast("array<string>")))
        .alias("tokens"),
    )


_PROFILE_ORDER = [
    "name",
    "instrument",
    "lesson_location",
    "lesson_material",
    "keyword_comments",
    "status",
    "contact",
    "lesson_day",
    "time_of_lesson",
    "age",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, missing, distinct values and numeric summaries per clean column."""
    clean = clean_rows(_raw(spark, data_dir))
    numeric = ["status", "time_of_lesson", "age"]
    return S.column_profile(clean, [c for c in _PROFILE_ORDER if c not in numeric], numeric, _PROFILE_ORDER)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric clean columns."""
    clean = clean_rows(_raw(spark, data_dir))
    return S.pairwise_correlation(clean, ["time_of_lesson", "age", "status"])


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean table as CSV and read it back with the declared schema."""
    base = run_dir(spark, "csv_export_reload")
    write_csv(clean_rows(_raw(spark, data_dir)), f"{base}/export")
    return read_csv(spark, f"{base}/export", LESSON_CLEAN)


def run_weekly(spark: SparkSession, raw: DataFrame, base: str, weeks_per_batch: int | None = None) -> DataFrame:
    """Append, intake and feature building for every unfinished week.

    Weeks with a marker in ``base/finished_weeks`` are skipped, so a restart
    neither refits nor rewrites them; rows that arrive late for them are still
    stored or quarantined, but their features stay as they are.  Pending weeks are processed in
    batches of ``weeks_per_batch`` (all at once by default); every step of a
    batch replaces its weeks' partitions or what a stopped batch left under the same number, and
    the markers are written last, so a stop at any point leaves nothing that a rerun would duplicate.
    """
    markers_path = f"{base}/finished_weeks"
    markers = read_if_exists(spark, markers_path, "week_start date, batch int, finished_at timestamp")
    done, batch = markers.select("week_start"), markers.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    pending = [r["week_start"] for r in raw.select("week_start").distinct().join(done, "week_start", "left_anti").orderBy("week_start").collect()]
    if not done.isEmpty():
        LS.append_lessons(raw.join(done.distinct(), "week_start", "left_semi").select(*raw.columns), base)
    size = weeks_per_batch or max(len(pending), 1)
    for batch, i in enumerate(range(0, len(pending), size), batch):
        chunk = pending[i : i + size]
        in_chunk = F.col("week_start").isin(chunk)
        LS.append_lessons(raw.where(in_chunk), base)
        LS.write_clean(LS.stored_lessons(spark, base, where=in_chunk), base)
        clean = LS.clean_lessons_table(spark, base, where=in_chunk)
        LF.write_features(clean, base, batch)
        markers = spark.createDataFrame([(w, batch) for w in chunk], "week_start date, batch int").withColumn("finished_at", F.current_timestamp())
        markers.write.mode("append").parquet(markers_path)
    return LF.read_features(spark, base)


def lesson_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly append, intake and features over every week, restartable."""
    return run_weekly(spark, _raw(spark, data_dir), run_dir(spark, "lesson_weekly_run"))


def journal_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append journal entries keyed by entry_id, stamping unstamped ones with
    the run's time; return the stored journal."""
    base = run_dir(spark, "journal_append")
    append_journal(read_table(spark, data_dir, "journal_entries"), f"{base}/journal")
    return read_store(spark, f"{base}/journal", JOURNAL)


def append_journal(entries: DataFrame, path: str) -> None:
    """Keyed append of journal entries; ``current_timestamp`` is one value per
    query, so every unstamped entry of a run gets the same stamp."""
    stamped = entries.select(
        "entry_id", "week_start", F.coalesce(F.col("entry_date"), F.current_timestamp()).alias("entry_date"), "entry"
    )
    one_per_id = L.first_per_key(stamped, ["entry_id"], ["entry_date"], JOURNAL.fieldNames())
    append_new(one_per_id, path, ["entry_id"], JOURNAL, ["week_start"])



# ---------------------------------------------------------------- state drift

LESSON_STATE_DRIFT_SQL = f"""
WITH c AS ({CLEAN_LESSONS_SQL}),
ref AS (SELECT min(week_start) AS w FROM c),
lv AS (
  SELECT week_start, 'instrument' AS col, coalesce(instrument, 'no entry added') AS v FROM c
  UNION SELECT week_start, 'lesson_location', coalesce(lesson_location, 'no entry added') FROM c
  UNION SELECT week_start, 'contact', coalesce(contact, 'no entry added') FROM c
  UNION SELECT week_start, 'lesson_day', coalesce(lesson_day, 'no entry added') FROM c),
tk AS (
  SELECT DISTINCT week_start, col, token AS v FROM (
    {_tokens_sql("keyword_comments")} UNION ALL {_tokens_sql("lesson_material")})),
vals AS (SELECT week_start, col, 'category' AS kind, v FROM lv UNION ALL SELECT week_start, col, 'text', v FROM tk),
seen AS (SELECT col, v FROM vals WHERE week_start = (SELECT w FROM ref)),
counted AS (
  SELECT vals.week_start, vals.col, vals.kind, count(*) AS n_values,
    count(*) FILTER (WHERE seen.v IS NULL) AS n_unseen
  FROM vals LEFT JOIN seen ON seen.col = vals.col AND seen.v = vals.v
  GROUP BY ALL),
mx AS (
  SELECT week_start, 'time_of_lesson' AS col, max(time_of_lesson) AS m FROM c GROUP BY week_start
  UNION ALL SELECT week_start, 'age', max(age) FROM c GROUP BY week_start
  UNION ALL SELECT week_start, 'status', max(status) FROM c GROUP BY week_start),
nums AS (
  SELECT mx.week_start, mx.col, 'number' AS kind, NULL::BIGINT AS n_values, NULL::BIGINT AS n_unseen,
    mx.m AS week_max, r.m AS reference_max
  FROM mx JOIN mx r ON r.col = mx.col AND r.week_start = (SELECT w FROM ref))
SELECT week_start, col AS column_name, kind, n_values, n_unseen, NULL::DOUBLE AS week_max, NULL::DOUBLE AS reference_max
FROM counted
UNION ALL SELECT week_start, col, kind, n_values, n_unseen, week_max, reference_max FROM nums
"""


def lesson_state_drift(spark: SparkSession, data_dir: str, reference_week=None) -> DataFrame:
    """How far each week's fitted state is from the reference week's (default:
    the earliest clean week): per category and text column the number of
    levels or distinct tokens and how many of them the reference week never
    saw (they encode as all-zero vectors and id 0 under saved state); per
    numeric column the week's maximum beside the reference maximum.

    One fit per week; unseen values come from a left anti join against the
    reference week's values, so nothing is gathered on the driver.
    """
    clean = clean_rows(_raw(spark, data_dir))
    ref = F.lit(reference_week) if reference_week is not None else clean.agg(F.min("week_start")).first()[0]
    maxima, levels, vocab = LF.fit_state(clean)
    values = levels.select("week_start", "column", F.lit("category").alias("kind"), F.col("level").alias("value")).unionByName(
        vocab.select("week_start", "column", F.lit("text").alias("kind"), F.col("term").alias("value"))
    )
    seen = values.where(F.col("week_start") == F.lit(ref)).select("column", "value")
    unseen = values.join(seen, ["column", "value"], "left_anti").groupBy("week_start", "column").agg(F.count(F.lit(1)).alias("n_unseen"))
    counted = values.groupBy("week_start", "column", "kind").agg(F.count(F.lit(1)).alias("n_values"))
    texts = counted.join(unseen, ["week_start", "column"], "left").select(
        "week_start",
        F.col("column").alias("column_name"),
        "kind",
        F.col("n_values").cast("long"),
        F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
        F.lit(None).cast("double").alias("week_max"),
        F.lit(None).cast("double").alias("reference_max"),
    )
    long_max = S.stack_measures(maxima.select("week_start", *[F.col(f"max_{c}").alias(c) for c in LF.NUMERIC]), LF.NUMERIC, ["week_start"])
    ref_max = long_max.where(F.col("week_start") == F.lit(ref)).select("measure", F.col("value").alias("reference_max"))
    numbers = long_max.join(ref_max, "measure").select(
        "week_start",
        F.col("measure").alias("column_name"),
        F.lit("number").alias("kind"),
        F.lit(None).cast("long").alias("n_values"),
        F.lit(None).cast("long").alias("n_unseen"),
        F.col("value").alias("week_max"),
        "reference_max",
    )
    return texts.unionByName(numbers)
