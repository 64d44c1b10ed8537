"""Recorded-note jobs, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import notes as N
from cadenza.operators import stats as S
from cadenza.operators.sequences import sliding_windows
from cadenza.session import checkpointed, run_dir
from cadenza.sources.tables import read_table

WINDOW = 50
BATCH = 64
SEED = 42
CUTOFF_Q = 0.975
BINS = 20

# ------------------------------------------------------------------ SQL

FIRST_N_RECORDINGS_SQL = """
SELECT n.* FROM note_events n
WHERE n.seq_id IN (
  SELECT seq_id FROM recordings WHERE seq_id IN (SELECT seq_id FROM note_events)
  ORDER BY path, seq_id LIMIT 5)"""

FIRST_TRACK_NOTES_SQL = """
SELECT n.* FROM note_events n
JOIN (SELECT seq_id, min(track) AS t FROM note_events GROUP BY seq_id) m ON m.seq_id = n.seq_id AND n.track = m.t"""

NOTE_DELTAS_SQL = """
SELECT note_id, seq_id, track, pitch, start, "end",
  coalesce(start - lag(start) OVER (PARTITION BY seq_id, track ORDER BY start, note_id), 0.0) AS step,
  "end" - start AS duration
FROM note_events"""

TIMELINE_REBUILD_SQL = f"""
SELECT note_id, seq_id, track, pitch,
  sum(step) OVER w AS start, sum(step) OVER w + duration AS "end", 100 AS velocity
FROM ({NOTE_DELTAS_SQL})
WINDOW w AS (PARTITION BY seq_id, track ORDER BY start, note_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CORPUS_COUNTS_SQL = """
SELECT coalesce(r.seq_id, n.seq_id) AS seq_id, coalesce(n.c, 0) AS n_notes, coalesce(n.t, 0) AS n_tracks
FROM (SELECT DISTINCT seq_id FROM recordings) r
FULL JOIN (SELECT seq_id, count(*) AS c, count(DISTINCT track) AS t FROM note_events GROUP BY seq_id) n USING (seq_id)"""

ATTACH_ANNOTATIONS_SQL = """
SELECT s.seq_id, r.path, r.split, r.duration
FROM (SELECT DISTINCT seq_id FROM note_events) s LEFT JOIN recordings r USING (seq_id)"""

INSTRUMENT_LOOKUP_SQL = """
SELECT t.seq_id, t.track, t.program, c.instrument_name, c.family, m.named_program::INT AS named_program
FROM (SELECT DISTINCT seq_id, track, program FROM note_events) t
LEFT JOIN instrument_codes c USING (program)
LEFT JOIN (SELECT instrument_name, min(program) AS named_program FROM instrument_codes GROUP BY ALL) m USING (instrument_name)"""

NOTE_NAMES_SQL = """
SELECT note_id, pitch,
  ['C', 'C#', 'D', 'D#', 'E', 'F', 'F#', 'G', 'G#', 'A', 'A#', 'B'][(pitch % 12) + 1] || (floor(pitch / 12) - 1)::INT AS note_name
FROM note_events"""

HEAD_NOTES_SQL = f"""
SELECT seq_id, track, rank::INT AS rank, note_id, pitch, note_name, start, "end" FROM (
  SELECT n.*, nn.note_name, row_number() OVER (PARTITION BY seq_id, track ORDER BY start, note_id) AS rank
  FROM note_events n JOIN ({NOTE_NAMES_SQL}) nn USING (note_id, pitch))
WHERE rank <= 10"""

PERCENTILE_CUTOFFS_SQL = f"""
SELECT 'step' AS measure, quantile_cont(step, 0.975) AS cutoff FROM ({NOTE_DELTAS_SQL})
UNION ALL
SELECT 'duration', quantile_cont(duration, 0.975) FROM ({NOTE_DELTAS_SQL})"""

TRIMMED_HISTOGRAMS_SQL = f"""
WITH d AS ({NOTE_DELTAS_SQL}),
b AS (
  SELECT 'pitch' AS measure, min(pitch)::DOUBLE AS lo, max(pitch)::DOUBLE AS hi FROM d
  UNION ALL SELECT 'step', 0.0, (SELECT cutoff FROM ({PERCENTILE_CUTOFFS_SQL}) WHERE measure = 'step')
  UNION ALL SELECT 'duration', 0.0, (SELECT cutoff FROM ({PERCENTILE_CUTOFFS_SQL}) WHERE measure = 'duration')),
v AS (
  SELECT 'pitch' AS measure, pitch::DOUBLE AS value FROM d
  UNION ALL SELECT 'step', step FROM d UNION ALL SELECT 'duration', duration FROM d),
binned AS (
  SELECT v.measure, CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.value - b.lo) / (b.hi - b.lo) * 20) + 1, 20) END AS bin
  FROM v JOIN b USING (measure) WHERE v.value BETWEEN b.lo AND b.hi),
grid AS (SELECT b.measure, b.lo, b.hi, unnest(range(1, 21)) AS bin FROM b)
SELECT g.measure, g.bin::INT AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 20 AS lower, g.lo + g.bin * (g.hi - g.lo) / 20 AS upper,
  count(binned.bin) AS n
FROM grid g LEFT JOIN binned ON binned.measure = g.measure AND binned.bin = g.bin
GROUP BY g.measure, g.bin, g.lo, g.hi"""

# ------------------------------------------------------------------ jobs


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_events")


def _recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recordings")


def first_n_recordings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """All notes of the ``n`` recordings with notes whose paths sort first.

    The chosen set has at most ``n`` rows, so it is broadcast.
    """
    notes = _notes(spark, data_dir)
    with_notes = _recordings(spark, data_dir).join(notes.select("seq_id").distinct(), "seq_id", "left_semi")
    chosen = with_notes.orderBy("path", "seq_id").limit(n).select("seq_id")
    return notes.join(F.broadcast(chosen), "seq_id", "left_semi").select(*N.NOTE_COLUMNS)


def first_track_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes of each recording's first track."""
    return N.first_track_notes(_notes(spark, data_dir))


def _deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.note_deltas(_notes(spark, data_dir)).select(
        "note_id", "seq_id", "track", "pitch", "start", "end", "step", "duration"
    )


def note_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step from the previous start and duration of every note."""
    return _deltas(spark, data_dir)


def timeline_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute times rebuilt from steps and durations."""
    return N.rebuild_timeline(_deltas(spark, data_dir))


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes and tracks per recording."""
    return N.corpus_counts(_notes(spark, data_dir), _recordings(spark, data_dir))


def attach_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording with notes paired with its annotation row by seq_id."""
    return N.attach_annotations(_notes(spark, data_dir), _recordings(spark, data_dir))


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument name and family of every track, and codes looked up by name."""
    return N.instrument_lookup(_notes(spark, data_dir), read_table(spark, data_dir, "instrument_codes"))


def note_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch name and octave of every note."""
    return _notes(spark, data_dir).select("note_id", "pitch", N.note_name("pitch").alias("note_name"))


def head_notes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` notes of every track."""
    return N.head_per_track(_notes(spark, data_dir), n)


def percentile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 97.5th percentiles of step and duration."""
    return S.exact_percentile(_deltas(spark, data_dir), ["step", "duration"], CUTOFF_Q)


def approx_note_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """97.5th percentiles of step and duration from a bounded quantile sketch,
    within a rank error of 0.0001 * n."""
    return S.approx_percentile(_deltas(spark, data_dir), ["step", "duration"], CUTOFF_Q, relative_error=0.0001)


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts in 20 equal bins of pitch, and of step and duration up to their cutoffs."""
    deltas = _deltas(spark, data_dir)
    cutoffs = S.exact_percentile(deltas, ["step", "duration"], CUTOFF_Q)
    pitch_bounds = deltas.agg(F.lit("pitch").alias("measure"), F.min("pitch").cast("double").alias("lo"), F.max("pitch").cast("double").alias("hi"))
    bounds = pitch_bounds.unionByName(cutoffs.select("measure", F.lit(0.0).alias("lo"), F.col("cutoff").alias("hi")))
    values = S.stack_measures(deltas, ["pitch", "step", "duration"])
    return S.equal_bins(values, bounds, BINS)


def dataset_split(spark: SparkSession, data_dir: str, seed: int = SEED, train_share: float = 0.8) -> DataFrame:
    """Whole recordings split into train and test by a seeded draw per seq_id."""
    return _recordings(spark, data_dir).select("seq_id", N.assign_split("seq_id", seed, train_share).alias("split"))


def _label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-track notes in order as ``seq_id, pos, x`` and the ``label`` they are to a window before them."""
    return N.training_rows(_notes(spark, data_dir)).select("seq_id", "pos", "x", F.struct("pitch", "step", "duration").alias("label"))


def _event_windows(rows: DataFrame, length: int) -> DataFrame:
    windows = sliding_windows(rows, ["seq_id"], "pos", "x", length)
    return windows.select(
        "seq_id",
        "start_pos",
        "inputs",
        F.col("label.pitch").cast("int").alias("label_pitch"),
        F.col("label.step").alias("label_step"),
        F.col("label.duration").alias("label_duration"),
        *(c for c in windows.columns if c == "batch_id"),
    )


def event_windows(spark: SparkSession, data_dir: str, length: int = WINDOW) -> DataFrame:
    """Windows of ``length`` scaled first-track notes per recording, labelled
    with the next note's pitch, step and duration."""
    return _event_windows(_label_rows(spark, data_dir), length)


def event_sequence_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows of 50 notes, shuffled into batches of 64 and written.

    Only the keys are shuffled into batches.  Each label row then brings its batch along, so a window is written where it is
    made.
    """
    path = f"{run_dir(spark, 'event_sequence_prep')}/windows"
    rows = checkpointed(_label_rows(spark, data_dir))
    keys = rows.where(F.col("pos") >= WINDOW).select("seq_id", (F.col("pos") - WINDOW).alias("start_pos"))
    batches = N.shuffled_batches(keys, ["seq_id", "start_pos"], SEED, BATCH).withColumn("pos", F.col("start_pos") + WINDOW).drop("start_pos")
    _event_windows(rows.join(batches, ["seq_id", "pos"], "left"), WINDOW).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
