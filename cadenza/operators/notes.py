"""Timed notes decoded from recordings: tracks, deltas, timelines, names,
counts and training windows.

Notes are a long table keyed by ``note_id`` and ordered within
``(seq_id, track)`` by ``(start, note_id)``.  One recording may hold a large
share of all notes, so nothing here windows over a whole recording: per-group
minima are partial aggregates, previous rows are looked up in slices of time,
and running sums from a segmented scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.keys import uniform
from cadenza.operators.indexing import global_index, previous_value, running_sum_within

NOTE_COLUMNS = ["note_id", "seq_id", "track", "program", "pitch", "velocity", "start", "end"]
TRACK = ["seq_id", "track"]
ORDER = ["start", "note_id"]

# Pitch-class names with sharps, for MIDI numbers mod 12 (0 is C).
PITCH_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

# Velocity given to rebuilt notes.
DEFAULT_VELOCITY = 100

# Seconds of a track that one task looks at to find previous notes.
SLICE_SECONDS = 60.0

# Divisor that brings MIDI pitch into [0, 1) for training inputs.
PITCH_SCALE = 128.0


def first_track_notes(notes: DataFrame) -> DataFrame:
    """Notes of each recording's smallest track number."""
    firsts = notes.groupBy("seq_id").agg(F.min("track").alias("_first_track"))
    return notes.join(firsts, "seq_id").where(F.col("track") == F.col("_first_track")).select(*NOTE_COLUMNS)


def note_deltas(notes: DataFrame, index: str | None = None, first_track: bool = False) -> DataFrame:
    """Add ``step`` (start minus the previous start within the track, 0 for the
    first note) and ``duration`` (end - start), on request for each recording's first track alone."""
    prev = previous_value(notes, TRACK, ORDER, "start", "_prev_start", SLICE_SECONDS, index=index, first="track" if first_track else None)
    return prev.withColumn("step", F.coalesce(F.col("start") - F.col("_prev_start"), F.lit(0.0))).withColumn(
        "duration", F.col("end") - F.col("start")
    ).drop("_prev_start")


def rebuild_timeline(deltas: DataFrame, velocity: int = DEFAULT_VELOCITY) -> DataFrame:
    """Absolute times from steps: ``start`` is the running sum of ``step``
    within the track through the note, ``end = start + duration``."""
    summed = running_sum_within(deltas, TRACK, ORDER, "step", "_rebuilt")
    return summed.select(
        "note_id",
        "seq_id",
        "track",
        "pitch",
        F.col("_rebuilt").alias("start"),
        (F.col("_rebuilt") + F.col("duration")).alias("end"),
        F.lit(velocity).cast("int").alias("velocity"),
    )


def note_name(pitch: Column | str) -> Column:
    """Name and octave of a MIDI pitch with sharps: 60 is C4, 21 is A0."""
    p = F.col(pitch) if isinstance(pitch, str) else pitch
    names = F.array(*[F.lit(n) for n in PITCH_NAMES])
    octave = (F.floor(p / F.lit(12)) - F.lit(1)).cast("string")
    return F.concat(F.element_at(names, (F.pmod(p, F.lit(12)) + F.lit(1)).cast("int")), octave)


def head_per_track(notes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` notes of every track with rank, name and time span.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows before the
    shuffle, so a huge recording sends only its head per map task.
    """
    w = Window.partitionBy(*TRACK).orderBy(*ORDER)
    ranked = notes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.select("seq_id", "track", F.col("rank").cast("int"), "note_id", "pitch", note_name("pitch").alias("note_name"), "start", "end")


def track_heads(notes: DataFrame, n: int) -> DataFrame:
    """The first ``n`` notes of every track, cut before the shuffle as in ``head_per_track``."""
    ranked = notes.withColumn("_rank", F.row_number().over(Window.partitionBy(*TRACK).orderBy(*ORDER)))
    return ranked.where(F.col("_rank") <= F.lit(n)).drop("_rank")


def corpus_counts(notes: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per recording (and per seq_id that only the notes know): note rows and
    distinct tracks, 0 when none."""
    per = notes.groupBy("seq_id").agg(F.count(F.lit(1)).alias("n_notes"), F.count_distinct("track").alias("n_tracks"))
    ids = recordings.select("seq_id").distinct()
    return ids.join(per, "seq_id", "full").select(
        "seq_id",
        F.coalesce("n_notes", F.lit(0)).cast("long").alias("n_notes"),
        F.coalesce("n_tracks", F.lit(0)).cast("long").alias("n_tracks"),
    )


def attach_annotations(notes: DataFrame, recordings: DataFrame) -> DataFrame:
    """Every seq_id that has notes with its recording's path, split and
    labelled duration (nulls when no recording matches)."""
    ids = notes.select("seq_id").distinct()
    return ids.join(recordings.select("seq_id", "path", "split", "duration"), "seq_id", "left")


def instrument_lookup(notes: DataFrame, codes: DataFrame) -> DataFrame:
    """Instrument name and family of every (seq_id, track, program), and the
    smallest program that carries the same name.  The code table is fixed
    (128 rows), so it is broadcast."""
    tracks = notes.select("seq_id", "track", "program").distinct()
    by_name = codes.groupBy("instrument_name").agg(F.min("program").alias("named_program"))
    named = tracks.join(F.broadcast(codes), "program", "left")
    return named.join(F.broadcast(by_name), "instrument_name", "left").select(
        "seq_id", "track", "program", "instrument_name", "family", F.col("named_program").cast("int")
    )


def training_rows(notes: DataFrame) -> DataFrame:
    """First-track notes in order with ``pos`` (0-based per recording), step,
    duration and ``x = [pitch / 128, step, duration]``.

    Notes are shuffled once: the table of time slices, which steps need anyway, tells the first track."""
    deltas = note_deltas(notes.select(*NOTE_COLUMNS), index="pos", first_track=True)
    return deltas.withColumn(
        "x", F.array((F.col("pitch") / F.lit(PITCH_SCALE)).cast("double"), F.col("step"), F.col("duration"))
    )


def shuffled_batches(df: DataFrame, keys: list[str], seed: int, batch_size: int, out: str = "batch_id") -> DataFrame:
    """Shuffle rows by a seeded draw on ``keys`` and cut them into batches of
    ``batch_size``; rows of a short last batch get a null ``out``."""
    indexed = global_index(df.withColumn("_draw", uniform(seed, *keys)), ["_draw", *keys], out="_shuffled")
    total = indexed.count()
    full = (total // batch_size) * batch_size
    batch = F.when(F.col("_shuffled") < F.lit(full), F.floor(F.col("_shuffled") / F.lit(batch_size)).cast("long"))
    return indexed.withColumn(out, batch).drop("_draw", "_shuffled")


def assign_split(key: str, seed: int, train_share: float = 0.8) -> Column:
    """``train`` with probability ``train_share``, else ``test``, drawn from the
    seed and the key only."""
    return F.when(uniform(seed, key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
