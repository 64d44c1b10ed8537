"""Symbolic scores: length filter, key estimation, transposition and time-step
tokens.

Scores are a long table ``(seq_id, pos, kind, pitch, quarter_length)``.  Every
per-score summary (filter flag, pitch-class histogram, token count) is a
partial aggregate by ``seq_id``; tokens are numbered by a global running
offset over ``(seq_id, pos)`` instead of a window per score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.indexing import global_index, running_offset
from cadenza.session import spread

# Note lengths, in quarter notes, that the training corpus accepts.
ACCEPTED_LENGTHS = [0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0]

# Length of one time-step token, in quarter notes.
TIME_STEP = 0.25

# Symbols of the time-step encoding.
REST_SYMBOL = "r"
HOLD_SYMBOL = "_"
DELIMITER = "/"

# Tonic a transposed score lands on: C for major, A for minor.
TARGET_TONIC = {"major": 0, "minor": 9}

# Pitch class of each key letter, and a declared key in lower case.
LETTER_TONIC = {"c": 0, "d": 2, "e": 4, "f": 5, "g": 7, "a": 9, "b": 11}
DECLARED_KEY = r"^\s*([a-g])([#b]?)\s+(major|minor)\s*$"


def duration_flags(events: DataFrame) -> DataFrame:
    """Per score: ``n_events`` and ``acceptable`` (every length accepted; a null
    length fails)."""
    ok = F.coalesce(F.col("quarter_length").isin(ACCEPTED_LENGTHS), F.lit(False))
    return events.groupBy("seq_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.bool_and(ok).alias("acceptable"),
    )


def pitch_class_histogram(events: DataFrame) -> DataFrame:
    """Per score: ``h0 .. h11``, duration-weighted pitch-class sums (null
    lengths count 0; rests are left out)."""
    weight = F.coalesce(F.col("quarter_length"), F.lit(0.0))
    pc = F.pmod(F.col("pitch"), F.lit(12))
    sums = [
        F.sum(F.when(F.col("pitch").isNotNull() & (pc == F.lit(c)), weight).otherwise(F.lit(0.0))).alias(f"h{c}")
        for c in range(12)
    ]
    return events.groupBy("seq_id").agg(*sums)


def profile_weights(profiles: DataFrame) -> dict[str, list[float]]:
    """The key profile table (24 fixed rows) as one weight list per mode."""
    rows = profiles.select("mode", "pitch_class", "weight").collect()
    out: dict[str, list[float]] = {}
    for mode in sorted({r["mode"] for r in rows}):
        by_pc = {r["pitch_class"]: r["weight"] for r in rows if r["mode"] == mode}
        out[mode] = [float(by_pc.get(p, 0.0)) for p in range(12)]
    return out


def estimate_keys(events: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """Per score: ``tonic, mode, score``: the key whose profile correlates best
    with the pitch-class histogram rotated to that tonic (scores rounded to 6
    decimals; ties to major, then the lower tonic).  A constant histogram
    gives nulls.

    The Pearson correlation is written in closed form: the profile's
    deviations from its mean sum to zero, so the covariance is a 12-term dot
    product with the rotated histogram, and the histogram's variance does not
    depend on the rotation.  The 24 candidate keys become 24 rows per score
    and are reduced again by ``seq_id``, which is already how the histogram
    is partitioned, so no further shuffle is needed.
    """
    hist = pitch_class_histogram(events)
    h = F.array(*[F.col(f"h{c}") for c in range(12)])
    mean = F.aggregate(F.col("h"), F.lit(0.0), lambda a, x: a + x) / F.lit(12.0)
    with_stats = hist.select("seq_id", h.alias("h")).withColumn("_mean", mean)
    with_stats = with_stats.withColumn(
        "_vx", F.aggregate("h", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean")))
    )
    keys = []
    for mode, ys in weights.items():
        my = sum(ys) / 12.0
        dy = [y - my for y in ys]
        vy = sum(d * d for d in dy)
        for t in range(12):
            keys.append(
                F.struct(
                    F.lit(t).alias("tonic"),
                    F.lit(mode).alias("mode"),
                    F.lit(vy).alias("vy"),
                    F.array(*[F.lit(d) for d in dy]).alias("dy"),
                )
            )
    cand = with_stats.select("seq_id", "h", "_vx", F.explode(F.array(*keys)).alias("k"))
    rotated = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda p: F.element_at("h", F.pmod(p + F.col("k.tonic"), F.lit(12)) + F.lit(1)))
    cov = F.aggregate(F.zip_with(rotated, F.col("k.dy"), lambda x, d: x * d), F.lit(0.0), lambda a, v: a + v)
    score = F.round(F.try_divide(cov, F.sqrt(F.col("_vx") * F.col("k.vy"))), 6)
    ranked = cand.select(
        "seq_id",
        "h",
        F.struct(
            score.alias("score"),
            (F.col("k.mode") == F.lit("major")).alias("major_first"),
            (-F.col("k.tonic")).alias("lower_tonic_first"),
            F.col("k.tonic").alias("tonic"),
            F.col("k.mode").alias("mode"),
        ).alias("c"),
    )
    best = ranked.groupBy("seq_id").agg(F.max("c").alias("best"), F.first("h").alias("h"))
    flat = F.array_max("h") == F.array_min("h")
    return best.select(
        "seq_id",
        F.when(~flat, F.col("best.tonic")).cast("int").alias("tonic"),
        F.when(~flat, F.col("best.mode")).alias("mode"),
        F.when(~flat, F.col("best.score")).cast("double").alias("score"),
    )


def key_shift() -> Column:
    """Semitones from the key in ``tonic`` and ``mode`` to C major or A minor; 0 without a key."""
    return (
        F.when(F.col("mode") == F.lit("major"), F.lit(TARGET_TONIC["major"]) - F.col("tonic"))
        .when(F.col("mode") == F.lit("minor"), F.lit(TARGET_TONIC["minor"]) - F.col("tonic"))
        .otherwise(F.lit(0))
    )


def choose_keys(catalog: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each catalogued score's key: the declared one if it can be read, otherwise the estimate.

    A declared key reads as a tonic (``C``, ``F#``, ``Eb``), white space and ``major`` or ``minor``, in
    any case.  Both keys are kept, with ``agrees`` where there are two to compare.
    """
    text = F.lower("declared_key")
    part = lambda group: F.regexp_extract(text, DECLARED_KEY, group)
    letters = F.create_map(*[F.lit(x) for pair in LETTER_TONIC.items() for x in pair])
    accidental = F.when(part(2) == F.lit("#"), 1).when(part(2) == F.lit("b"), -1).otherwise(0)
    readable = F.coalesce(text.rlike(DECLARED_KEY), F.lit(False))
    declared = catalog.select(
        "seq_id",
        F.when(readable, F.pmod(F.try_element_at(letters, part(1)) + accidental, F.lit(12))).cast("int").alias("declared_tonic"),
        F.when(readable, part(3)).alias("declared_mode"),
    )
    estimated = estimates.select("seq_id", F.col("tonic").alias("estimated_tonic"), F.col("mode").alias("estimated_mode"))
    both = declared.join(estimated, "seq_id", "left")
    same = (F.col("declared_tonic") == F.col("estimated_tonic")) & (F.col("declared_mode") == F.col("estimated_mode"))
    has = lambda side: F.col(f"{side}_tonic").isNotNull()
    chosen = both.select(
        "*",
        F.coalesce("declared_tonic", "estimated_tonic").alias("tonic"),
        F.coalesce("declared_mode", "estimated_mode").alias("mode"),
        F.when(has("declared"), F.lit("declared")).when(has("estimated"), F.lit("estimated")).alias("source"),
        F.when(has("declared") & has("estimated"), same).alias("agrees"),
    )
    return chosen.withColumn("shift", key_shift().cast("int"))


def transpose(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Shift pitches so that major keys land on C and minor keys on A; a null
    key shifts by 0.  Rests and lengths are unchanged."""
    joined = events.join(keys.select("seq_id", "tonic", "mode"), "seq_id", "left")
    return joined.select(
        "seq_id", "pos", "kind", (F.col("pitch") + key_shift()).cast("int").alias("pitch"), "quarter_length"
    )


def event_tokens(events: DataFrame, time_step: float = TIME_STEP) -> DataFrame:
    """Add ``n`` (tokens of the event: ``floor(length / step)``, 0 for null) and
    ``tokens``: the symbol (pitch, or ``r`` for a rest) then ``n - 1`` holds."""
    n = F.coalesce(F.floor(F.col("quarter_length") / F.lit(time_step)), F.lit(0)).cast("int")
    symbol = F.when((F.col("kind") == F.lit("rest")) | F.col("pitch").isNull(), F.lit(REST_SYMBOL)).otherwise(
        F.col("pitch").cast("string")
    )
    tokens = F.when(
        F.col("_n") > F.lit(0), F.concat(F.array(symbol), F.array_repeat(F.lit(HOLD_SYMBOL), F.col("_n") - F.lit(1)))
    ).otherwise(F.array().cast("array<string>"))
    return events.withColumn("_n", n).withColumn("tokens", tokens).withColumnRenamed("_n", "n")


def encode_scores(events: DataFrame, time_step: float = TIME_STEP) -> DataFrame:
    """Per score: ``encoded`` (tokens joined by spaces, empty if none) and
    ``n_tokens``."""
    tok = event_tokens(events, time_step)
    grouped = tok.groupBy("seq_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "tokens"))).alias("_e"),
        F.sum("n").alias("n_tokens"),
    )
    return grouped.select(
        "seq_id",
        F.array_join(F.flatten(F.transform("_e", lambda s: s["tokens"])), " ").alias("encoded"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
    )


def token_rows(events: DataFrame, time_step: float = TIME_STEP) -> DataFrame:
    """One row per token: ``seq_id, token_pos`` (0-based within the score) and
    ``token``, numbered through a global running offset, plus per-score
    ``n_tokens`` in a second frame."""
    tok = event_tokens(events, time_step).where(F.col("n") > F.lit(0))
    offs = running_offset(tok.select("seq_id", "pos", "n", "tokens"), ["seq_id", "pos"], "n", out="_g")
    firsts = offs.groupBy("seq_id").agg(F.min("_g").alias("_first"))
    rows = offs.join(firsts, "seq_id").select(
        "seq_id", (F.col("_g") - F.col("_first")).alias("_start"), F.posexplode("tokens").alias("_k", "token")
    )
    return rows.select("seq_id", (F.col("_start") + F.col("_k")).cast("long").alias("token_pos"), "token")


def with_delimiters(tokens: DataFrame, scores: DataFrame, length: int) -> DataFrame:
    """Each score's token rows followed by ``length`` delimiter rows.

    ``scores`` holds ``seq_id, n_tokens`` for every score to include, so a
    score without tokens still contributes its delimiters.
    """
    delims = scores.select(
        "seq_id",
        F.explode(F.sequence(F.col("n_tokens"), F.col("n_tokens") + F.lit(length - 1))).alias("token_pos"),
    ).withColumn("token", F.lit(DELIMITER))
    return tokens.unionByName(delims.select("seq_id", F.col("token_pos").cast("long"), "token"))


def chain_positions(stream: DataFrame, scores: DataFrame, length: int) -> DataFrame:
    """Number the delimited streams of all scores, chained in ``seq_id`` order,
    as ``corpus_pos``."""
    sized = scores.select("seq_id", (F.col("n_tokens") + F.lit(length)).alias("_len"))
    offsets = running_offset(sized, ["seq_id"], "_len", out="_off").select("seq_id", "_off")
    return stream.join(offsets, "seq_id").select(
        (F.col("_off") + F.col("token_pos")).cast("long").alias("corpus_pos"), "seq_id", "token"
    )


def encoded_tokens() -> Column:
    """The tokens of a score's ``encoded`` text."""
    return F.filter(F.split("encoded", " "), lambda token: token != "")


def encoded_windows(encoded: DataFrame, vocab: DataFrame, length: int, block: int = 1024) -> DataFrame:
    """Next-token windows of each row's ``encoded`` text, followed by ``length`` delimiters: the other columns and
    ``start_pos, input_ids, label_id, vocab_size``.

    Only the short texts are shuffled, to spread them over all cores.  Every row is then numbered and cut where it is: first into overlapping
    blocks, so that a long score is never copied as a whole, and then into windows, each a slice of its block.  The vocabulary is one map,
    bounded by the token alphabet.
    """
    numbers = vocab.agg(F.map_from_entries(F.collect_list(F.struct("term", "term_id"))).alias("_numbers"), F.count("*").alias("vocab_size"))
    tokens = F.concat(encoded_tokens(), F.array_repeat(F.lit(DELIMITER), length))
    rest = [c for c in encoded.columns if c != "encoded"]
    numbered = spread(encoded).crossJoin(F.broadcast(numbers)).select(
        *rest, "vocab_size", F.transform(tokens, lambda token: F.element_at("_numbers", token)).alias("_ids")
    )
    starts = F.sequence(F.lit(0), F.size("_ids") - (length + 1), F.lit(block))
    pieces = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("_ids", at + 1, block + length).alias("ids")))
    blocks = numbered.where(F.size("_ids") > length).select(*rest, "vocab_size", F.explode(pieces).alias("_b"))
    ids = F.col("_b.ids")
    windows = blocks.select("*", F.explode(F.sequence(F.lit(0), F.size(ids) - (length + 1))).alias("_at"))
    return windows.select(
        *rest,
        (F.col("_b.at") + F.col("_at")).cast("long").alias("start_pos"),
        F.slice(ids, F.col("_at") + 1, F.lit(length)).alias("input_ids"),
        F.element_at(ids, F.col("_at") + length + 1).alias("label_id"),
        "vocab_size",
    )


def build_vocab(tokens: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct tokens (plus ``extra``) numbered from 1 in codepoint order."""
    spark = tokens.sparkSession
    distinct = tokens.select(F.col("token").alias("term")).unionByName(
        spark.createDataFrame([(t,) for t in extra], "term string")
    ).distinct()
    return global_index(distinct, ["term"], out="_i").select("term", (F.col("_i") + F.lit(1)).cast("long").alias("term_id"))


def one_hot_sparse(ids: Column, label: Column, vocab_size: Column, length: int) -> list[Column]:
    """Sparse form of a ``length x V`` one-hot matrix: ``size``, ``indices``
    (``k * V + id - 1`` for position ``k``) and ``label_index``."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def indices(ids: pa.Array, sizes: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        ends = lengths.cumsum()
        numbers = ids.flatten().to_numpy()
        place = np.arange(len(numbers)) - np.repeat(ends - lengths, lengths)
        columns = place * np.repeat(sizes.to_numpy(), lengths) + numbers - 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(columns, pa.int64()))

    return [
        (F.lit(length) * vocab_size).cast("long").alias("size"),
        indices(ids, vocab_size).alias("indices"),
        (label - F.lit(1)).cast("long").alias("label_index"),
    ]


def catalog_paths(catalog: DataFrame, root: str, suffix: str, recursive: bool) -> DataFrame:
    """Score files under ``root`` ending with ``suffix`` (case counts), at any
    depth or directly in ``root``: ``seq_id, path, folder, file_name, depth``."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 20)
    keep = F.col("path").startswith(prefix) & F.col("path").endswith(suffix)
    if not recursive:
        keep = keep & ~rest.contains("/")
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    file_name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    depth = F.size(F.split(rest, "/")) - F.lit(1)
    return catalog.where(keep).select("seq_id", "path", folder.alias("folder"), file_name.alias("file_name"), depth.cast("int").alias("depth"))
