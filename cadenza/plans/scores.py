"""Symbolic score jobs, each a function of ``(spark, data_dir)``.

The token pipeline: keep scores whose every length is accepted, estimate
each score's key and transpose it to C major or A minor, encode it as
time-step tokens, follow each score with a run of delimiters, number the
tokens with a vocabulary, and cut next-token windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import scores as SC
from cadenza.operators.sequences import sliding_windows
from cadenza.session import run_dir
from cadenza.sources.tables import read_if_exists, read_table

WINDOW = 64

# ------------------------------------------------------------------ SQL

DURATION_FILTER_SQL = """
SELECT seq_id, count(*) AS n_events,
  bool_and(coalesce(quarter_length IN (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), false)) AS acceptable
FROM score_events GROUP BY seq_id
"""


def _key_sql(events: str) -> str:
    return f"""
WITH ev AS ({events}),
seqs AS (SELECT DISTINCT seq_id FROM ev),
pcs AS (SELECT unnest(range(12)) AS pc),
h AS (
  SELECT s.seq_id, pcs.pc, coalesce(sum(coalesce(e.quarter_length, 0.0)), 0.0) AS w
  FROM seqs s CROSS JOIN pcs
  LEFT JOIN ev e ON e.seq_id = s.seq_id AND e.pitch IS NOT NULL AND e.pitch % 12 = pcs.pc
  GROUP BY s.seq_id, pcs.pc),
cand AS (
  SELECT h.seq_id, t.t AS tonic, kp.mode, round(corr(h.w, kp.weight), 6) AS score
  FROM h, (SELECT unnest(range(12)) AS t) t, key_profiles kp
  WHERE kp.pitch_class = (h.pc - t.t + 12) % 12
  GROUP BY h.seq_id, t.t, kp.mode),
best AS (
  SELECT * FROM cand WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq_id ORDER BY score DESC, mode = 'major' DESC, tonic) = 1),
flat AS (SELECT seq_id, max(w) = min(w) AS flat FROM h GROUP BY seq_id)
SELECT f.seq_id, CASE WHEN NOT f.flat THEN b.tonic END::INT AS tonic,
  CASE WHEN NOT f.flat THEN b.mode END AS mode, CASE WHEN NOT f.flat THEN b.score END AS score
FROM flat f LEFT JOIN best b USING (seq_id)"""


SCORE_KEY_ESTIMATE_SQL = _key_sql("SELECT * FROM score_events")


def _transposed_sql(events: str) -> str:
    return f"""
SELECT e.seq_id, e.pos, e.kind,
  (e.pitch + CASE WHEN k.mode = 'major' THEN 0 - k.tonic WHEN k.mode = 'minor' THEN 9 - k.tonic ELSE 0 END)::INT AS pitch,
  e.quarter_length
FROM ({events}) e LEFT JOIN ({_key_sql(events)}) k USING (seq_id)"""


TRANSPOSE_SCORES_SQL = _transposed_sql("SELECT * FROM score_events")


def _encoded_sql(events: str) -> str:
    return f"""
WITH t AS (
  SELECT seq_id, pos, coalesce(floor(quarter_length / 0.25), 0)::BIGINT AS n,
    CASE WHEN kind = 'rest' OR pitch IS NULL THEN 'r' ELSE pitch::VARCHAR END AS sym
  FROM ({events}))
SELECT seq_id,
  coalesce(string_agg(CASE WHEN n > 0 THEN sym || repeat(' _', (n - 1)::INT) END, ' ' ORDER BY pos), '') AS encoded,
  sum(n)::BIGINT AS n_tokens
FROM t GROUP BY seq_id"""


TIMESTEP_ENCODING_SQL = _encoded_sql("SELECT * FROM score_events")

_KEPT_EVENTS = f"""SELECT * FROM score_events WHERE seq_id IN (SELECT seq_id FROM ({DURATION_FILTER_SQL}) WHERE acceptable)"""

ENCODED_SCORE_STORE_SQL = f"""SELECT seq_id, encoded FROM ({_encoded_sql(_transposed_sql(_KEPT_EVENTS))})"""

_STREAM_SQL = f"""
WITH enc AS ({_encoded_sql(_transposed_sql(_KEPT_EVENTS))}),
toks AS (
  SELECT seq_id, unnest(CASE WHEN encoded = '' THEN []::VARCHAR[] ELSE string_split(encoded, ' ') END) AS token,
    unnest(range(n_tokens)) AS token_pos, n_tokens
  FROM enc),
delims AS (SELECT seq_id, '/' AS token, unnest(range(n_tokens, n_tokens + 64)) AS token_pos, n_tokens FROM enc)
SELECT seq_id, token_pos, token, n_tokens FROM toks UNION ALL SELECT seq_id, token_pos, token, n_tokens FROM delims"""

SCORE_VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) AS term_id
FROM (SELECT DISTINCT token AS term FROM ({_STREAM_SQL}))"""

DELIMITED_CORPUS_SQL = f"""
WITH s AS ({_STREAM_SQL}),
sc AS (SELECT seq_id, max(n_tokens) + 64 AS len FROM s GROUP BY seq_id),
off AS (SELECT seq_id, coalesce(sum(len) OVER (ORDER BY seq_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sc)
SELECT (off.o + s.token_pos)::BIGINT AS corpus_pos, s.seq_id, s.token FROM s JOIN off USING (seq_id)"""

CORPUS_TOKEN_WINDOWS_SQL = f"""
WITH c AS ({DELIMITED_CORPUS_SQL}),
v AS ({SCORE_VOCABULARY_SQL}),
n AS (SELECT c.corpus_pos, v.term_id FROM c JOIN v ON v.term = c.token),
w AS (SELECT corpus_pos, term_id, list(term_id) OVER (ORDER BY corpus_pos ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING) AS ids FROM n)
SELECT corpus_pos - 64 AS start_pos, ids AS input_ids, term_id AS label_id FROM w WHERE len(ids) = 64"""

TOKEN_SEQUENCE_PREP_SQL = f"""
WITH s AS ({_STREAM_SQL}),
v AS ({SCORE_VOCABULARY_SQL}),
n AS (SELECT s.seq_id, s.token_pos, v.term_id FROM s JOIN v ON v.term = s.token),
w AS (SELECT seq_id, token_pos, term_id,
  list(term_id) OVER (PARTITION BY seq_id ORDER BY token_pos ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING) AS ids FROM n)
SELECT seq_id, token_pos - 64 AS start_pos, ids AS input_ids, term_id AS label_id, (SELECT count(*) FROM v) AS vocab_size
FROM w WHERE len(ids) = 64"""

ONE_HOT_WINDOWS_SQL = f"""
SELECT seq_id, start_pos, 64 * vocab_size AS size,
  list_transform(input_ids, lambda x, i: (i - 1) * vocab_size + x - 1) AS indices, label_id - 1 AS label_index
FROM ({TOKEN_SEQUENCE_PREP_SQL})"""

FETCH_SEQUENCE_SQL = f"""
SELECT t.seq_id, t.pos, t.kind, t.pitch, t.quarter_length, f.acceptable
FROM ({TRANSPOSE_SCORES_SQL}) t JOIN ({DURATION_FILTER_SQL}) f USING (seq_id)
WHERE t.seq_id IN (SELECT seq_id FROM score_catalog)"""

FETCH_ENCODED_SCORE_SQL = f"""
SELECT e.seq_id, e.encoded, e.n_tokens, f.acceptable
FROM ({_encoded_sql(TRANSPOSE_SCORES_SQL)}) e JOIN ({DURATION_FILTER_SQL}) f USING (seq_id)"""

SCORE_KEY_CHOICE_SQL = rf"""
WITH parts AS (
  SELECT seq_id, regexp_extract(lower(declared_key), '^\s*([a-g])([#b]?)\s+(major|minor)\s*$', ['letter', 'accidental', 'mode']) AS p
  FROM score_catalog),
declared AS (
  SELECT seq_id, CASE WHEN p.mode <> '' THEN
      ([9, 11, 0, 2, 4, 5, 7][ascii(p.letter) - 96] + CASE p.accidental WHEN '#' THEN 1 WHEN 'b' THEN 11 ELSE 0 END) % 12
    END::INT AS declared_tonic, nullif(p.mode, '') AS declared_mode
  FROM parts),
both_keys AS (
  SELECT d.*, e.tonic AS estimated_tonic, e.mode AS estimated_mode,
    coalesce(d.declared_tonic, e.tonic) AS tonic, coalesce(d.declared_mode, e.mode) AS mode
  FROM declared d LEFT JOIN ({SCORE_KEY_ESTIMATE_SQL}) e USING (seq_id))
SELECT *, CASE WHEN declared_mode IS NOT NULL THEN 'declared' WHEN estimated_mode IS NOT NULL THEN 'estimated' END AS source,
  declared_tonic = estimated_tonic AND declared_mode = estimated_mode AS agrees,
  (CASE mode WHEN 'major' THEN 0 - tonic WHEN 'minor' THEN 9 - tonic ELSE 0 END)::INT AS shift
FROM both_keys"""

SCORE_FILE_CATALOG_SQL = r"""
SELECT seq_id, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name,
  (len(string_split(substr(path, 8), '/')) - 1)::INT AS depth
FROM score_catalog WHERE starts_with(path, 'scores/') AND ends_with(path, '.krn')"""

# ------------------------------------------------------------------ jobs


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_events")


def _weights(spark: SparkSession, data_dir: str) -> dict[str, list[float]]:
    return SC.profile_weights(read_table(spark, data_dir, "key_profiles"))


def duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each score whose every event has an accepted length."""
    return SC.duration_flags(_events(spark, data_dir))


def score_key_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonic, mode and correlation score of every score's best key."""
    return SC.estimate_keys(_events(spark, data_dir), _weights(spark, data_dir))


def score_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key every catalogued score is taken to be in, declared or estimated, and whether the two agree."""
    return SC.choose_keys(read_table(spark, data_dir, "score_catalog"), score_key_estimate(spark, data_dir))


def transpose_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score moved to C major or A minor."""
    events = _events(spark, data_dir)
    return SC.transpose(events, SC.estimate_keys(events, _weights(spark, data_dir)))


def timestep_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score as a text of time-step tokens."""
    return SC.encode_scores(_events(spark, data_dir))


def kept_transposed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Events of the accepted scores, transposed; and ``seq_id, n_tokens`` of
    every accepted score.  The length filter runs before key estimation."""
    events = _events(spark, data_dir)
    flags = SC.duration_flags(events)
    kept_ids = flags.where("acceptable").select("seq_id")
    kept = events.join(kept_ids, "seq_id", "left_semi")
    moved = SC.transpose(kept, SC.estimate_keys(kept, _weights(spark, data_dir)))
    counts = SC.event_tokens(moved).groupBy("seq_id").agg(F.sum("n").cast("long").alias("n_tokens"))
    scores = kept_ids.join(counts, "seq_id", "left").select("seq_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    return moved, scores


def score_streams(spark: SparkSession, data_dir: str, length: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Token rows ``seq_id, token_pos, token`` of each kept score's stream (its
    tokens, then ``length`` delimiters), and the per-score token counts."""
    moved, scores = kept_transposed(spark, data_dir)
    return SC.with_delimiters(SC.token_rows(moved), scores, length), scores


def delimited_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept scores chained in seq_id order, each followed by 64 delimiters."""
    stream, scores = score_streams(spark, data_dir)
    return SC.chain_positions(stream, scores, WINDOW)


def score_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus vocabulary, saved as one JSON object and reloaded."""
    stream, _ = score_streams(spark, data_dir)
    vocab = SC.build_vocab(stream, [SC.DELIMITER])
    path = f"{run_dir(spark, 'score_vocabulary')}/vocab.json"
    save_vocab_json(vocab, path)
    return load_vocab_json(spark, path)


def save_vocab_json(vocab: DataFrame, path: str) -> None:
    """Write the vocabulary as one JSON object ``{term: term_id}`` (one line).

    The vocabulary is bounded by the token alphabet, so one row holds it.
    """
    obj = vocab.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "term_id"))))).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)


def load_vocab_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary saved by ``save_vocab_json`` back as ``term, term_id``."""
    text = spark.read.text(path)
    return text.select(F.explode(F.from_json("value", "map<string,bigint>")).alias("term", "term_id"))


def _numbered(stream: DataFrame, vocab: DataFrame) -> DataFrame:
    # Terms are MIDI numbers and three symbols: small enough to broadcast, while
    # holds and delimiters make up most tokens and would be hot keys of a shuffle.
    return stream.join(F.broadcast(vocab.withColumnRenamed("term", "token")), "token").drop("token")


def corpus_token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-token windows of 64 over the whole chained corpus."""
    stream, scores = score_streams(spark, data_dir)
    corpus = SC.chain_positions(stream, scores, WINDOW)
    vocab = SC.build_vocab(stream, [SC.DELIMITER])
    windows = sliding_windows(_numbered(corpus, vocab), [], "corpus_pos", "term_id", WINDOW, out="input_ids")
    return windows.select("start_pos", "input_ids", F.col("term_id").alias("label_id"))


def encode_kept(events: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``seq_id, encoded`` of the scores with accepted lengths only, each moved to C major or A minor."""
    kept = events.join(SC.duration_flags(events).where("acceptable").select("seq_id"), "seq_id", "left_semi")
    return SC.encode_scores(SC.transpose(kept, SC.estimate_keys(kept, weights))).select("seq_id", "encoded")


def cut_token_windows(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Store the encoded kept scores and the vocabulary JSON, and return the windows
    (never crossing scores), which every reader cuts from the stored scores.

    Windows repeat each token 64 times, so cutting those that are needed takes less time than writing and reading all.
    """
    encode_kept(_events(spark, data_dir), _weights(spark, data_dir)).write.mode("overwrite").parquet(f"{base}/encoded")
    encoded = spark.read.parquet(f"{base}/encoded")
    save_vocab_json(SC.build_vocab(encoded.select(F.explode(SC.encoded_tokens()).alias("token")), [SC.DELIMITER]), f"{base}/vocab.json")
    return SC.encoded_windows(encoded, load_vocab_json(spark, f"{base}/vocab.json"), WINDOW)


def prepare_token_windows(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Write the token windows beside the scores they are cut from, and return them read back."""
    cut_token_windows(spark, data_dir, base).write.mode("overwrite").parquet(f"{base}/windows")
    return spark.read.parquet(f"{base}/windows")


def token_sequence_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events to next-token windows of 64 within each score."""
    return prepare_token_windows(spark, data_dir, run_dir(spark, "token_sequence_prep"))


def one_hot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token windows in the sparse form of their one-hot matrices."""
    windows = prepare_token_windows(spark, data_dir, run_dir(spark, "one_hot_windows"))
    return windows.select(
        "seq_id", "start_pos", *SC.one_hot_sparse(F.col("input_ids"), F.col("label_id"), F.col("vocab_size"), WINDOW)
    )


def extend_encoded_store(spark: SparkSession, data_dir: str, path: str) -> None:
    """Encode and append the kept scores the store does not hold yet; stored
    ids are skipped before any encoding work."""
    stored = read_if_exists(spark, path, "seq_id long, encoded string").select("seq_id")
    todo = _events(spark, data_dir).join(stored, "seq_id", "left_anti")
    encode_kept(todo, _weights(spark, data_dir)).write.mode("append").parquet(path)


def encoded_score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental store of encoded kept scores."""
    path = f"{run_dir(spark, 'encoded_score_store')}/encoded"
    extend_encoded_store(spark, data_dir, path)
    return spark.read.parquet(path).select("seq_id", "encoded")


def fetch_sequence(spark: SparkSession, data_dir: str, seq_ids: DataFrame | None = None, transposed: bool = True) -> DataFrame:
    """Events of the chosen scores (by default every catalogued score), raw or
    transposed, with the length check reported but not applied."""
    events = _events(spark, data_dir)
    chosen = seq_ids if seq_ids is not None else read_table(spark, data_dir, "score_catalog").select("seq_id")
    picked = events.join(chosen.select("seq_id").distinct(), "seq_id", "left_semi")
    flags = SC.duration_flags(picked).select("seq_id", "acceptable")
    rows = SC.transpose(picked, SC.estimate_keys(picked, _weights(spark, data_dir))) if transposed else picked
    return rows.join(flags, "seq_id").select("seq_id", "pos", "kind", "pitch", "quarter_length", "acceptable")


def fetch_encoded_score(spark: SparkSession, data_dir: str, seq_ids: DataFrame | None = None, transposed: bool = True) -> DataFrame:
    """The chosen scores (by default all with events) as encoded text, raw or
    transposed, with the length check reported but not applied."""
    chosen = seq_ids if seq_ids is not None else _events(spark, data_dir)
    rows = fetch_sequence(spark, data_dir, chosen, transposed)
    flags = rows.groupBy("seq_id").agg(F.bool_and("acceptable").alias("acceptable"))
    return SC.encode_scores(rows).join(flags, "seq_id")


def score_file_catalog(spark: SparkSession, data_dir: str, root: str = "scores", suffix: str = ".krn", recursive: bool = True) -> DataFrame:
    """Score files under ``root`` whose names end with ``suffix``."""
    return SC.catalog_paths(read_table(spark, data_dir, "score_catalog"), root, suffix, recursive)
