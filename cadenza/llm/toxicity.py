"""Toxic documents found by a string kernel that looks through disguises.

Two words are alike in the kernel's eyes if they share subsequences of four letters;
each letter skipped inside a subsequence halves its weight.  ``id-iot``, ``idxiot`` and ``i d i o t`` thus stay
close to the insult they hide: only letters count, and lone letters in a row are read as one word.

A support vector machine learns on labelled documents which words are insults.  The label
belongs to the whole document, so training alternates between choosing each toxic document's
most suspicious words and fitting the machine on them, and on copies with a letter inserted.  The kernel is approximated by Nyström's
method on landmark words.  Because a subsequence kernel is a sum over subsequences, the
landmarks and their coefficients fold into one table of subsequence weights, and scoring a
corpus costs a few table look-ups per letter, however many landmarks there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cadenza.llm.words import text_bytes, text_slices
from cadenza.session import ship_package

#: Labelled documents of either class to learn from, at most, and the longest text among them in bytes.
SAMPLE_PER_CLASS = 2000
LONGEST_SAMPLE = 20_000
LANDMARKS = 240
ROUNDS = 2
#: Fits on the same insults, each against the clean words that the one before took for insults.
REFITS = 2
THRESHOLD = 0.7
#: A word that no clean document holds is taken for an insult if it scores above a quantile of the clean documents'
#: highest scores.  Each quantile gives a machine; the one that tells most toxic sample documents, plain and disguised, from clean ones is kept.
DOUBTS = (0.98, 0.99, 0.995, 0.998)
#: Copies of insults with a letter inserted to learn from, about.
COPIES = 3000
#: Letters of a subsequence, letters it may stretch over, and the factor for each letter skipped.
LETTERS, STRETCH, DECAY = 4, 6, 0.5

_STEPS = [(steps, DECAY ** (steps[-1] - LETTERS + 1)) for steps in combinations(range(1, STRETCH), LETTERS - 1)]
_FEATURES = 32**LETTERS

#: a to z are 1 to 26 in either case, other letters 27 to 30 by their last byte, space is 0, and everything else is left out.
_CODE = np.full(256, 255, dtype=np.uint8)
_CODE[[9, 10, 11, 12, 13, 32]] = 0
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
_CODE[128:192] = 27 + np.arange(64) % 4


@dataclass
class Spelling:
    """The letters of a text column with the word each belongs to; ``row`` gives each word's row."""

    codes: np.ndarray
    word: np.ndarray
    length: np.ndarray
    row: np.ndarray


def spell(texts: pa.Array) -> Spelling:
    """Read the letters of every text, joining lone letters that follow each other."""
    data, offsets = text_bytes(texts)
    codes = _CODE[data]
    kept = np.flatnonzero(codes != 255)
    codes, row_start = codes[kept], np.searchsorted(kept, offsets)
    letter = codes > 0
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    heads = row_start[(row_start < len(codes))]
    begins[heads] = letter[heads]
    starts = np.flatnonzero(begins)
    word = (np.cumsum(begins) - 1)[letter]
    codes, length = codes[letter], np.bincount(word, minlength=len(starts))
    row = np.searchsorted(row_start, starts, side="right") - 1
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = (length[1:] == 1) & (length[:-1] == 1) & (row[1:] == row[:-1])
    number = np.cumsum(~joined) - 1
    return Spelling(codes, number[word], np.bincount(number[word]), row[~joined])


def subsequences(words: Spelling):
    """For each way to step from letter to letter: the first letters' places, the subsequences' numbers and their weight."""
    codes = words.codes.astype(np.int32)
    for steps, weight in _STEPS:
        n = len(codes) - steps[-1]
        if n > 0:
            places = np.flatnonzero(words.word[:n] == words.word[steps[-1] :])
            number = codes[places]
            for step in steps:
                number = number * 32 + codes[places + step]
            yield places, number, weight


def norms(length: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word by its length, as if no subsequence occurred in it twice; short words count as longer ones."""
    total = sum(weight**2 * np.maximum(length - steps[-1], 0) for steps, weight in _STEPS)
    return np.sqrt(np.maximum(total, 2.0))


def word_scores(words: Spelling, weights: np.ndarray) -> np.ndarray:
    """The machine's value for every word."""
    total = np.zeros(len(words.length))
    for places, number, weight in subsequences(words):
        total += np.bincount(words.word[places], weights=weights[number] * weight, minlength=len(total))
    return total / norms(words.length)


def highest(scores: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The highest word score of every row; minus infinity for a row without words."""
    best = np.full(rows, -np.inf)
    np.maximum.at(best, row, scores)
    return best


def _pick(words: Spelling, chosen: np.ndarray) -> Spelling:
    """The chosen words alone."""
    number = np.full(len(words.length), -1)
    number[chosen] = np.arange(len(chosen))
    letters = number[words.word] >= 0
    order = np.argsort(number[words.word[letters]], kind="stable")
    return Spelling(words.codes[letters][order], number[words.word[letters]][order], words.length[chosen], words.row[chosen])


def _joined(parts: list[Spelling]) -> Spelling:
    """The words of all parts, one part after the other."""
    before = np.cumsum([0, *(len(part.length) for part in parts)])
    return Spelling(
        np.concatenate([part.codes for part in parts]), np.concatenate([part.word + n for part, n in zip(parts, before)]),
        np.concatenate([part.length for part in parts]), np.concatenate([part.row for part in parts]),
    )


def with_letter_inserted(words: Spelling, rng: np.random.Generator) -> Spelling:
    """Every word with one more letter, any from a to z, at a random place inside."""
    n = len(words.length)
    places = np.cumsum(words.length) - words.length + 1 + (rng.random(n) * (words.length - 1)).astype(np.int64)
    letters = rng.integers(1, 27, n).astype(words.codes.dtype)
    return Spelling(np.insert(words.codes, places, letters), np.insert(words.word, places, np.arange(n)), words.length + 1, words.row)


def _spellings(words: Spelling) -> np.ndarray:
    """A number for each word that tells spellings apart."""
    place = np.arange(len(words.codes)) - (np.cumsum(words.length) - words.length)[words.word]
    return np.round(np.bincount(words.word, weights=words.codes * np.cos(1.0 + place * 2.399), minlength=len(words.length)), 9)


def _kernel(words: Spelling, marks: Spelling) -> np.ndarray:
    """Kernel values between words and landmarks."""
    known = np.unique(np.concatenate([number for _, number, _ in subsequences(marks)] or [np.zeros(1, np.int32)]))

    def features(part: Spelling) -> np.ndarray:
        table = np.zeros((len(part.length), len(known)), dtype=np.float32)
        for places, number, weight in subsequences(part):
            at = np.minimum(np.searchsorted(known, number), len(known) - 1)
            hit = known[at] == number
            np.add.at(table, (part.word[places][hit], at[hit]), weight)
        return table / norms(part.length)[:, None]

    right = features(marks).T
    return np.concatenate([features(_pick(words, np.arange(i, min(i + 500, len(words.length))))) @ right for i in range(0, len(words.length), 500)])


def _fit_machine(inputs: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last input is the constant."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        inside = labels * (inputs @ weights) < 1
        active, c = inputs[inside], cost[inside]
        fitted = np.linalg.solve(np.eye(len(weights)) + 2 * active.T @ (active * c[:, None]), 2 * active.T @ (c * labels[inside]))
        if np.allclose(fitted, weights, atol=1e-6):
            break
        weights = fitted
    return weights


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the line that turns a document's highest word score into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float
    least: float = 0.0  # scores below this count as this

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = spell(texts)
        best = highest(word_scores(words, self.weights), words.row, len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * np.maximum(best, self.least) + self.offset, -30, 30)))


def _insults(words: Spelling, scores: np.ndarray, bad_word: np.ndarray, spelling: np.ndarray, doubt: float) -> np.ndarray:
    """The words taken for insults: suspicious ones that no clean document holds."""
    clean = np.flatnonzero(~bad_word)
    best = highest(scores[clean], words.row[clean], int(words.row[-1]) + 1)
    only_bad = bad_word & ~np.isin(spelling, np.unique(spelling[clean]))  # what clean documents say as well is no insult
    return np.flatnonzero(only_bad & (scores > np.quantile(best[np.isfinite(best)], doubt)))


def _sharpen(words: Spelling, scores: np.ndarray, weights: np.ndarray, insults: np.ndarray, bad_word: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """Fit the machine on insults and disguised copies against the most suspicious clean words, and fold it into new weights."""
    clean = np.flatnonzero(~bad_word)
    if not len(insults):
        return weights
    once = lambda chosen: chosen[np.unique(spelling[chosen], return_index=True)[1]]
    rng = np.random.default_rng(7)
    doubtful = clean[np.argsort(-scores[clean], kind="stable")[:6000]]
    others = once(np.concatenate([doubtful, rng.choice(clean, min(6000, len(clean)), replace=False)]))
    insults = rng.permutation(once(insults))[:3000]
    landmarks = _pick(words, np.concatenate([insults[: LANDMARKS // 2], rng.permutation(others)[: LANDMARKS // 2]]))
    plain = _pick(words, insults)
    copies = _joined([with_letter_inserted(plain, rng) for _ in range(max(1, COPIES // len(insults)))])
    copies = _pick(copies, np.flatnonzero(~np.isin(_spellings(copies), np.unique(spelling[clean]))))
    learnt = _joined([plain, copies, _pick(words, others)])

    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    inputs = np.column_stack([_kernel(learnt, landmarks) @ root, np.ones(len(learnt.length))])
    groups = [len(plain.length), len(copies.length), len(others)]
    cost = [len(others) / 2 / max(1, n) for n in groups[:2]] + [1.0]  # plain and disguised insults weigh as much together as the others
    machine = _fit_machine(inputs, np.repeat([1.0, 1.0, -1.0], groups), np.repeat(cost, groups))
    alpha, folded = root @ machine[:-1] / norms(landmarks.length), np.zeros(_FEATURES)
    for places, number, weight in subsequences(landmarks):
        np.add.at(folded, number, alpha[landmarks.word[places]] * weight)
    return folded.astype(np.float32)


def _best_if_disguised(words: Spelling, scores: np.ndarray, weights: np.ndarray, insults: np.ndarray, rows: int) -> np.ndarray:
    """The highest word score of every row if each insult had a letter inserted."""
    if len(insults):
        scores = scores.copy()
        scores[insults] = word_scores(with_letter_inserted(_pick(words, insults), np.random.default_rng(11)), weights)
    return highest(scores, words.row, rows)


def _log_odds(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression in one variable."""
    inputs, line = np.column_stack([best, np.ones(len(best))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (toxic - chance) - 0.01 * line
        line = line + np.linalg.solve(inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def fit_model(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Learn from labelled documents; without words in both classes, nothing is toxic."""
    label, words = np.array(toxic, dtype=bool), spell(pa.array(texts, pa.string()))
    bad_word = label[words.row]
    if not len(words.codes) or bad_word.all() or not bad_word.any():
        return ToxicityModel(np.zeros(_FEATURES, dtype=np.float32), 0.0, -30.0)

    # First guess: how surely more toxic than clean documents hold each run of letters.
    places, number, _ = next(subsequences(words), (np.zeros(0, int), np.zeros(0, int), 1))
    held = np.unique(words.row[words.word[places]] * _FEATURES + number)
    counts = [np.bincount((held % _FEATURES)[label[held // _FEATURES] == side], minlength=_FEATURES) for side in (False, True)]
    del held, places, number
    sizes = [(~label).sum(), label.sum()]
    share = (counts[0] + counts[1] + 1) / (len(label) + 2)
    first = ((counts[1] / sizes[1] - counts[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))).astype(np.float32)

    spelling, both, fits = _spellings(words), np.tile(label, 2), []  # every document as it is, and with its insults disguised
    for doubt in DOUBTS:
        weights, scores = first, word_scores(words, first)
        for _ in range(ROUNDS):
            insults = _insults(words, scores, bad_word, spelling, doubt)
            for _ in range(REFITS):
                weights = _sharpen(words, scores, weights, insults, bad_word, spelling)
                scores = word_scores(words, weights)
        best = highest(scores, words.row, len(texts))
        hidden = _best_if_disguised(words, scores, weights, _insults(words, scores, bad_word, spelling, doubt), len(texts))
        usual = best[~label & np.isfinite(best)]
        best = np.concatenate([best, hidden])
        fits.append(((best[both] > np.quantile(usual, 0.995)).mean(), doubt, weights, best, float(np.quantile(usual, 0.9))))
    _, _, weights, best, least = max(fits, key=lambda fit: fit[:2])
    # Most documents have nothing suspicious; below the level of clean ones, scores say no more.
    return ToxicityModel(weights, *_log_odds(np.maximum(best, least), both), least)


def is_held_out():
    """One third of the documents, by the checksum of their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on a sample of labelled documents that are not held out.

    The sample has at most ``SAMPLE_PER_CLASS`` documents of either class, chosen by a hash of the
    id, with texts of at most ``LONGEST_SAMPLE`` bytes, and one task fits the model.  Null labels and texts are not learnt from.
    """
    known = docs.select("doc_id", "text").where(~is_held_out() & F.octet_length("text").between(1, LONGEST_SAMPLE))
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").where(~is_held_out())
    picked = [marked.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id")).limit(2 * SAMPLE_PER_CLASS) for side in (0, 1)]
    rows = known.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    sample = [rows.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_PER_CLASS) for side in (0, 1)]

    def fit(batches):
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        model = fit_model(texts, [bool(t) for t in toxic])
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "slope": model.slope, "offset": model.offset, "least": model.least}])

    ship_package(docs.sparkSession)
    fitted = sample[0].union(sample[1]).select("text", "toxic").coalesce(1).mapInArrow(fit, "weights binary, slope double, offset double, least double").first()
    if fitted is None:
        return fit_model([], [])
    return ToxicityModel(np.frombuffer(fitted.weights, np.float32), fitted.slope, fitted.offset, fitted.least)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``toxicity``, the probability from 0 to 1 that its whole text is toxic.

    A null or empty text has the lowest score.  A column already named ``toxicity`` is
    replaced; all rows are kept, repeated ones too.  There is no shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.select(*(c for c in docs.columns if c != "toxicity"))

    def score(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.probabilities(batch.column("text")))], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold`` after training on ``labels``."""
    return score_toxicity(docs, train_on(docs, labels)).where(F.col("toxicity") < threshold).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
