"""Jobs whose output SQL cannot state exactly, checked by what must hold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza.plans import lessons, notes, scores
from cadenza.plans.notes import _deltas


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_saved_state_matches_weekly_fit_on_the_reference_week(spark, small_dir):
    saved = lessons.encode_with_saved_state(spark, small_dir)
    weekly = lessons.lesson_features(spark, small_dir)
    first = weekly.agg(F.min("week_start")).first()[0]
    assert _rows(saved.where(F.col("week_start") == first)) == _rows(weekly.where(F.col("week_start") == first))
    assert saved.count() == weekly.count()


def test_sketched_cutoffs_within_rank_error(spark, small_dir):
    deltas = _deltas(spark, small_dir)
    approx = {r.measure: r.cutoff for r in notes.approx_note_cutoffs(spark, small_dir).collect()}
    for measure in ("step", "duration"):
        values = sorted(r[0] for r in deltas.select(measure).collect())
        n = len(values)
        target = 0.975 * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == approx[measure]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n


def test_event_batches_are_full(spark, small_dir):
    windows = notes.event_sequence_prep(spark, small_dir)
    sizes = [r["count"] for r in windows.where(F.col("batch_id").isNotNull()).groupBy("batch_id").count().collect()]
    assert sizes and set(sizes) == {64}
    assert windows.where(F.col("batch_id").isNull()).count() < 64


def test_token_windows_can_be_cut_without_being_stored(spark, small_dir, scratch):
    cut = scores.cut_token_windows(spark, small_dir, f"{scratch}/cut")
    assert _rows(cut) == _rows(scores.prepare_token_windows(spark, small_dir, f"{scratch}/stored"))
    assert sorted(os.listdir(f"{scratch}/cut")) == ["encoded", "vocab.json"]
