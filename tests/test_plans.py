"""Physical plans: filters reach the scan, no row-at-a-time Python runs in
the hot path, and week reads touch one partition."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cadenza.operators import notes as N
from cadenza.operators import scores as SC
from cadenza.plans import lessons, notes, scores
from cadenza.plans import lesson_store as LS
from cadenza.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_snapshot_prunes_partitions(spark, small_dir):
    df = lessons.week_snapshot(spark, small_dir)
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*week_start", plan)
    week = df.select("week_start").distinct().collect()
    assert len(week) <= 1


def test_no_row_at_a_time_python_in_core_jobs(spark, small_dir):
    for df in (
        lessons.lesson_record_validation(spark, small_dir),
        notes.note_deltas(spark, small_dir),
        scores.score_key_estimate(spark, small_dir),
        notes.trimmed_histograms(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan


def test_column_pruning_reaches_the_scan(spark, small_dir):
    df = notes.note_names(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<note_id:bigint,pitch:int>" in plan


def test_clean_store_read_is_partition_filtered(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    raw = read_table(spark, small_dir, "lesson_records")
    LS.append_lessons(raw, scratch)
    week = raw.agg(F.min("week_start")).first()[0]
    df = LS.stored_lessons(spark, scratch, where=F.col("week_start") == F.lit(week))
    assert re.search(r"PartitionFilters: \[[^\]]*week_start", _plan(df)) and df.select("week_start").distinct().count() == 1


def test_period_read_touches_one_partition(spark, small_dir):
    from pyspark.sql import functions as F

    from cadenza.plans import invoices

    routed = invoices.period_routing(spark, small_dir)
    week = routed.agg(F.min("week_start")).first()[0]
    path = routed.inputFiles()[0].split("/month_start=")[0]
    one = invoices.read_period(spark, path, week)
    assert re.search(r"PartitionFilters: \[[^\]]*week_start", _plan(one))
    assert {r.week_start for r in one.select("week_start").distinct().collect()} == {week}
    assert one.count() == routed.where(F.col("week_start") == F.lit(week)).count()


def test_windows_of_one_small_file_are_cut_in_many_tasks(spark):
    encoded = spark.createDataFrame([(i, "60 _ r") for i in range(40)], "seq_id long, encoded string").coalesce(1)
    vocab = spark.createDataFrame([("/", 1), ("60", 2), ("_", 3), ("r", 4)], "term string, term_id long")
    windows = SC.encoded_windows(encoded, vocab, 2)
    assert windows.rdd.getNumPartitions() > 1
    got = sorted((r.start_pos, r.input_ids, r.label_id) for r in windows.where("seq_id = 7").collect())
    assert got == [(0, [2, 3], 4), (1, [3, 4], 1), (2, [4, 1], 1)]


def test_one_hot_indices_are_computed_a_batch_at_a_time(spark):
    rows = spark.createDataFrame([([1, 3, 2], 3, 3), ([4, 1, 4], 2, 4)], "ids array<long>, label long, v long")
    sparse = rows.select(*SC.one_hot_sparse(F.col("ids"), F.col("label"), F.col("v"), 3))
    assert "lambdafunction" not in _plan(sparse)
    assert [tuple(r) for r in sparse.collect()] == [(9, [0, 5, 7], 2), (12, [3, 4, 11], 1)]


def test_notes_are_shuffled_once_for_training_rows(spark, small_dir):
    """Apart from one row per slice of time, which is aggregated before it is shuffled."""
    lines = _plan(N.training_rows(read_table(spark, small_dir, "note_events"))).split("\n")
    below = [after for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert below and sum("Aggregate" not in line for line in below) == 1
