"""Stores survive reruns and restarts: appends are keyed, weekly runs skip
finished weeks, streams resume from their checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from cadenza.plans import lesson_store as LS
from cadenza.plans import lessons, scores
from cadenza.plans.invoices import append_service_lines, REJECT_SCHEMA, STORED_LINE
from cadenza.sources.schemas import JOURNAL, LESSON_RAW, SERVICE_LINE_RAW
from cadenza.sources.store import append_new, read_store, stored_near
from cadenza.sources.tables import read_table
from cadenza.streaming import lesson_intake_stream as LIS
from cadenza.streaming import service_totals_stream as STS


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_keyed_append_twice_adds_nothing(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "lesson_records")
    LS.append_lessons(raw, scratch)
    first = _rows(LS.stored_lessons(spark, scratch))
    rejects = LS.rejected_lessons(spark, scratch).count()
    LS.append_lessons(raw, scratch)
    assert _rows(LS.stored_lessons(spark, scratch)) == first
    assert LS.rejected_lessons(spark, scratch).count() == rejects


def test_append_in_two_batches_equals_one(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "lesson_records")
    cut = raw.approxQuantile("entry_id", [0.5], 0.0)[0]
    LS.append_lessons(raw.where(F.col("entry_id") <= cut), os.path.join(scratch, "two"))
    LS.append_lessons(raw.where(F.col("entry_id") > cut), os.path.join(scratch, "two"))
    LS.append_lessons(raw, os.path.join(scratch, "one"))
    two = LS.stored_lessons(spark, os.path.join(scratch, "two")).select("week_start", "name")
    one = LS.stored_lessons(spark, os.path.join(scratch, "one")).select("week_start", "name")
    assert _rows(two) == _rows(one)


def test_upsert_twice_changes_nothing(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "lesson_records")
    LS.merge_latest(raw, scratch)
    first = _rows(LS.stored_lessons(spark, scratch))
    LS.merge_latest(raw, scratch)
    assert _rows(LS.stored_lessons(spark, scratch)) == first


def test_weekly_run_resumes_without_duplicates(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "lesson_records")
    weeks = sorted(r.week_start for r in raw.select("week_start").distinct().collect())
    early = raw.where(F.col("week_start") <= F.lit(weeks[len(weeks) // 2]))
    # a run that stopped after half of the weeks, then a full restart
    lessons.run_weekly(spark, early, scratch, weeks_per_batch=7)
    resumed = _rows(lessons.run_weekly(spark, raw, scratch, weeks_per_batch=11))
    fresh = _rows(lessons.run_weekly(spark, raw, os.path.join(scratch, "fresh")))
    assert resumed == fresh
    markers = spark.read.parquet(os.path.join(scratch, "finished_weeks"))
    assert markers.count() == markers.select("week_start").distinct().count() == len(weeks)


def test_journal_rerun_adds_nothing(spark, small_dir, scratch):
    entries = read_table(spark, small_dir, "journal_entries")
    path = os.path.join(scratch, "journal")
    lessons.append_journal(entries, path)
    first = read_store(spark, path, JOURNAL).count()
    lessons.append_journal(entries, path)
    assert read_store(spark, path, JOURNAL).count() == first == entries.select("entry_id").distinct().count()


def test_service_line_rerun_adds_nothing(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "service_lines")
    append_service_lines(raw, scratch)
    first = _rows(read_store(spark, os.path.join(scratch, "lines"), STORED_LINE))
    append_service_lines(raw, scratch)
    assert _rows(read_store(spark, os.path.join(scratch, "lines"), STORED_LINE)) == first


def test_encoded_store_extends_without_repeats(spark, small_dir, scratch):
    path = os.path.join(scratch, "encoded")
    scores.extend_encoded_store(spark, small_dir, path)
    scores.extend_encoded_store(spark, small_dir, path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("seq_id").distinct().count() > 0


def test_lesson_stream_restart_equals_batch(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "lesson_records")
    source, base, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    cut = raw.approxQuantile("entry_id", [0.5], 0.0)[0]
    raw.where(F.col("entry_id") <= cut).coalesce(1).write.mode("append").parquet(source)
    LIS.run_lesson_intake_stream(spark, source, base, ckpt).awaitTermination()
    raw.where(F.col("entry_id") > cut).coalesce(1).write.mode("append").parquet(source)
    LIS.run_lesson_intake_stream(spark, source, base, ckpt).awaitTermination()
    # replaying nothing new after a restart changes nothing
    LIS.run_lesson_intake_stream(spark, source, base, ckpt).awaitTermination()
    expected = lessons.clean_rows(raw)
    assert _rows(LIS.clean_table(spark, base)) == _rows(expected)


def test_totals_stream_restart_equals_batch(spark, small_dir, scratch):
    from cadenza.plans.invoices import weekly_duration_totals

    raw = read_table(spark, small_dir, "service_lines")
    source, base, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    cut = raw.approxQuantile("service_id", [0.5], 0.0)[0]
    raw.where(F.col("service_id") <= cut).coalesce(1).write.mode("append").parquet(source)
    STS.run_service_totals_stream(spark, source, base, ckpt).awaitTermination()
    raw.where(F.col("service_id") > cut).coalesce(1).write.mode("append").parquet(source)
    STS.run_service_totals_stream(spark, source, base, ckpt).awaitTermination()
    assert _rows(STS.totals_table(spark, base)) == _rows(weekly_duration_totals(spark, small_dir))


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_quarantines_every_row_that_is_not_stored(spark, scratch):
    source, base, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    week, at = dt.date(2024, 1, 7), lambda day: dt.datetime(2024, 1, day)
    row = lambda entry, name, day, material="scales": (entry, week, name, None, None, None, None, None, None, material, None, float("nan"), at(day))
    run = lambda: LIS.run_lesson_intake_stream(spark, source, base, ckpt).awaitTermination()
    _arrive(spark, [row(2, "Ada", 9), row(2, "Ada", 9), row(3, "Bo", 9, None)], LESSON_RAW, source)
    run()
    _arrive(spark, [row(1, "Ada", 8), row(4, "Ada", 9)], LESSON_RAW, source)  # an earlier row arrives late
    run()
    LIS.merge_batch(spark.createDataFrame([row(1, "Ada", 8), row(4, "Ada", 9)], LESSON_RAW), base, 1)  # the second batch is replayed
    assert [r.entry_id for r in LS.stored_lessons(spark, base).collect()] == [1]
    rejects = sorted((r.entry_id, r.reason == "duplicate_key") for r in LS.rejected_lessons(spark, base).collect())
    assert rejects == [(2, True), (2, True), (3, False), (4, True)]


def test_a_week_that_loses_its_last_line_has_no_total(spark, scratch):
    source, base, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    line = lambda date, minutes, day: (7, "Hall", date, "lesson", minutes, dt.datetime(2024, 1, day))
    for rows in ([line("1/16/2024", 30, 20)], [line("1/9/2024", 45, 10), line("13/40/2024", 1, 9)], [line("1/10/2024", 60, 9)]):
        _arrive(spark, rows, SERVICE_LINE_RAW, source)
        STS.run_service_totals_stream(spark, source, base, ckpt).awaitTermination()
    assert [(r.week_start, r.total_duration) for r in STS.totals_table(spark, base).collect()] == [(dt.date(2024, 1, 8), 60)]
    assert [r.duration for r in STS.stored_lines(spark, base).collect()] == [60]
    rejects = read_store(spark, f"{base}/line_rejects", REJECT_SCHEMA).collect()
    assert sorted((r.duration, r.service_date_text, r.reason) for r in rejects) == [
        (1, "13/40/2024", "bad_date"),
        (30, "1/16/2024", "duplicate_key"),
        (45, "1/9/2024", "duplicate_key"),
    ]


def test_a_record_that_arrives_between_stop_and_restart(spark, small_dir, scratch, monkeypatch):
    raw = read_table(spark, small_dir, "lesson_records")
    weeks = sorted(r[0] for r in raw.select("week_start").distinct().collect())[:3]
    raw = raw.where(F.col("week_start").isin(weeks))
    late = raw.where("lesson_material is not null").limit(1).withColumn("name", F.lit("0 comes first")).withColumn("entry_id", F.lit(-1).cast("long"))
    with monkeypatch.context() as stop:  # the run stops once its state tables are written
        stop.setattr(lessons.LF, "encode_weekly", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lessons.run_weekly(spark, raw, scratch)
    resumed = _rows(lessons.run_weekly(spark, raw.unionByName(late), scratch))
    assert resumed == _rows(lessons.run_weekly(spark, raw.unionByName(late), os.path.join(scratch, "fresh")))
    ids = spark.read.parquet(os.path.join(scratch, "student_ids"))
    assert ids.count() == ids.select("week_start", "student_id").distinct().count() == len(resumed)
    assert spark.read.option("header", True).csv(os.path.join(scratch, "features_csv")).count() == len(resumed)


def test_an_append_reads_only_the_files_that_its_batch_can_meet(spark, scratch):
    line = lambda i, day: (i, "Hall", dt.date(2024, 1, day), "lesson", 30, dt.datetime(2024, 1, day), dt.date(2024, 1, day))
    for first, day in ((0, 1), (1000, 8), (2000, 15)):  # three batches, each with a week and a range of ids of its own
        append_new(spark.createDataFrame([line(first + i, day) for i in range(50)], STORED_LINE).coalesce(1), scratch, ["service_id"], STORED_LINE, ["week_start"])
    files = lambda df: {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    near = lambda rows, key: stored_near(spark.createDataFrame(rows, STORED_LINE), scratch, key, STORED_LINE, ["week_start"])
    assert len(files(near([line(0, 1), line(2000, 15)], ["week_start", "service_id"]))) == 2
    plan = near([line(0, 1), line(9, 8)], ["week_start", "account"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*week_start", plan)
    assert len(files(near([line(1010, 22), line(1020, 1)], ["service_id"]))) == 1
    assert near([line(1010, 22), line(1020, 1)], ["service_id"]).count() == 11
    assert near([], ["week_start", "service_id"]).count() == 0
    # An id that comes back in another week is still found.
    append_new(spark.createDataFrame([line(1010, 22), line(3000, 22)], STORED_LINE), scratch, ["service_id"], STORED_LINE, ["week_start"])
    assert read_store(spark, scratch, STORED_LINE).count() == 151
