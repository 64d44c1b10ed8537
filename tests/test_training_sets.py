"""Lessons encoded with state from other rows, and the sets that models are trained and tested on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from cadenza.plans import lesson_features as LF
from cadenza.plans import lessons

CLEAN = (
    "week_start date, name string, instrument string, lesson_location string, contact string, lesson_day string, "
    "time_of_lesson double, age double, status double, keyword_comments string, lesson_material string"
)


def _lesson(day: int, name: str, instrument: str, age: float, material: str):
    return (dt.date(2022, 1, day), name, instrument, "store", "phone", "monday", 400.0, age, 0.0, "steady", material)


def test_unseen_levels_and_tokens_encode_as_nothing(spark, scratch):
    """Students made up for the test; the second week brings an instrument and a word that the first one lacks."""
    first = [_lesson(2, "ada", "piano", 10.0, "scales chords"), _lesson(2, "bo", "piano", 20.0, "chords"), _lesson(2, "cy", "flute", 5.0, "scales")]
    later = [_lesson(9, "ada", "drums", 40.0, "rolls scales")]
    LF.save_state(spark.createDataFrame(first, CLEAN), scratch)
    rows = {(r.week_start.day, r.student_id): r for r in LF.encode_with_state(spark.createDataFrame(first + later, CLEAN), scratch).collect()}
    assert [rows[2, i].instrument_ohv for i in range(3)] == ["(1,[0],[1.0])", "(1,[0],[1.0])", "(1,[],[])"]
    assert rows[9, 0].instrument_ohv == "(1,[],[])"
    assert rows[2, 0].lesson_material_vect == [2, 1]
    assert rows[9, 0].lesson_material_vect == [0, 2]
    assert rows[9, 0].normalized_age == 2.0


def test_training_sets_divide_students_and_fit_on_the_training_set(spark, small_dir):
    sets = lessons.lesson_training_sets(spark, small_dir).cache()
    clean = lessons.lesson_intake(spark, small_dir)
    assert sets.count() == clean.count()
    assert sets.select("week_start", "name").exceptAll(clean.select("week_start", "name")).isEmpty()
    assert sets.groupBy("name").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()
    assert {r.split for r in sets.select("split").distinct().collect()} <= {"train", "validation", "test"}
    train = sets.where("split = 'train'")
    assert train.agg(F.max("normalized_age")).first()[0] == 1.0
    assert train.where("exists(lesson_material_vect, x -> x = 0) or exists(keyword_comments_vect, x -> x = 0)").isEmpty()
    tallest = train.select(F.explode("lesson_material_vect").alias("i")).agg(F.max("i"), F.count_distinct("i")).first()
    assert tallest[0] == tallest[1]


def _row_groups(file: str) -> list[int]:
    about = pq.ParquetFile(file).metadata
    return [about.row_group(i).num_rows for i in range(about.num_row_groups)]
