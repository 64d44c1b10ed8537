"""Four made-up lesson records through intake and feature building, compared cell by cell.

The expected values were worked out by hand: the missing time and age become 440 and 14.6, the maxima are 440, 20 and 4,
a status of 0 becomes 0.1, levels rank by count and then by name with the last one left out, and words are
numbered from 1 in codepoint order, those of "no entry added" included.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cadenza.plans.lesson_features import lesson_features_from_clean
from cadenza.plans.lessons import clean_rows
from cadenza.sources.schemas import LESSON_RAW

WEEK = dt.date(2023, 5, 7)
ENTERED = dt.datetime(2023, 5, 8, 12, 0)

RECORDS = [
    (1, WEEK, "ada", "cello", "Hall", "text", 300, "Friday", 10.0, "b2 a1", "slow warm", 2.0, ENTERED),
    (2, WEEK, "ben", "cello", "Home", None, None, "Friday", 20.0, "a1", "warm", 4.0, ENTERED),
    (3, WEEK, "cho", "flute", "Hall", "text", 220, None, None, "c3 a1 b2", None, 0.0, ENTERED),
    (4, WEEK, "dee", None, "Hall", "text", 110, "Friday", 5.0, "c3", "loud slow", 1.0, ENTERED),
]


def test_features_of_four_records(spark):
    raw = spark.createDataFrame(RECORDS, LESSON_RAW)
    ada, ben, cho, dee = lesson_features_from_clean(clean_rows(raw)).orderBy("student_id").collect()

    scaled = lambda r: [r.normalized_time_of_lesson, r.normalized_age, r.normalized_status]
    assert scaled(ada) == pytest.approx([300 / 440, 0.5, 0.5])
    assert scaled(ben) == pytest.approx([1.0, 1.0, 1.0])
    assert scaled(cho) == pytest.approx([0.5, 0.73, 0.1])
    assert scaled(dee) == pytest.approx([0.25, 0.25, 0.25])

    first, last = "(1,[0],[1.0])", "(1,[],[])"
    levels = lambda r: [r.instrument_ohv, r.lesson_location_ohv, r.contact_ohv, r.lesson_day_ohv]
    assert levels(ada) == ["(2,[0],[1.0])", first, first, first]
    assert levels(ben) == ["(2,[0],[1.0])", last, last, first]
    assert levels(cho) == ["(2,[1],[1.0])", first, first, last]
    assert levels(dee) == ["(2,[],[])", first, first, first]

    assert [r.keyword_comments_vect for r in (ada, ben, cho, dee)] == [[5, 6], [6], [4, 2, 1], [3, 5]]
    assert [r.lesson_material_vect for r in (ada, ben, cho, dee)] == [[2, 1], [1], [3, 1, 2], [3]]
