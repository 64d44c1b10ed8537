"""Previous rows and percentiles that need no sort of all rows, against plain Python on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadenza.operators.indexing import previous_value, ranked_within
from cadenza.operators.stats import exact_percentile


def test_previous_value_crosses_slices(spark):
    rng = random.Random(1)
    times = [None, float("nan"), -3.0, 0.0, 0.0, 59.9, 60.0, 7200.0, *(rng.randrange(500) / 4 for _ in range(120))]
    rows = [(i, "big" if i % 5 else "small", at) for i, at in enumerate(times)]
    found = previous_value(spark.createDataFrame(rows, "id long, g string, at double").repartition(4), ["g"], ["at", "id"], "id", "prev", 10.0, "pos").collect()
    place = lambda row: (row[2] is not None, row[2] != row[2], 0 if row[2] is None or row[2] != row[2] else row[2], row[0])
    expected = {}
    for group in ("big", "small"):
        ids = [row[0] for row in sorted((row for row in rows if row[1] == group), key=place)]
        expected |= {i: (before, pos) for pos, (before, i) in enumerate(zip([None, *ids], ids))}
    assert {row.id: (row.prev, row.pos) for row in found} == expected


def test_ranks_within_groups_of_any_size(spark):
    rows = [(i, "big" if i % 10 else f"g{i % 3}", i * 7 % 50) for i in range(300)]
    found = ranked_within(spark.createDataFrame(rows, "id long, g string, v long").repartition(5), "g", ["v", "id"], "at", "n").collect()
    for group in {row[1] for row in rows}:
        mine = sorted((row for row in found if row.g == group), key=lambda r: r.at)
        assert [(r.at, r.n) for r in mine] == [(i, len(mine)) for i in range(len(mine))]
        assert [r.id for r in mine] == [r[0] for r in sorted((r for r in rows if r[1] == group), key=lambda r: (r[2], r[0]))]


@pytest.mark.parametrize("q", [0.0, 0.31, 0.5, 0.975, 1.0])
def test_percentiles_equal_a_full_sort(spark, q):
    rng = np.random.default_rng(2)
    columns = {
        "spread": rng.standard_normal(301) * 10.0 ** rng.integers(-12, 12, 301),
        "ties": rng.integers(0, 4, 301).astype(float),
        "same": np.full(301, 2.5),
        "close": 1 + np.arange(301) * 2.0**-52,
    }
    rows = [tuple(map(float, row)) for row in zip(*columns.values())] + [(None, float("nan"), None, None)]
    found = exact_percentile(spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns)), list(columns), q, bins=8)
    for row in found.collect():
        assert row.cutoff == pytest.approx(np.quantile(columns[row.measure], q), rel=1e-12, abs=0)


def test_percentiles_of_no_values(spark):
    assert exact_percentile(spark.createDataFrame([(None,)], "v double"), ["v"], 0.5).count() == 0


def test_previous_value_can_keep_the_first_group_alone(spark):
    rows = [(i, g, t, float(i * 7 % 50)) for g, tracks in (("a", (2, 5)), ("b", (0, 2, 3))) for t in tracks for i in range(t * 100, t * 100 + 20)]
    notes = spark.createDataFrame(rows, "id long, g string, t int, at double").repartition(4)
    of_all = previous_value(notes, ["g", "t"], ["at", "id"], "id", "prev", 10.0, "pos")
    of_first = previous_value(notes, ["g", "t"], ["at", "id"], "id", "prev", 10.0, "pos", first="t")
    wanted = of_all.where("(g = 'a' and t = 2) or (g = 'b' and t = 0)")
    assert sorted(map(str, of_first.collect())) == sorted(map(str, wanted.collect()))
    assert of_first.count() == 40
