"""Properties over generated inputs: inverses, window counts, splits and
independence from partitioning.  The generated rows are made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.operators import notes as N
from cadenza.plans.notes import dataset_split
from cadenza.sources.tables import read_table

SETTINGS = settings(max_examples=4, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1), st.floats(0, 50, allow_nan=False), st.floats(0, 3, allow_nan=False)), min_size=1, max_size=40))
def test_rebuild_inverts_deltas(spark, notes):
    rows = [(i, s, t, 0, 60, 80, start, start + d) for i, (s, t, start, d) in enumerate(notes)]
    df = spark.createDataFrame(rows, "note_id long, seq_id long, track int, program int, pitch int, velocity int, start double, end double")
    firsts = {}
    for _, s, t, _, _, _, start, _ in rows:
        firsts[(s, t)] = min(firsts.get((s, t), start), start)
    rebuilt = {r.note_id: r for r in N.rebuild_timeline(N.note_deltas(df)).collect()}
    for note_id, s, t, _, _, _, start, end in rows:
        assert abs(rebuilt[note_id].start - (start - firsts[(s, t)])) < 1e-9
        assert abs(rebuilt[note_id].end - (end - firsts[(s, t)])) < 1e-9


def test_split_is_complete_disjoint_and_partition_free(spark, small_dir):
    a = {r.seq_id: r.split for r in dataset_split(spark, small_dir).collect()}
    recordings = read_table(spark, small_dir, "recordings")
    assert set(a) == {r.seq_id for r in recordings.select("seq_id").collect()}
    assert set(a.values()) <= {"train", "test"}
    shuffled = recordings.repartition(7).select("seq_id", N.assign_split("seq_id", 42).alias("split"))
    assert {r.seq_id: r.split for r in shuffled.collect()} == a


def test_split_share_on_many_keys(spark):
    df = spark.range(20000).select(N.assign_split("id", 42).alias("s"))
    share = df.where(F.col("s") == "train").count() / 20000
    assert abs(share - 0.8) < 0.03


def test_results_survive_repartitioning(spark, small_dir):
    notes = read_table(spark, small_dir, "note_events")
    a = sorted(tuple(r) for r in N.note_deltas(notes).collect())
    b = sorted(tuple(r) for r in N.note_deltas(notes.repartition(5)).collect())
    assert a == b
