"""Small hand-worked cases for single operators.  All input rows are made up
for these tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cadenza.functions.calendar import mdy_text, monday_on_or_before, parse_mdy, week_label
from cadenza.functions.text import tokenize
from cadenza.operators import encoders as E
from cadenza.operators import invoices as I
from cadenza.operators import notes as N
from cadenza.operators import scores as SC
from cadenza.operators import stats as S
from cadenza.operators.indexing import global_index, index_within, running_offset, running_sum_within

# Profile weights used only to exercise key estimation in these tests.
TEST_WEIGHTS = {
    "major": [6.35, 2.23, 3.48, 2.33, 4.38, 4.09, 2.52, 5.19, 2.39, 3.66, 2.29, 2.88],
    "minor": [6.33, 2.68, 3.52, 5.38, 2.60, 3.53, 2.54, 4.75, 3.98, 2.69, 3.34, 3.17],
}


def test_max_scaling_is_signed_and_ignores_nan(spark):
    df = spark.createDataFrame([(1, -10.0), (1, 2.0), (1, 5.0), (1, float("nan"))], "g int, v double")
    maxima = E.fit_maxima(df, ["v"], ["g"])
    out = df.join(maxima, "g").select(E.scale_by_max(F.col("v"), F.col("max_v")).alias("s")).collect()
    assert sorted([r.s for r in out], key=lambda x: (x is None, x)) == [-2.0, 0.4, 1.0, None]


def test_zero_maximum_gives_null(spark):
    df = spark.createDataFrame([(0.0,), (0.0,)], "v double")
    out = df.select(E.scale_by_max(F.col("v"), F.lit(0.0)).alias("s")).collect()
    assert [r.s for r in out] == [None, None]


def test_tokenize_keeps_punctuation_and_drops_empty(spark):
    df = spark.createDataFrame([(" Calm,  ÉTÉ\tx ",), ("",), (None,)], "t string")
    out = [r.tok for r in df.select(tokenize("t").alias("tok")).collect()]
    assert out == [["calm,", "été", "x"], [], None]


def test_vocabulary_in_codepoint_order_from_one(spark):
    tokens = spark.createDataFrame([(c, t) for c, t in enumerate("60 _ r / 100 60".split())], "pos int, token string")
    vocab = SC.build_vocab(tokens, [])
    assert {r.term: r.term_id for r in vocab.collect()} == {"/": 1, "100": 2, "60": 3, "_": 4, "r": 5}


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq_id long, pos long, kind string, pitch int, quarter_length double")


def test_timestep_encoding_example(spark):
    ev = _events(spark, [(0, 0, "note", 60, 1.0), (0, 1, "rest", None, 0.5), (0, 2, "note", 62, 0.125), (0, 3, "note", 64, 0.25)])
    row = SC.encode_scores(ev).first()
    assert row.encoded == "60 _ _ _ r _ 64" and row.n_tokens == 7


def test_duration_filter_drops_odd_lengths_and_keeps_ids(spark):
    ev = _events(spark, [(0, 0, "note", 60, 1.0), (0, 1, "note", 62, 0.125), (7, 0, "note", 60, 0.5), (9, 0, "note", 60, None)])
    flags = {r.seq_id: r.acceptable for r in SC.duration_flags(ev).collect()}
    assert flags == {0: False, 7: True, 9: False}


def test_transpose_major_and_minor(spark):
    ev = _events(spark, [(1, 0, "note", 67, 1.0), (2, 0, "note", 64, 1.0), (3, 0, "rest", None, 1.0)])
    keys = spark.createDataFrame([(1, 7, "major"), (2, 4, "minor"), (3, None, None)], "seq_id long, tonic int, mode string")
    out = {r.seq_id: r.pitch for r in SC.transpose(ev, keys).collect()}
    assert out == {1: 60, 2: 69, 3: None}


def test_key_estimate_c_major_scale_and_flat_histogram(spark):
    scale = [60, 62, 64, 65, 67, 69, 71, 72, 60, 67, 64]
    rows = [(5, i, "note", p, 1.0) for i, p in enumerate(scale)] + [(6, 0, "rest", None, 1.0)]
    keys = {r.seq_id: (r.tonic, r.mode) for r in SC.estimate_keys(_events(spark, rows), TEST_WEIGHTS).collect()}
    assert keys[5] == (0, "major")
    assert keys[6] == (None, None)


def _notes(spark, rows):
    return spark.createDataFrame(rows, "note_id long, seq_id long, track int, program int, pitch int, velocity int, start double, end double")


def test_note_deltas_and_rebuild(spark):
    notes = _notes(spark, [(1, 0, 0, 0, 60, 90, 1.0, 1.5), (2, 0, 0, 0, 62, 90, 1.0, 2.0), (3, 0, 0, 0, 64, 90, 2.5, 3.0)])
    deltas = N.note_deltas(notes)
    got = {r.note_id: (r.step, r.duration) for r in deltas.collect()}
    assert got == {1: (0.0, 0.5), 2: (0.0, 1.0), 3: (1.5, 0.5)}
    rebuilt = {r.note_id: (r.start, r.end, r.velocity) for r in N.rebuild_timeline(deltas).collect()}
    assert rebuilt == {1: (0.0, 0.5, 100), 2: (0.0, 1.0, 100), 3: (1.5, 2.0, 100)}


def test_note_names(spark):
    df = spark.createDataFrame([(60,), (61,), (21,), (108,)], "pitch int")
    assert [r.n for r in df.select(N.note_name("pitch").alias("n")).collect()] == ["C4", "C#4", "A0", "C8"]


def test_heads_of_tracks_have_the_same_steps_as_whole_tracks(spark):
    rows = [(i, g, t, 1, 60, 90, i * 3 % 17 / 4, 9.0) for g in (1, 2) for t in (g, 3) for i in range(100 * g + 10 * t, 100 * g + 10 * t + 9)]
    notes = spark.createDataFrame(rows, "note_id long, seq_id long, track int, program int, pitch int, velocity int, start double, end double")
    whole = N.training_rows(notes).where("pos < 4").collect()
    assert len(whole) == 8 and {(r.seq_id, r.track) for r in whole} == {(1, 1), (2, 2)}
    assert sorted(whole) == sorted(N.training_rows(N.track_heads(notes, 4)).collect())


def test_invoice_total_on_first_line_and_pages(spark):
    rows = [(i, "acct", dt.date(2022, 10, 5), "lesson", d, dt.datetime(2022, 10, 5, 10, i)) for i, d in enumerate([30, 45, 30, 60, 15])]
    lines = spark.createDataFrame(rows, "service_id long, account string, service_date date, service_rendered string, duration int, entered_at timestamp")
    report = I.report_rows(I.route_periods(lines), nh=2, nv=1).orderBy("line_no").collect()
    assert [r.total_week_duration for r in report] == [180, None, None, None, None]
    assert [r.page for r in report] == [1, 1, 1, 2, 2]
    assert report[0].display_date == "10/3/2022" and report[0].report_key == "studio_acct_invoice_for_week_of_10_3_2022"


def test_cell_pages_cover_every_cell_once(spark):
    rows = [(f"k{j}", i) for j in range(2) for i in range(1, 6)]
    report = spark.createDataFrame(rows, "report_key string, line_no int")
    cells = I.cell_pages(report, nh=2, nv=2).collect()
    assert len(cells) == len(rows) * len(I.PAGE_COLUMNS)
    assert len({(c.report_key, c.line_no, c.column_name) for c in cells}) == len(cells)
    assert {c.page for c in cells} == {1, 2, 3, 4}


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("10/05/2022",), (" 11/1/2022 ",), ("2022-10-05",), ("13/40/2022",), ("",), (None,)], "d string")
    out = df.select(parse_mdy("d").alias("p")).select(
        "p", monday_on_or_before("p").alias("w"), week_label(monday_on_or_before("p")).alias("l"), mdy_text("p").alias("t")
    ).collect()
    assert out[0].w == dt.date(2022, 10, 3) and out[0].l == "week_of_10_3_2022" and out[0].t == "10/5/2022"
    assert out[1].l == "week_of_10_31_2022"
    assert [r.p for r in out[2:]] == [None, None, None, None]


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id long, x double")
    row = S.exact_percentile(df, ["x"], 0.975).first()
    assert row.cutoff == pytest.approx(9.475)


def test_dense_indexes(spark):
    df = spark.createDataFrame([(g, f"n{i:03d}") for g in ("a", "b") for i in range(37)], "g string, name string")
    got = index_within(df, ["g"], ["name"], "i").collect()
    assert all(r.i == int(r.name[1:]) for r in got)
    whole = global_index(df, ["g", "name"], "i").collect()
    assert sorted(r.i for r in whole) == list(range(74))


def test_running_offsets_and_sums(spark):
    df = spark.createDataFrame([(g, i, float(i)) for g in (1, 2) for i in range(1, 21)], "g int, i int, v double")
    off = {(r.g, r.i): r.o for r in running_offset(df, ["g", "i"], "v", "o", partitions=3).collect()}
    assert off[(1, 1)] == 0 and off[(1, 3)] == 3 and off[(2, 1)] == 210
    sums = {(r.g, r.i): r.s for r in running_sum_within(df, ["g"], ["i"], "v", "s", partitions=5).collect()}
    assert sums[(1, 20)] == 210.0 and sums[(2, 3)] == 6.0


def test_one_hot_text_drops_last_level(spark):
    df = spark.createDataFrame([(0, 4), (3, 4), (None, 4)], "r int, k int")
    got = [r.t for r in df.select(E.one_hot_text(F.col("r"), F.col("k")).alias("t")).collect()]
    assert got == ["(3,[0],[1.0])", "(3,[],[])", "(3,[],[])"]


def test_fixed_width_pads_and_scales(spark):
    df = spark.createDataFrame([([4, 2], 8), (list(range(1, 11)), 10)], "ids array<bigint>, n long")
    got = [r.f for r in df.select(E.fixed_width(F.col("ids"), 8, F.col("n")).alias("f")).collect()]
    assert got[0] == [0.5, 0.25, 0, 0, 0, 0, 0, 0] and got[1] == [k / 10 for k in range(1, 9)]


def test_file_listing_by_suffix_and_depth(spark, scratch):
    import os

    from cadenza.sources.files import list_files

    # tiny stand-in files, made up for this test
    for rel in ("a/x.krn", "a/b/y.krn", "z.krn", "a/w.KRN", "a/v.mid"):
        full = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write("*\n")
    deep = {r.file_name: r.depth for r in list_files(spark, scratch, ".krn").collect()}
    assert deep == {"x.krn": 1, "y.krn": 2, "z.krn": 0}
    flat = {r.file_name for r in list_files(spark, scratch, ".krn", recursive=False).collect()}
    assert flat == {"z.krn"}
