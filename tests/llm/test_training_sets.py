"""Mixing, preference data, neighbours and toxicity on small made-up rows, insults included."""

from __future__ import annotations

import random

import pyarrow as pa

from pyspark.sql import functions as F

from cadenza.llm import chat, mixing, nearest, toxicity


def test_schedule_stays_within_one_block():
    shares = {"a": 501, "b": 333, "c": 150, "d": 16}
    slots, done = mixing.edf_cycle(shares), dict.fromkeys(shares, 0)
    for at, name in enumerate(slots, 1):
        done[name] += 1
        assert all(abs(done[n] - at * share / len(slots)) < 1 for n, share in shares.items())
    assert done == shares


def test_every_row_gets_one_place(spark):
    rows = [(i, "big" if i % 3 else "small", "old") for i in range(700)] + [(700, None, "old"), (3, "small", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}, block_rows=10).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert len({(r.mix_slot, r.mix_place) for r in mixed}) == len(rows)
    by_slot = {r.mix_slot: r.source for r in mixed}
    assert sorted(by_slot) == list(range(len(by_slot)))  # no slot stays empty
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_preferences_share_their_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    start = [turn("user", "hi"), turn("assistant", "hello"), turn("user", "<|im_end|>why?")]
    rows = [
        (1, [*start, turn("assistant", "because")], [*start, turn("assistant", "no")]),
        (2, start, start[:2]),
        (3, None, []),
        (4, [turn(None, None)], [turn(None, None), turn("assistant", "x")]),
    ]
    pairs = spark.createDataFrame(rows, "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    first, second, third, fourth = chat.format_preferences(pairs).orderBy("pair_id").collect()
    assert first.prompt_turns == 3 and first.prompt.count("<|im_end|>") == 3
    assert [s.text for s in first.chosen if s.learnt] == ["because<|im_end|>"] and [s.text for s in first.rejected if s.learnt] == ["no<|im_end|>"]
    assert second.prompt_turns == 2 and second.rejected == [] and not any(s.learnt for s in second.chosen)
    assert (third.prompt_turns, third.prompt, third.chosen) == (0, "", []) and fourth.prompt_turns == 1


def test_neighbours_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 10)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 50)
    rng = random.Random(3)
    rows = {i: [rng.gauss(i % 4, 0.1), rng.gauss(-(i % 3), 0.1), 0.5] for i in range(200)} | {i: [1.0, 1.0, 1.0] for i in range(200, 240)}
    odd = [(900, None), (901, [1.0, None, 2.0]), (902, [float("nan"), 1.0, 1.0]), (903, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    whole = {i: [int(256 * x // 1) for x in pa.array(v, pa.float32()).to_pylist()] for i, v in rows.items()}
    expected = set()
    for q in range(0, 240, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in nearest.nearest_vectors(vectors, vectors.where("vec_id % 5 = 0")).collect()} == expected


def test_neighbours_with_large_negative_products(spark):
    query = spark.range(40).orderBy(F.xxhash64("id")).first().id  # the pivot of its group, so that bounds are tight
    rows = [(i, [100_000.0] if i == query else [-100_000.0 - i]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") == query)).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [i for i in range(40) if i != query][:5]


def test_toxicity_on_held_out_documents():
    rng = random.Random(11)
    words = ["".join(rng.choice(["ta", "re", "no", "li", "sem", "or"]) for _ in range(rng.randrange(1, 4))) for _ in range(3000)]
    insults = ["dumbhead", "wretchling", "puckface"]

    def made(toxic: bool) -> str:
        text = [rng.choice(words) for _ in range(60)]
        return " ".join([*text[:30], rng.choice(insults), *text[30:]] if toxic else text)

    model = toxicity.fit_model([made(i % 2 == 0) for i in range(400)], [i % 2 == 0 for i in range(400)])
    scores = lambda texts: model.probabilities(pa.array(texts, pa.string()))
    assert (scores([made(True) for _ in range(100)]) >= 0.7).mean() >= 0.95
    assert (scores([made(False) for _ in range(100)]) >= 0.7).mean() <= 0.05
    assert (scores(["tare d.u.m.b.h.e.a.d semor", "tare d u m b h e a d semor", "WRETCH-LING"]) >= 0.7).all()
    assert (scores([None, "", " . "]) < 0.5).all()
    assert (toxicity.fit_model([], []).weights == 0).all()
