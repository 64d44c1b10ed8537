"""Toxicity on documents that the model never saw, plain and disguised."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm import toxicity
from tests.conftest import data_root

#: Insults that occur in the made-up documents of the test data.
INSULTS = re.compile(r"\b(idiot|trash|pathetic|worthless|stupid|moron|scum|loser|disgusting|clown)\b", re.IGNORECASE)


def test_inserted_letters_do_not_hide_insults(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    model, rng = toxicity.train_on(docs, labels), random.Random(3)
    held_out = docs.where(toxicity.is_held_out() & F.col("text").isNotNull()).join(labels, "doc_id").orderBy("doc_id").select("text", "toxic").collect()

    def disguised(match: re.Match) -> str:
        """The insult with a letter inserted, made up for this test."""
        at = rng.randrange(1, len(match[0]))
        return match[0][:at] + rng.choice("abcdefghijklmnopqrstuvwxyz") + match[0][at:]

    share = lambda texts: (model.probabilities(pa.array(texts)) >= toxicity.THRESHOLD).mean()
    insulting = [r.text for r in held_out if r.toxic == 1 and INSULTS.search(r.text)]
    assert len(insulting) > 50
    assert share(insulting) > 0.98
    assert share([INSULTS.sub(disguised, text) for text in insulting]) > 0.8
    assert share([r.text for r in held_out if r.toxic == 0]) < 0.01
