"""From raw documents to training tokens: five stages over one table.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written before the next stage reads it.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.mixing import in_mixed_order, written_place
from cadenza.llm.near_duplicates import keep_one_each
from cadenza.llm.secrets import redact_secrets
from cadenza.llm.tokens import encode_texts, load_automaton
from cadenza.llm.toxicity import drop_toxic
from cadenza.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the ``labels`` table takes for toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources interleave by their target weights."""
    return in_mixed_order(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the byte-level vocabulary in the folder named by TOKENIZER_DIR.

    ``place`` is where each document stands in the files of the mixed corpus: sorted by it, the tokens are in training order.
    """
    automaton = load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs.withColumn("place", written_place()), automaton, keep=("place",))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written below the shared folder and read back by the next."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
