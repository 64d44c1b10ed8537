"""The Merkle manifest against a plain tree built in one go, on small rows that include odd ones."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadenza.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, witness int"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    # One source spans several blocks; others have one leaf, a full run, one more than that, or no name.
    sizes = {"many": merkle.BLOCK + 17, "one": 1, "run": 16, "more": 17, "é": 3, "": 2, None: 5}
    out, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = [None, "", "Ünï 🙂 Text", f"Row {number}"][min(number % 9, 3)]
            out.append((number, source, None if number % 7 else "en", number, text, "clash", 1))
            number += 1
    out += [(None, "more", None, None, None, "clash", 1)] * 2  # rows without an id that repeat each other
    return out


@pytest.fixture(scope="module")
def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    listed = merkle.manifest(docs, {"size": F.length("text")})
    return listed.withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).withColumn(
        "other", merkle.fold(F.sha2("leaf", 256), F.col("witness"))
    ).collect()


def test_roots_equal_a_tree_built_at_once(rows, found):
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        sources.setdefault(row[1], []).append(_leaf(row))
    subroots = {source: _root(leaves) for source, leaves in sources.items()}
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    assert {row.root for row in found} == {_root([subroots[s] for s in order])}
    expected = sorted((_leaf(row), subroots[row[1]], len(row[4]) if row[4] is not None else -1) for row in rows)
    assert sorted((row.leaf, row.subroot, row.size if row.size is not None else -1) for row in found) == expected


def test_witnesses_lead_to_the_root_from_their_own_leaf_only(found):
    assert all(row.folded == row.root and row.other != row.root for row in found)


@pytest.mark.parametrize("size", [15, 16, 17, 241, 255, 256, 257, 500, 4081, 4095, 4096])
def test_a_short_last_run_may_fill_the_run_above(size):
    leaves = [_digest(str(number)) for number in range(size)]
    levels = next(n for n in range(4) if merkle.FANOUT**n >= size)
    tree = merkle.Appender(levels)
    for digest in leaves:
        tree.append(digest)
    assert tree.finish() == _root(leaves)
    assert {len(witness) for witness in tree.witnesses} == {levels}


def test_no_rows_make_no_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_single_leaf_is_the_root(spark, rows):
    row = merkle.manifest(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == _leaf(rows[0]) and row.witness == []
