"""Compare a Spark result with DuckDB SQL of the expected result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "lesson_records",
    "journal_entries",
    "service_lines",
    "score_catalog",
    "score_events",
    "recordings",
    "note_events",
    "images",
    "training_log",
    "instrument_codes",
    "key_profiles",
    "word_lemmas",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, max_show: int = 5) -> list[str]:
    """Return a list of differences (empty when equal as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = Counter(s_rows), Counter(d_rows)
    only_s, only_d = a - b, b - a
    if only_s or only_d:
        problems.append(f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in DuckDB (of {len(s_rows)}/{len(d_rows)})")
        for r in list(only_s)[:max_show]:
            problems.append(f"  spark : {r}")
        for r in list(only_d)[:max_show]:
            problems.append(f"  duckdb: {r}")
    return problems
