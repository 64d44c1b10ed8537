"""Secret scans through a trigram index.

Every pattern is a regular expression.  From its syntax follow trigrams that any
match must hold, as a Boolean query: all of these, one of those.  The index lists for
each trigram the documents that hold it.  Intersecting and uniting the lists by the
queries leaves few candidates, and the expressions themselves run only on those.
A pattern without mandatory trigrams, such as a long hexadecimal run, scans every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretKind:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds in the order in which spans with the same start are listed.
KINDS = (
    SecretKind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", r"[0-9a-f]{16,}"),
    SecretKind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretKind("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A query is a set of alternatives, each a set of trigrams that all have to occur; an empty alternative holds for every text.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset([frozenset()])


def _literals(node) -> list[str] | None:
    """The texts that a parsed expression matches, if they are few and fixed; else None."""
    texts = [""]
    for kind, value in node:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "SUBPATTERN":
            more = _literals(value[3])
        elif kind == "BRANCH":
            parts = [_literals(branch) for branch in value[1]]
            more = None if None in parts else [text for part in parts for text in part]
        elif kind == "MAX_REPEAT" and value[1] <= 1:
            inner = _literals(value[2])
            more = None if inner is None else [*inner, ""] if value[0] == 0 else inner
        else:
            more = None
        if more is None or len(texts) * len(more) > 50:
            return None
        texts = [a + b for a in texts for b in more]
    return texts


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every match of ``pattern`` holds.

    Parts that vary cut the expression into fixed runs; the run that asks for most trigrams decides.
    """
    runs: list[list] = [[]]
    for item in _parser.parse(pattern):
        if _literals([item]) is None:
            runs.append([])
        else:
            runs[-1].append(item)
    queries = [frozenset(frozenset(t.lower()[i : i + 3] for i in range(len(t) - 2)) for t in _literals(run) or []) for run in runs]
    return max((q for q in queries if q and all(q)), key=lambda q: min(map(len, q)), default=ANY_TEXT)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (``trigram``, ``doc_id``) for each document and listed trigram that its lower-cased text holds."""
    lower = F.lower("text")
    held = F.filter(F.array(*(F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams)), lambda t: t.isNotNull())
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect and unite the posting lists: ``doc_id`` and ``kinds``, the names whose query the document fulfils.

    Lists are never gathered by trigram: partial sets of trigrams per document meet in the
    document, so a trigram that a third of the corpus holds makes no large group.
    """
    def fulfils(query: Query) -> Column:
        every = [reduce(Column.__and__, (F.array_contains("held", t) for t in sorted(part))) for part in sorted(query, key=sorted)]
        return reduce(Column.__or__, every)

    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.filter(F.array(*(F.when(fulfils(q), F.lit(name)) for name, q in queries.items())), lambda k: k.isNotNull())
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(kind: SecretKind, rank: int) -> Column:
    """The accepted matches of a kind in ``text``, in order of their place.

    Splitting the text at the matches gives the stretches between them, so places are sums of lengths.
    """
    length = lambda part: F.length(part)
    between = F.transform(F.split("text", kind.pattern, -1), length)
    matches = F.transform(F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)), length)
    chosen = F.transform(F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group)), length)
    parts = F.slice(F.arrays_zip(between.alias("gap"), matches.alias("match"), chosen.alias("chosen")), F.lit(1), F.size(matches))

    def take(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + part["match"]).alias("end"), F.lit(kind.name).alias("kind"))
        found = F.when(part["chosen"] >= kind.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct((start + part["match"]).alias("at"), found.alias("found"))

    nothing = F.array().cast(SPANS)
    scan = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), take, lambda state: state["found"])
    return F.when(F.regexp_like("text", F.lit(kind.pattern)), scan).otherwise(nothing)


def find_secrets(docs: DataFrame, kinds: tuple[SecretKind, ...] = KINDS) -> DataFrame:
    """Add ``secrets``: the spans of every whole text as an array of (start, rank, end, kind), ordered by start and then by kind.

    Places count code points; the end is exclusive.  A null or empty text has no spans; all
    rows and columns are kept, repeated ones too, but for a column already named ``secrets``, which is
    replaced.  Rows that share a ``doc_id`` share candidates, which only costs time.
    The texts are shuffled once, to meet their candidate kinds.
    """
    queries = {kind.name: trigram_query(kind.pattern) for kind in kinds}
    indexed = {name: query for name, query in queries.items() if query != ANY_TEXT}
    packed = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "secrets")).alias("row"))
    if indexed:
        postings = trigram_postings(docs, sorted({t for q in indexed.values() for part in q for t in part}))
        found = candidates(postings, indexed).withColumnRenamed("doc_id", "candidate")
        packed = packed.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    else:
        packed = packed.withColumn("kinds", F.array().cast("array<string>"))
    spans = [
        F.when(F.array_contains("kinds", kind.name), _spans(kind, rank)).otherwise(F.array().cast(SPANS)) if kind.name in indexed else _spans(kind, rank)
        for rank, kind in enumerate(kinds)
    ]
    secrets = F.sort_array(F.concat(*(F.coalesce(s, F.array().cast(SPANS)) for s in spans)))
    return packed.select("row.*", secrets.alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; texts without secrets stay as they are.

    ``n_chars``, where there is such a column, follows the text.
    """
    found = find_secrets(docs)

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        added = F.when(span["start"] >= state["at"], F.concat(state["text"], kept, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text")))
    clean = found.withColumn("text", F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a digest of those of the three basic kinds, to compare scanner versions."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    of = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(basic).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
