"""Web pages as WARC archives, written and read as a table of chunks.

A payload travels as rows that hold a record's identifier, a chunk number and at most ``CHUNK`` bytes.  Neither writer nor
reader holds more of a record than the chunks of one Arrow batch: the reader carries the SHA-1 of what has passed so far along with
every chunk.  A payload of several chunks becomes a segmented record: a first one and numbered ``continuation`` records.

Pages with the payload of another page become ``revisit`` records that refer to it and have no payload of their own.
Archives are written by Spark's text sink, one record a row, so that lost tasks leave no half-written
files behind.  They are read in streams, plain or gzipped, from any file system that Arrow can open.
"""

from __future__ import annotations

import gzip
import io
import math
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import checkpointed, run_dir, ship_package
from cadenza.sources.files import list_files

CHUNK = 1 << 18
#: Payload bytes of an archive file, about.
FILE_BYTES = 1 << 29
#: Bytes that are handed to Spark at once.
BATCH_BYTES = 1 << 24
URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages carry no time of capture; a fixed one keeps archives of equal pages equal.
NO_DATE = "1970-01-01T00:00:00Z"
CHUNK_ROWS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.string(),
    "chunk": pa.int64(),
    "last": pa.bool_(),
    "data": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def payload() -> Column:
    """The bytes of a page, none if it is null."""
    return F.coalesce(F.col("html").cast("binary"), F.lit(b""))


def revisits(pages: DataFrame, least_bytes: int = 0) -> tuple[DataFrame, int]:
    """``page_id, sha, refers_to`` of the pages whose payload a page with a smaller id has as well, and the bytes of all payloads.

    ``refers_to`` is the smallest id with that payload.  Payloads are equal if their SHA-256 digests are; those below ``least_bytes`` bytes and
    pages without an id are not compared.  A payload may be that of most pages: they are spread over as many pieces as there
    are shuffle partitions, and each piece learns the first page on its own.
    """
    pieces = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = checkpointed(
        pages.select(
            "page_id",
            F.octet_length(payload()).cast("long").alias("size"),
            F.unhex(F.sha1(payload())).alias("sha"),
            F.unhex(F.sha2(payload(), 256)).alias("same"),
            F.pmod(F.xxhash64("page_id"), F.lit(pieces)).alias("piece"),
        )
    )
    compared = sums.where(F.col("page_id").isNotNull() & (F.col("size") >= least_bytes))
    parts = compared.groupBy("same", "piece").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    groups = parts.groupBy("same").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list("piece").alias("piece"))
    repeated = groups.where("first < last").select("same", F.explode("piece").alias("piece"), F.col("first").alias("refers_to"))
    found = compared.join(repeated, ["same", "piece"]).where("refers_to < page_id")
    return found.select("page_id", "sha", "refers_to"), sums.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _record(kind: str, name: str, fields: dict[str, object], block: bytes) -> bytes:
    """A record but for its last line end, which the text sink adds."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": NO_DATE, **fields}
    named |= {"WARC-Block-Digest": f"sha1:{_base32(sha1(block).digest())}", "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{key}: {value}\r\n" for key, value in named.items()), "\r\n"]).encode() + block + b"\r\n"


def _page_record(row: dict, refers_to: int | None) -> bytes | None:
    """The record of a page's chunk; none for a later chunk of a page whose payload is stored elsewhere."""
    name, number, size = f"{URN}{'' if row['page_id'] is None else row['page_id']}", row["chunk"], row["size"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields: dict[str, object] = {"WARC-Payload-Digest": f"sha1:{_base32(row['sha'])}", "Content-Type": "application/http; msgtype=response"}
    if row["url"]:
        fields["WARC-Target-URI"] = "%20".join(row["url"].split())
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{URN}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
        return None if number else _record("revisit", name, fields, http)
    if size <= CHUNK:
        return _record("response", name, fields, http + row["data"])
    if not number:
        return _record("response", name, fields | {"WARC-Segment-Number": 1}, http + row["data"])
    fields = {"WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number + 1}
    if (number + 1) * CHUNK >= size:
        fields["WARC-Segment-Total-Length"] = len(http) + size
    return _record("continuation", f"{name}:{number + 1}", fields, row["data"])


def _page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from sorted rows: what a page refers to, if anything, comes before its chunks."""
    known, refers_to = None, None
    for batch in batches:
        out, held = [], 0
        for row in batch.to_pylist():
            if row["chunk"] < 0:
                known, refers_to = (row["page_id"], row["sha"]), row["refers_to"]
                continue
            record = _page_record(row, refers_to if known == (row["page_id"], row["sha"]) else None)
            if record is not None:
                out.append(record)
                held += len(record)
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                out, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) into gzipped archive files in a new ``folder``.

    The payload is the page's ``html`` in UTF-8, none if null.  Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is stored, and the others refer to it.  Rows that repeat both id and payload of a stored page are stored again, and rows
    without an id are always stored.  Other columns are not read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    known, size = revisits(pages, least_bytes)
    rows = pages.select("page_id", "url", payload().alias("payload"), F.monotonically_increasing_id().alias("row"))
    rows = rows.select("*", F.unhex(F.sha1("payload")).alias("sha"), F.octet_length("payload").cast("long").alias("size"))
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / CHUNK))).alias("chunk")
    chunks = rows.select("*", chunk).withColumn("data", F.substring("payload", (F.col("chunk") * CHUNK + 1).cast("int"), F.lit(CHUNK))).drop("payload")
    order = ["page_id", "sha", "row", "chunk"]
    known = known.distinct().select("*", F.lit(-1).cast("long").alias("row"), F.lit(-1).cast("long").alias("chunk"))
    files = max(math.ceil(size / FILE_BYTES), spark.sparkContext.defaultParallelism)
    sent = chunks.unionByName(known, allowMissingColumns=True).repartition(files, "page_id", "sha").sortWithinPartitions(*order)
    records = sent.mapInArrow(_page_records, "record binary").select(F.col("record").cast("string"))
    records.write.options(lineSep="\r\n", compression="gzip").text(folder)


def _headers(stream: io.BufferedReader, most: int = 1 << 20) -> tuple[dict[str, str], int]:
    """Header fields, names in small letters, up to the empty line, and the bytes they took."""
    fields, taken = {}, 0
    while taken < most and (line := stream.readline(most - taken)):
        taken += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, taken


def _open(path: str) -> io.BufferedReader:
    """A stream of the file at a Spark path."""
    scheme, _, rest = path.rpartition(":")
    uri = {"": path, "file": f"file://{'/' + rest.lstrip('/')}"}.get(scheme, path.replace("s3a:", "s3:", 1))
    system, inner = pafs.FileSystem.from_uri(uri)
    stream = io.BufferedReader(system.open_input_stream(inner, compression=None), 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) if path.endswith(".gz") else stream


def _chunks(path: str) -> Iterator[dict]:
    """The payload chunks of an archive's response, resource and revisit records, in the order of the file."""
    with _open(path) as stream:
        row: dict = {"record_id": None}
        digest = sha1()
        while line := stream.readline(1 << 20):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: no record where one should start")
            fields, _ = _headers(stream)
            kind, left, http = fields["warc-type"], int(fields["content-length"]), {}
            starts = kind in ("response", "resource", "revisit")
            if starts:
                refers_to = fields.get("warc-refers-to", "").strip("<>") or None
                row = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": refers_to, "chunk": -1, "payload_bytes": 0}
                digest = sha1()
                if fields.get("content-type", "").startswith("application/http"):
                    http, taken = _headers(stream, left)
                    left -= taken
            elif kind == "continuation" and fields["warc-segment-origin-id"].strip("<>") != row["record_id"]:
                raise ValueError(f"{path}: a segment does not follow the rest of its record")
            if kind == "revisit":
                size, sha = http.get("content-length"), fields.get("warc-payload-digest", "").rpartition(":")[2]
                yield row | {"chunk": 0, "last": True, "data": b"", "payload_bytes": size and int(size), "payload_digest": sha or None}
            complete = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
            # An empty payload still has one chunk.
            for size in [min(CHUNK, left - at) for at in range(0, left, CHUNK)] or [0]:
                data = stream.read(size)
                left -= size
                if len(data) < size:
                    raise EOFError(f"{path}: a record is cut short")
                if kind in ("response", "resource", "continuation"):
                    digest.update(data)
                    row |= {"chunk": row["chunk"] + 1, "payload_bytes": row["payload_bytes"] + size, "payload_digest": _base32(digest.digest())}
                    yield row | {"last": complete and not left, "data": data}


def read_archives(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The payloads of all archives in ``folder`` and below it, a row per chunk.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) are those of the payload up to and with this chunk; in the row marked ``last`` they
    cover all of it.  A revisit has one row without data, with both values as the archive states them.  Records of other kinds are left
    out; a damaged archive raises an error.  Without ``with_data`` the ``data`` is null, and only last chunks are returned.
    """
    ship_package(spark)
    files = list_files(spark, folder, "").select("path")
    names = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _chunks(path):
                    if with_data or row["last"]:
                        rows.append(row if with_data else row | {"data": None})
                        held += 500 + len(rows[-1]["data"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(CHUNK_ROWS))
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(CHUNK_ROWS))

    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(chunks, ", ".join(f"{n} {names[t]}" for n, t in CHUNK_ROWS.items()))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, and list what the archives hold of each."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    number = lambda name: F.try_to_number(F.substring(name, len(URN) + 1, 20), F.lit("S" + "9" * 19)).cast("long")
    records = read_archives(spark, folder, with_data=False)
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
