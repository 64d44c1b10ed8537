"""Raw score, recording and image files decoded into tables, each job a function of ``(spark, data_dir)``.

Decoders take and return DataFrames of ``file_id, path``, a ``problem`` and the decoded columns.  A file that fails
anywhere gives a single row with its problem, so one pass over the files fills both the table and its rejects.

The score library is fed run by run.  Each run decodes the files that no finished run has seen, under the next batch number; a run that
stopped is repeated under the same number and replaces what it left.  Stored windows are numbered anew when the vocabulary has grown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import scores as SC
from cadenza.plans.scores import WINDOW, encode_kept, load_vocab_json, save_vocab_json
from cadenza.session import run_dir, ship_package
from cadenza.sources import kern, midi, png
from cadenza.sources.tables import read_if_exists, read_table

NOTES = {"pos": pa.int64(), "track": pa.int32(), "program": pa.int32(), "pitch": pa.int32(), "velocity": pa.int32(), "start": pa.float64(), "end": pa.float64()}
IMAGE = {"height": pa.int32(), "width": pa.int32(), "channels": pa.int32(), "pixels": pa.list_(pa.float32())}
SQL_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.string(): "string", pa.list_(pa.float32()): "array<float>"}
WINDOWS = "seq_id long, start_pos long, input_ids array<long>, label_id long, vocab_size long, batch long"


def files_named(files: DataFrame, *suffixes: str) -> DataFrame:
    """The files whose path ends in one of ``suffixes``, in any case."""
    wanted = F.lit(False)
    for suffix in suffixes:
        wanted |= F.lower("path").endswith(suffix)
    return files.where(wanted)


def decode_each(files: DataFrame, decoder: Callable[[bytes | None], list[dict]], fields: dict[str, pa.DataType]) -> DataFrame:
    """Apply ``decoder`` to every file's content: a row with ``fields`` for each item it returns, or one with the
    ``problem`` if it raises a ``ValueError``."""
    ship_package(files.sparkSession)
    every = {"file_id": pa.int64(), "path": pa.string(), "problem": pa.string(), **fields}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path, content in zip(*(batch.column(name) for name in ("file_id", "path", "content"))):
                try:
                    rows = decoder(content.as_py())
                except ValueError as problem:
                    rows = [{"problem": str(problem)}]
                file = {"file_id": number.as_py(), "path": path.as_py()}
                yield pa.RecordBatch.from_pylist([file | row for row in rows], pa.schema(every))

    schema = ", ".join(f"`{name}` {SQL_TYPES[kind]}" for name, kind in every.items())
    return files.select("file_id", "path", "content").mapInArrow(decoded, schema)


def _notes(content: bytes | None) -> list[dict]:
    return [{"pos": pos, **note} for pos, note in enumerate(midi.notes(content))]


def store_decoded(decoded: DataFrame, path: str) -> None:
    """Write decoded rows below ``path/readable=true``, and failed files with their problems below ``path/readable=false``."""
    rows = decoded.withColumn("readable", F.col("problem").isNull())
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("readable").parquet(path)


def _ingest(decoded: DataFrame, path: str) -> DataFrame:
    """Store ``decoded`` and return its readable rows from there."""
    store_decoded(decoded, path)
    return read_if_exists(decoded.sparkSession, f"{path}/readable=true", decoded.schema)


def score_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of every readable score file."""
    files = files_named(read_table(spark, data_dir, "raw_files"), ".krn")
    events = _ingest(kern.decode(files), f"{run_dir(spark, 'score_file_ingest')}/events")
    return events.select(F.col("file_id").alias("seq_id"), "pos", "kind", "pitch", "quarter_length")


def recording_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished note of every readable recording file."""
    files = files_named(read_table(spark, data_dir, "raw_files"), ".mid", ".midi")
    notes = _ingest(decode_each(files, _notes, NOTES), f"{run_dir(spark, 'recording_file_ingest')}/notes")
    return notes.select(F.col("file_id").alias("seq_id"), *NOTES)


def image_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pixels of every readable image file."""
    files = files_named(read_table(spark, data_dir, "raw_files"), ".png")
    images = _ingest(decode_each(files, lambda content: [png.image(content)], IMAGE), f"{run_dir(spark, 'image_file_ingest')}/images")
    return images.select(F.col("file_id").alias("image_id"), "path", *IMAGE)


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What finished batches left in a store, with their ``batch``."""
    return read_if_exists(spark, path, f"{schema}, batch long")


def add_scores(files: DataFrame, weights: dict[str, list[float]], base: str) -> None:
    """Decode, filter, transpose and encode the score files that the library in ``base`` does not hold yet.

    Stores ``files``, ``events`` (failed files included), ``encoded`` and ``terms`` have a folder per batch, and count once ``finished`` names it.
    """
    spark = files.sparkSession
    batch = read_if_exists(spark, f"{base}/finished", "batch long").count()
    known = _batches(spark, f"{base}/files", "file_id long").where(F.col("batch") < batch)
    new = files_named(files, ".krn").join(known, "file_id", "left_anti")
    if new.isEmpty():
        return
    part = lambda store: f"{base}/{store}/batch={batch}"
    store_decoded(kern.decode(new), part("events"))
    events = read_if_exists(spark, f"{part('events')}/readable=true", "file_id long, pos long, kind string, pitch int, quarter_length double")
    encode_kept(events.withColumnRenamed("file_id", "seq_id"), weights).write.mode("overwrite").parquet(part("encoded"))
    tokens = spark.read.parquet(part("encoded")).select(F.explode(SC.encoded_tokens()).alias("token"))
    tokens.distinct().write.mode("overwrite").parquet(part("terms"))
    new.select("file_id").write.mode("overwrite").parquet(part("files"))
    spark.range(batch, batch + 1).toDF("batch").write.mode("append").parquet(f"{base}/finished")


def number_scores(spark: SparkSession, base: str) -> None:
    """Save the vocabulary of all batches and write the windows of those that are not numbered by it yet.

    Terms are never taken away, so a vocabulary of the same size is the same one.
    """
    save_vocab_json(SC.build_vocab(_batches(spark, f"{base}/terms", "token string"), [SC.DELIMITER]), f"{base}/vocab.json")
    vocab = load_vocab_json(spark, f"{base}/vocab.json")
    size = vocab.count()
    numbered = read_if_exists(spark, f"{base}/numbered", "batch long, vocab_size long").where(F.col("vocab_size") == size)
    stale = read_if_exists(spark, f"{base}/finished", "batch long").join(numbered, "batch", "left_anti")
    batches = sorted(row.batch for row in stale.collect())
    if batches:
        encoded = _batches(spark, f"{base}/encoded", "seq_id long, encoded string").where(F.col("batch").isin(batches))
        windows = SC.encoded_windows(encoded, vocab, WINDOW)
        windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{base}/windows")
        marks = spark.createDataFrame([(batch, size) for batch in batches], "batch long, vocab_size long")
        marks.coalesce(1).write.mode("append").parquet(f"{base}/numbered")


def extend_score_library(files: DataFrame, profiles: DataFrame, base: str) -> DataFrame:
    """Bring the library in ``base`` up to date with ``files`` and return its training windows."""
    spark = files.sparkSession
    add_scores(files, SC.profile_weights(profiles), base)
    number_scores(spark, base)
    return read_if_exists(spark, f"{base}/windows", WINDOWS).drop("batch")


def score_library_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score files to next-token windows of 64, through a new library."""
    return extend_score_library(read_table(spark, data_dir, "raw_files"), read_table(spark, data_dir, "key_profiles"), run_dir(spark, "score_library"))
