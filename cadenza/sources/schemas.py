"""Declared schemas of every table the jobs read or write.

Jobs never infer a schema: raw tables, CSV exports and stores are all read
with one of these.
"""

from pyspark.sql import types as T

LESSON_RAW = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("lesson_location", T.StringType()),
        T.StructField("contact_info", T.StringType()),
        T.StructField("lesson_time", T.IntegerType()),
        T.StructField("day_of_study", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("lesson_material", T.StringType()),
        T.StructField("keyword_comments", T.StringType()),
        T.StructField("status", T.DoubleType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

LESSON_CLEAN = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("lesson_location", T.StringType()),
        T.StructField("lesson_material", T.StringType()),
        T.StructField("keyword_comments", T.StringType()),
        T.StructField("status", T.DoubleType()),
        T.StructField("contact", T.StringType()),
        T.StructField("lesson_day", T.StringType()),
        T.StructField("time_of_lesson", T.DoubleType()),
        T.StructField("age", T.DoubleType()),
    ]
)

JOURNAL = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("entry_date", T.TimestampType()),
        T.StructField("entry", T.StringType()),
    ]
)

SERVICE_LINE_RAW = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("service_date", T.StringType()),
        T.StructField("service_rendered", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

SCORE_CATALOG = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("declared_key", T.StringType()),
        T.StructField("meter", T.StringType()),
    ]
)

SCORE_EVENTS = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("pitch", T.IntegerType()),
        T.StructField("quarter_length", T.DoubleType()),
    ]
)

RECORDINGS = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

NOTE_EVENTS = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("seq_id", T.LongType()),
        T.StructField("track", T.IntegerType()),
        T.StructField("program", T.IntegerType()),
        T.StructField("pitch", T.IntegerType()),
        T.StructField("velocity", T.IntegerType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)

TRAINING_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RAW_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

INSTRUMENT_CODES = T.StructType(
    [
        T.StructField("program", T.IntegerType()),
        T.StructField("instrument_name", T.StringType()),
        T.StructField("family", T.StringType()),
    ]
)

KEY_PROFILES = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("pitch_class", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

WORD_LEMMAS = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

TABLES = {
    "lesson_records": LESSON_RAW,
    "journal_entries": JOURNAL,
    "service_lines": SERVICE_LINE_RAW,
    "score_catalog": SCORE_CATALOG,
    "score_events": SCORE_EVENTS,
    "recordings": RECORDINGS,
    "note_events": NOTE_EVENTS,
    "images": IMAGES,
    "training_log": TRAINING_LOG,
    "raw_files": RAW_FILES,
    "instrument_codes": INSTRUMENT_CODES,
    "key_profiles": KEY_PROFILES,
    "word_lemmas": WORD_LEMMAS,
}
