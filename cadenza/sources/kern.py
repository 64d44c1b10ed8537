"""Score text in one ``**kern`` spine, decoded with SQL expressions alone.

A file is an array of lines.  All of them are judged before a single event is taken; then the event lines become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "**kern", "*-"
#: Ties, phrases and slurs do not change what sounds.
MARKS = "{}[];"
#: Duration, dots, and a rest or a pitch letter that may repeat, with sharps or flats.
TOKEN = r"^([1-9][0-9]*)(\.*)(r|([a-gA-G])\4*(#*|-*))\z"
#: MIDI numbers of single small letters; each repeat is an octave up, capitals lie below.
PITCHES = {"c": 60, "d": 62, "e": 64, "f": 65, "g": 67, "a": 69, "b": 71}


def _is_event(line: Column) -> Column:
    return ~line.rlike(r"^[!*=]") & (line != "")


def _tokens(line: Column) -> Column:
    return F.transform(F.split(line, " "), lambda token: F.translate(token, MARKS, ""))


def decode(files: DataFrame) -> DataFrame:
    """The events of score files: ``file_id, path, problem, pos, kind, pitch, quarter_length``.

    ``files`` has ``file_id, path, content``.  A file that breaks a rule anywhere gives one row with its ``problem`` and no event.
    A chord counts with its first note.
    """
    text = F.col("content").cast("string")
    lines = files.select("file_id", "path", "content", F.when(F.is_valid_utf8(text), F.split(text, r"\r?\n")).alias("lines"))
    music = F.filter("lines", lambda line: ~line.startswith("!"))
    filled = F.filter("lines", lambda line: line != "")
    marked = F.filter("lines", _is_event)
    readable = F.forall(marked, lambda line: F.forall(_tokens(line), lambda token: token.rlike(TOKEN)))
    problem = (
        F.when(F.col("content").isNull(), "has no content")
        .when(F.col("lines").isNull(), "is no UTF-8 text")
        .when(F.coalesce(F.try_element_at(music, F.lit(1)) != START, F.lit(True)), f"does not start with {START}")
        .when(F.coalesce(F.try_element_at(filled, F.lit(-1)) != END, F.lit(True)), f"does not end with {END}")
        .when(~readable, "has an unreadable event")
    )
    judged = lines.select("file_id", "path", problem.alias("problem"), marked.alias("marked"))
    events = judged.select("file_id", "path", "problem", F.posexplode_outer(F.when(F.col("problem").isNull(), F.col("marked"))).alias("pos", "line"))
    token = F.element_at(_tokens(F.col("line")), 1)
    parts = events.where("line is not null or problem is not null").select(
        "*", *(F.regexp_extract(token, TOKEN, i).alias(name) for i, name in enumerate(("number", "dots", "sound", "letter"), 1))
    )
    small = F.lower("letter")
    repeats = F.length(F.regexp_replace("sound", "[#-]", ""))
    pitches = F.create_map(*(F.lit(x) for pair in PITCHES.items() for x in pair))
    octaves = F.when(F.col("letter") == small, repeats - 1).otherwise(-repeats)
    accidentals = F.length(F.regexp_replace("sound", "[^#]", "")) - F.length(F.regexp_replace("sound", "[^-]", ""))
    return parts.select(
        "file_id",
        "path",
        "problem",
        F.col("pos").cast("long"),
        F.when(F.contains("line", F.lit(" ")), "chord").when(F.col("sound") == "r", "rest").when(F.col("line").isNotNull(), "note").alias("kind"),
        F.when(F.col("sound") != "r", F.try_element_at(pitches, small) + 12 * octaves + accidentals).cast("int").alias("pitch"),
        ((2 - F.pow(F.lit(2.0), -F.length("dots"))) * 4 / F.col("number").try_cast("double")).alias("quarter_length"),
    )
