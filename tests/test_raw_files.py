"""Decoders of raw files against hand-made files and a plain parser, and a score library that is fed in several runs.

All files are made up for these tests, the damaged ones on purpose.
"""

from __future__ import annotations

import os
import re
import struct
import zlib

import numpy as np
import pytest

from cadenza.plans import raw_files as R
from cadenza.sources import kern, midi, png
from cadenza.sources.tables import read_table

FILE = "file_id long, path string, content binary"


def _score(*lines: str, end: str = "\n") -> bytes:
    return "".join(line + end for line in ("!! made up", "**kern", "*clefG2", *lines, "*-")).encode()


def _decoded(spark, contents: dict[int, bytes | None]):
    files = spark.createDataFrame([(i, f"{i}.krn", content and bytearray(content)) for i, content in contents.items()], FILE)
    return sorted(map(tuple, kern.decode(files).drop("path").collect()), key=lambda r: (r[0], r[2] or 0))


def test_score_events(spark):
    lines = ["4c", "=1", "8.ee-", "", "16..BB##", "{2r}", "! 9x", "4G; [4b 4dd]", "1AAA", "3c#"]
    found = _decoded(spark, {1: _score(*lines), 2: _score(*lines, end="\r\n"), 3: _score()})
    expected = [
        ("note", 60, 1.0),
        ("note", 75, 0.75),
        ("note", 49, 0.4375),
        ("rest", None, 2.0),
        ("chord", 55, 1.0),
        ("note", 33, 4.0),
        ("note", 61, 4 / 3),
    ]
    assert [r[3:] for r in found if r[0] == 1] == expected
    assert [r[1:] for r in found if r[0] == 1] == [r[1:] for r in found if r[0] == 2]
    assert [r[2] for r in found if r[0] == 1] == list(range(len(expected))) and not [r for r in found if r[0] == 3]


def test_scores_that_break_a_rule_anywhere_are_set_aside(spark):
    bad = ["4ce", "0c", "c", "4c#-", "4c  4e", "4c ", "4c\r\r", "4h", " 4c", "4c\t4e", "4c "]
    contents = {i: _score("4c", line, "4d") for i, line in enumerate(bad)}
    contents |= {50: None, 51: b"", 52: b"\xff" + _score("4c"), 53: b"4c\n*-\n", 54: _score("4c")[:-4], 55: b"\n" + _score("4c")}
    found = _decoded(spark, contents)
    assert [r[0] for r in found] == sorted(contents) and all(r[1] and r[2:] == (None,) * 4 for r in found)


def test_scores_of_the_sample_files_equal_a_plain_parser(spark, odd_dir):
    token = re.compile(r"([1-9]\d*)(\.*)(r|(?:a+|b+|c+|d+|e+|f+|g+|A+|B+|C+|D+|E+|F+|G+)(?:#*|-*))", re.ASCII)
    expected = []
    for row in read_table(spark, odd_dir, "raw_files").collect():
        if not row.path.lower().endswith(".krn") or not row.content:
            continue
        try:
            lines = bytes(row.content).decode().replace("\r\n", "\n").split("\n")
        except UnicodeDecodeError:
            continue
        events = [[token.fullmatch(re.sub(r"[{}\[\];]", "", t)) for t in line.split(" ")] for line in lines if line and line[0] not in "!*="]
        if [x for x in lines if x[:1] != "!"][0] != "**kern" or [x for x in lines if x][-1] != "*-" or not all(map(all, events)):
            continue
        for pos, tokens in enumerate(events):
            number, dots, sound = tokens[0].groups()
            letters, pitch = sound.rstrip("#-"), None
            if sound != "r":
                steps = dict(zip("cdefgab", (0, 2, 4, 5, 7, 9, 11)))[letters[0].lower()] + sound.count("#") - sound.count("-")
                pitch = steps + (48 + 12 * len(letters) if letters.islower() else 60 - 12 * len(letters))
            kind = "chord" if len(tokens) > 1 else "rest" if pitch is None else "note"
            expected.append((row.file_id, pos, kind, pitch, sum(4 / int(number) / 2**i for i in range(len(dots) + 1))))
    found = sorted(map(tuple, R.score_file_ingest(spark, odd_dir).collect()))
    assert len(found) > 1000 and [r[:4] for r in found] == [r[:4] for r in sorted(expected)]
    assert np.allclose([r[4] for r in found], [r[4] for r in sorted(expected)], rtol=1e-12)


def _midi(*tracks: bytes, layout: int = 1, division: int = 480, count: int | None = None) -> bytes:
    header = b"MThd" + struct.pack(">IHHH", 6, layout, len(tracks) if count is None else count, division)
    return header + b"".join(b"MTrk" + struct.pack(">I", len(t)) + t for t in tracks)


END = b"\x00\xff\x2f\x00"


def test_recorded_notes():
    # Twice as fast from tick 480 on; running status; two notes of one pitch end together; one never ends.
    tempo = b"\x00\xff\x51\x03\x07\xa1\x20" + b"\x83\x60\xff\x51\x03\x03\xd0\x90" + END
    track = b"\x00\xc0\x05" + b"\x00\x90\x3c\x40" + b"\x83\x60\x3c\x41" + b"\x00\xc0\x07" + b"\x00\x90\x3e\x01" + b"\x00\x91\x3c\x22"
    track += b"\x83\x60\x90\x3c\x00" + b"\x00\x80\x3e\x00" + END
    found = [tuple(note.values()) for note in midi.notes(_midi(tempo, track))]
    assert found == [(1, 5, 60, 64, 0.0, 0.75), (1, 5, 60, 65, 0.5, 0.75), (1, 7, 62, 1, 0.5, 0.75)]


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"RIFF",
        _midi(END)[:-1],
        _midi(END, layout=2),
        _midi(END, division=0xE728),
        _midi(END, count=2),
        _midi(b"\x00\x90\x3c\x40"),
        _midi(b"\x00\x3c\x40" + END),
        _midi(b"\x00\x90\x3c\x90" + END),
        _midi(END + b"\x00"),
        _midi(b"\xff\xff\xff\xff\x7f" + END),
    ],
)
def test_recordings_that_break_the_format(content):
    with pytest.raises(midi.Malformed):
        midi.notes(content)


def _png(pixels: np.ndarray, kinds, colour: int, depth: int = 8) -> bytes:
    """An image whose scanlines use the filters ``kinds`` in turn."""
    height, width, channels = pixels.shape
    padded = np.zeros((height + 1, width + 1, channels), int)
    padded[1:, 1:] = pixels
    lines = b""
    for y in range(height):
        left, up, corner = padded[y + 1, :-1], padded[y, 1:], padded[y, :-1]
        guess = left + up - corner
        far = [abs(guess - side) for side in (left, up, corner)]
        paeth = np.where((far[0] <= far[1]) & (far[0] <= far[2]), left, np.where(far[1] <= far[2], up, corner))
        kind = kinds[y % len(kinds)]
        lines += bytes([kind]) + ((pixels[y] - [0 * up, left, up, (left + up) // 2, paeth][kind]) % 256).astype(np.uint8).tobytes()
    chunk = lambda name, data: struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    data = zlib.compress(lines)
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0)
    return png.SIGNATURE + b"".join([chunk(b"IHDR", header), chunk(b"tEXt", b"x"), chunk(b"IDAT", data[:9]), chunk(b"IDAT", data[9:]), chunk(b"IEND", b"")])


@pytest.mark.parametrize(("channels", "colour"), [(1, 0), (3, 2)])
def test_pixels_of_every_filter(channels, colour):
    pixels = np.random.default_rng(1).integers(0, 256, (11, 7, channels))
    found = png.image(_png(pixels, [0, 1, 2, 3, 4], colour))
    assert (found["height"], found["width"], found["channels"]) == (11, 7, channels)
    assert (found["pixels"] == pixels.ravel()).all()


def test_images_that_are_not_whole():
    whole = _png(np.ones((4, 4, 1), int), [4], 0)
    flipped = bytearray(whole)
    flipped[60] ^= 1
    shapes = [_png(np.ones((4, 4, 1), int), [0], 3), _png(np.ones((4, 4, 1), int), [0], 0, depth=16), _png(np.ones((4, 4, 1), int), [0], 2)]
    for content in (None, b"", b"GIF89a", whole[:-1], whole[:50], bytes(flipped), *shapes):
        with pytest.raises(png.Malformed):
            png.image(content)


def test_failed_files_are_stored_with_their_problem(spark, scratch):
    good = _midi(b"\x00\x90\x3c\x40\x10\x3c\x00" + END)
    files = spark.createDataFrame([(1, "a.MID", bytearray(good)), (2, "b.midi", bytearray(good[:-3])), (3, "c.mid", None), (4, "d.txt", None)], FILE)
    R.store_decoded(R.decode_each(R.files_named(files, ".mid", ".midi"), R._notes, R.NOTES), scratch)
    stored = sorted((r.file_id, r.readable, r.problem) for r in spark.read.parquet(scratch).collect())
    assert stored == [(1, "true", None), (2, "false", "is cut short"), (3, "false", "has no content")]


def test_a_library_fed_in_runs_with_a_stop_equals_one_run(spark, small_dir, scratch, monkeypatch):
    files, profiles = read_table(spark, small_dir, "raw_files"), read_table(spark, small_dir, "key_profiles")
    ids = sorted(r.file_id for r in R.files_named(files, ".krn").select("file_id").collect())
    first, second = files.where(files.file_id <= ids[len(ids) // 3]), files.where(files.file_id <= ids[2 * len(ids) // 3])
    base, once = os.path.join(scratch, "runs"), os.path.join(scratch, "once")
    vocabularies = {R.extend_score_library(first, profiles, base).agg({"vocab_size": "max"}).first()[0]}
    with monkeypatch.context() as stop:  # the second run stops once its events are stored, the third before windows are renumbered
        stop.setattr(R, "encode_kept", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.extend_score_library(second, profiles, base)
    with monkeypatch.context() as stop:
        stop.setattr(R, "number_scores", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.extend_score_library(second, profiles, base)
    seen = []
    with monkeypatch.context() as watch:
        watch.setattr(R.kern, "decode", lambda new, decode=kern.decode: (seen.extend(r.file_id for r in new.collect()), decode(new))[1])
        found = R.extend_score_library(files, profiles, base)
    assert sorted(seen) == ids[2 * len(ids) // 3 + 1 :]
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(found) == rows(R.extend_score_library(files, profiles, once))
    vocabularies.add(found.first().vocab_size)
    assert len(vocabularies) == 2
    for store in ("events", "encoded", "windows"):
        both = [spark.read.parquet(os.path.join(where, store)).drop("batch") for where in (base, once)]
        assert rows(both[0]) == rows(both[1])
    assert rows(R.extend_score_library(files, profiles, base)) == rows(found)
