"""Notes of Standard MIDI Files, decoded file by file inside Spark tasks."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

#: Data bytes after a channel message's status, by its upper four bits.
DATA_BYTES = {0x8: 2, 0x9: 2, 0xA: 2, 0xB: 2, 0xC: 1, 0xD: 1, 0xE: 2}
#: Microseconds per quarter note before any tempo event.
DEFAULT_TEMPO = 500_000
NOTE_FIELDS = ("track", "program", "pitch", "velocity", "start", "end")


class Malformed(ValueError):
    """A file that breaks the format, with what is wrong about it."""


class Bytes:
    """A reader of one chunk that never runs past its end."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, count: int) -> bytes:
        self.at += count
        if self.at > len(self.data):
            raise Malformed("is cut short")
        return self.data[self.at - count : self.at]

    def number(self) -> int:
        """A number of up to four bytes whose upper bits tell whether more follow."""
        value = 0
        for _ in range(4):
            byte = self.take(1)[0]
            value = value << 7 | byte & 0x7F
            if byte < 0x80:
                return value
        raise Malformed("has an endless number")


def chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Name and data of each chunk."""
    file = Bytes(content)
    while file.at < len(content):
        name = file.take(4)
        yield name, file.take(int.from_bytes(file.take(4), "big"))


def events(track: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Tick, status and data of every event of a track; a meta event's data starts with its kind."""
    data, tick, status = Bytes(track), 0, None
    while data.at < len(track):
        tick += data.number()
        first = data.take(1)[0]
        if first in (0xF0, 0xF7, 0xFF):
            kind = data.take(1) if first == 0xFF else b""
            body = kind + data.take(data.number())
            yield tick, first, body
            status = None
            if kind == b"\x2f":
                if data.at < len(track):
                    raise Malformed("goes on after the end of a track")
                return
            continue
        if first >= 0x80:
            status, body = first, b""
        else:
            body = bytes([first])
        if status is None or status >> 4 not in DATA_BYTES:
            raise Malformed("has an event without a valid status")
        body += data.take(DATA_BYTES[status >> 4] - len(body))
        if max(body) >= 0x80:
            raise Malformed("has a status where data should be")
        yield tick, status, body
    raise Malformed("has a track without an end")


def clock(track: list[tuple[int, int, bytes]], division: int):
    """A function from ticks to seconds, by the tempo events of ``track``."""
    tempos = {0: DEFAULT_TEMPO} | {tick: int.from_bytes(data[1:], "big") for tick, status, data in track if status == 0xFF and data[0] == 0x51}
    ticks = sorted(tempos)
    spans = ((b - a) * tempos[a] for a, b in zip(ticks, ticks[1:]))
    passed = list(accumulate(spans, initial=0))

    def seconds(tick: int) -> float:
        i = bisect_right(ticks, tick) - 1
        return (passed[i] + (tick - ticks[i]) * tempos[ticks[i]]) / (division * 1_000_000)

    return seconds


def notes(content: bytes | None) -> list[dict]:
    """The notes of a file in the order in which they begin in it; raises ``Malformed``.

    A note ends with the next event that ends its pitch in its track and channel, as do all others of that pitch that still sound
    there.  Notes that never end are left out.
    """
    if not content:
        raise Malformed("has no content")
    if not content.startswith(b"MThd"):
        raise Malformed("is no MIDI file")
    parts = chunks(content)
    header = next(parts)[1]
    layout, count, division = (int.from_bytes(header[i : i + 2], "big") for i in (0, 2, 4))
    if len(header) < 6 or layout > 1 or not 0 < division < 0x8000 or (layout == 0 and count != 1):
        raise Malformed("has an unknown layout")
    tracks = [list(events(data)) for name, data in parts if name == b"MTrk"]
    if len(tracks) != count:
        raise Malformed("has another number of tracks than it says")
    seconds = clock(tracks[0] if tracks else [], division)
    found = []
    for number, track in enumerate(tracks):
        programs: dict[int, int] = {}
        sounding: dict[tuple[int, int], list[dict]] = {}
        for tick, status, data in track:
            kind, channel = status >> 4, status & 0xF
            if kind == 0xC:
                programs[channel] = data[0]
            elif kind == 0x9 and data[1]:
                note = dict(zip(NOTE_FIELDS, (number, programs.get(channel, 0), *data, seconds(tick), None)))
                sounding.setdefault((channel, data[0]), []).append(note)
                found.append(note)
            elif kind in (0x8, 0x9):
                for note in sounding.pop((channel, data[0]), []):
                    note["end"] = seconds(tick)
    return [note for note in found if note["end"] is not None]
