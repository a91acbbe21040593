"""Documents rearranged so that a model learns to fill in their middle.

Each text is stored as independent zstandard frames with running counts of units and
characters, a unit being a word with the space before it. A cut after so many units then
needs only the frame that holds it; everything else passes through frame by frame, in
the order of the output, so that digests never need a whole text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from encore.llm.words import SEPARATORS, Words, texts_of

#: A frame holds whole units and ends after about so many bytes.
FRAME_BYTES = 64 << 10
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: So many of 100 documents stay as they are, and so many of 100 others begin with their suffix.
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

FRAME_TYPE = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
STORE_SCHEMA = "doc_id long, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"
_LAYOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
OUTPUT_SCHEMA = f"{_LAYOUT}, output string"
DIGEST_SCHEMA = f"{_LAYOUT}, output_sha256 string, restored_sha256 string"


def char_count(text: bytes) -> int:
    """The number of characters in UTF-8 bytes."""
    return len(text) - np.count_nonzero(np.frombuffer(text, np.int8) < -64)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends; space after the last word is a unit of its own."""
    ends = Words([text]).ends
    return np.append(ends, len(text)) if text and text[-1:] in [bytes([b]) for b in SEPARATORS] else ends


def frames_of(text: bytes) -> list[dict]:
    """A text in frames, each with the units and characters up to its end."""
    ends = unit_ends(text)
    if not len(ends):
        return []
    # The last unit that ends within each stretch of FRAME_BYTES closes a frame.
    last = np.flatnonzero(np.append(np.diff(ends // FRAME_BYTES) > 0, True))
    compress, start, chars, frames = zstandard.ZstdCompressor(level=1).compress, 0, 0, []
    for unit in last.tolist():
        piece = text[start : ends[unit]]
        chars += char_count(piece)
        frames.append({"units": unit + 1, "chars": chars, "data": compress(piece)})
        start = int(ends[unit])
    return frames


def store_frames(documents: DataFrame) -> DataFrame:
    """Each document's text as frames, and whether it contains one of the marks.

    A null text is empty and has no frames. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            marked = [any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) for text in texts]
            frames = pa.array([frames_of(text) for text in texts], pa.list_(FRAME_TYPE))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marked, pa.bool_()), frames], ["doc_id", "marked", "frames"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, STORE_SCHEMA)


class Stored:
    """A text in frames, read from any unit to any other."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.units = np.array([0, *(frame["units"] for frame in frames)])
        self.chars = [0, *(frame["chars"] for frame in frames)]
        self.read = zstandard.ZstdDecompressor().decompress

    def cut(self, units: int) -> tuple[int, int, int]:
        """The frame, byte in it and character of the text at which so many units end."""
        frame = int(np.searchsorted(self.units, units))
        if self.units[frame] == units:
            return frame, 0, self.chars[frame]
        held = self.read(self.frames[frame - 1]["data"])
        place = int(unit_ends(held)[units - self.units[frame - 1] - 1])
        return frame - 1, place, self.chars[frame - 1] + char_count(held[:place])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> Iterator[bytes]:
        """The text between two cuts, in pieces of a frame at most."""
        for frame in range(start[0], end[0] + (end[1] > 0)):
            held = self.read(self.frames[frame]["data"])
            yield held[start[1] if frame == start[0] else 0 : end[1] if frame == end[0] else None]


class Rearranged:
    """The output for one document: its form and its text in pieces."""

    def __init__(self, doc_id: int | None, marked: bool, frames: list[dict], seed: int):
        self.stored = Stored(frames)
        self.n = int(self.stored.units[-1])
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        if not self.n or marked or draws[2] % 100 >= PLAIN_PERCENT:
            self.form = "plain"
        else:
            self.form = "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
        first, second = sorted(draw % (self.n + 1) for draw in draws[:2])
        self.cuts = [self.stored.cut(units) for units in (0, first, second, self.n)] if self.form != "plain" else None

    def pieces(self) -> Iterator[bytes]:
        """The output from its start to its end."""
        if self.cuts is None:
            yield from self.stored.between((0, 0, 0), self.stored.cut(self.n))
            return
        start, first, second, end = self.cuts
        parts = {PREFIX: (start, first), SUFFIX: (second, end), MIDDLE: (first, second)}
        for mark in (PREFIX, SUFFIX, MIDDLE) if self.form == "psm" else (SUFFIX, PREFIX, MIDDLE):
            yield mark
            yield from self.stored.between(*parts[mark])

    def row(self) -> dict:
        sizes = (None, None) if self.cuts is None else (self.cuts[1][2], self.cuts[2][2] - self.cuts[1][2])
        return {"n": self.n, "form": self.form, "prefix_chars": sizes[0], "middle_chars": sizes[1]}


def section(output: Iterable[bytes], begin: bytes, end: bytes | None) -> Iterator[bytes]:
    """What an output has between two marks, or after the first; marks may lie across pieces."""
    held, inside = b"", False
    for piece in output:
        held += piece
        if not inside and begin in held:
            held, inside = held.partition(begin)[2], True
        if inside and end and end in held:
            yield held.partition(end)[0]
            return
        # The last bytes may begin a mark.
        keep = len(begin) - 1
        if inside:
            yield held[:-keep]
        held = held[-keep:]
    if inside:
        yield held


def restored(output: Rearranged | Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text from an output, which is gone through once for each part, and its form."""
    pieces = output.pieces if isinstance(output, Rearranged) else lambda: output
    if form == "plain":
        yield from pieces()
        return
    after = {PREFIX: SUFFIX, SUFFIX: MIDDLE} if form == "psm" else {SUFFIX: PREFIX, PREFIX: MIDDLE}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from section(pieces(), mark, after.get(mark))


def sha256_of(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _rearranged(batches: Iterator[pa.RecordBatch], seed: int, digests: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = []
            for row in batch.slice(start, 500).to_pylist():
                output = Rearranged(row["doc_id"], row["marked"], row["frames"], seed)
                if digests:
                    made = {"output_sha256": sha256_of(output.pieces()), "restored_sha256": sha256_of(restored(output, output.form))}
                else:
                    made = {"output": b"".join(output.pieces()).decode()}
                rows.append({"doc_id": row["doc_id"], **output.row(), **made})
            numbers = [(name, pa.int64()) for name in ("doc_id", "n")] + [("form", pa.string())]
            numbers += [(name, pa.int64()) for name in ("prefix_chars", "middle_chars")]
            texts = [(name, pa.string()) for name in (("output_sha256", "restored_sha256") if digests else ("output",))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(numbers + texts))


def fill_in_middle(store: DataFrame, seed: int = SEED) -> DataFrame:
    """The training text of each stored document.

    Its id and the seed decide whether and where it is cut in prefix, middle and suffix.
    Empty texts and those that contain a mark stay plain, with null sizes. Equal ids are
    cut after the same draws; documents without an id share one.
    """
    return store.mapInArrow(partial(_rearranged, seed=seed, digests=False), OUTPUT_SCHEMA)


def fill_in_middle_digests(store: DataFrame, seed: int = SEED) -> DataFrame:
    """As fill_in_middle, with digests of each output and of the text restored from it, made frame by frame."""
    return store.mapInArrow(partial(_rearranged, seed=seed, digests=True), DIGEST_SCHEMA)
