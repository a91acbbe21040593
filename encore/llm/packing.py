"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from encore.llm.tokens import piece_encoder
from encore.llm.words import texts_of

CAPACITY = 2048
#: Share of a sequence that a class may leave empty before its documents are cut instead.
SLACK = 1 / 32

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def piece_lengths(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Cut a document of `length` tokens into pieces that fill sequences of `capacity` almost fully.

    A piece of a length in (capacity / (k + 1), capacity / k] is of class k: k such pieces share a
    sequence. Where that would leave more than `slack` of it empty, a piece of the largest length
    capacity // k that fits is cut off and the rest is treated alike.
    """
    full, left = divmod(length, capacity)
    out = [capacity] * full
    while left:
        count = capacity // left
        size = left if capacity - count * left <= slack * capacity else capacity // (count + 1)
        out.append(size)
        left -= size
    return out


class HarmonicPacker:
    """Fills sequences class by class; needs no knowledge of other workers' documents.

    Class k collects k pieces, which always fit into one sequence. What open classes hold at the end
    is laid end to end and cut anew at sequence borders; the last cut falls on powers of two, at
    which a sequence needs no padding.
    """

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut a document's ids and put each piece into its class."""
        start = 0
        for size in piece_lengths(len(ids), self.capacity):
            held = self.open.setdefault(self.capacity // size, [])
            held.append((doc_id, start, ids[start : start + size], len(ids)))
            start += size
            if len(held) == self.capacity // size:
                self._close(held)
                held.clear()

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open, without padding."""
        held = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        self.open.clear()
        left = sum(len(ids) for _, _, ids, _ in held)
        room, sequence = 0, []
        for doc_id, start, ids, total in held:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part = ids[:room]
                sequence.append((doc_id, start, part, total))
                start, ids, room, left = start + len(part), ids[room:], room - len(part), left - len(part)
                if not room:
                    self._close(sequence)
                    sequence = []

    def take(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack them into sequences of at most `capacity` tokens.

    One row per piece: its document, its place and length there, its ids as little-endian unsigned
    32-bit numbers, the document's token count, the sequence and the place in it. Every document ends
    with `end_id`, so a null or empty text gives one piece of one token. Repeated rows are packed as
    often as they come, a null doc_id stays null, and an empty table gives no rows. Each task packs
    its own documents, so nothing is shuffled and a lost task is simply run again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 32, capacity)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                    packer.add(doc_id, np.frombuffer(encoder.encode(text) + end, "<u4"))
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
