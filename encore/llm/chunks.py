"""Comparing documents across a corpus without shuffling more than their texts once and short messages.

Documents are dealt to chunks of a few MB by a hash. Each chunk sends what it has to ask about, a batch of
numbers or passages, to buckets chosen by content, so that equal things of all chunks meet in one bucket.
The buckets' replies go back to the chunks. A chunk sends a value once however often it holds it, so a
passage that very many documents share puts no more into its bucket than there are chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes of text in a chunk. Larger chunks send fewer messages and need more memory in a task.
CHUNK_BYTES = 4 << 20

LAST = np.iinfo(np.int64).max


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit values as their differences, each in as few bytes as the largest needs."""
    return values[:1].tobytes() + pack_numbers(np.diff(values))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The values that `pack_sorted` packed."""
    if not data[8:]:
        return np.frombuffer(data[:8], np.uint64)
    return np.cumsum(np.concatenate((np.frombuffer(data[:8], np.uint64), unpack_numbers(data[8:]))))


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values, each in as few bytes as the largest needs."""
    if not len(values):
        return b""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    wide = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return bytes([width]) + wide[:, :width].tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    """The values that `pack_numbers` packed."""
    if not data:
        return np.empty(0, np.uint64)
    wide = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    wide[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    return wide.view("<u8").ravel()


def found_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are among the ascending ones."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def bucket_cuts(ordered: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Where each bucket's values begin among ascending ones of so many bits; one more for the end."""
    borders = np.array([(k << bits) // buckets for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(ordered, borders), len(ordered))


class Chunk:
    """The documents of a chunk in the order of their ids, those without one last.

    Documents that share an id are in the order of their texts, so an index means the same text in every step.
    """

    def __init__(self, rows: pa.Table):
        self.number = rows.column("chunk")[0].as_py()
        ids = rows.column("doc_id").combine_chunks()
        given = ids.fill_null(LAST).to_numpy()
        texts = rows.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        order = np.array(sorted(range(len(texts)), key=list(zip(given.tolist(), texts)).__getitem__), np.int64)
        self.ids, self.given = given[order], ids.take(pa.array(order))
        self.texts: list[bytes] = [texts[k] for k in order]
        self.rest = rows.column("rest").combine_chunks().take(pa.array(order))


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, carry: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """The documents' ids and texts with the number of their chunk, and how many chunks there are.

    Columns to carry along are put into a struct named rest.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // chunk_bytes))
    rest = F.struct(*carry) if carry else F.lit(None).cast("int")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), rest.alias("rest"))
    return texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("chunk"), "*"), count


Rows = Iterator[dict] | list[dict]


def _table(rows: Rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


def ask(chunks: DataFrame, replies: DataFrame | None, question: Callable[..., Rows]) -> DataFrame:
    """What each chunk sends: question(chunk, replies to it) gives dicts of bucket and four byte strings a to d."""
    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32())] + [(name, pa.binary()) for name in "abcd"])
    text = "bucket int, chunk int, a binary, b binary, c binary, d binary"

    def send(rows: pa.Table, got: pa.Table | None = None) -> pa.Table:
        chunk = Chunk(rows)
        sent = question(chunk, [] if got is None else got.to_pylist())
        return _table(({"chunk": chunk.number} | message for message in sent), schema)

    if replies is None:
        return chunks.groupBy("chunk").applyInArrow(lambda rows: send(rows), text)
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(lambda rows, got: send(rows, got), text)


def answer(messages: DataFrame, reply: Callable[[list[dict]], Rows]) -> DataFrame:
    """The buckets' replies: reply(messages to a bucket) gives dicts of chunk and four byte strings a to d."""
    schema = pa.schema([("chunk", pa.int32())] + [(name, pa.binary()) for name in "abcd"])
    text = "chunk int, a binary, b binary, c binary, d binary"
    return messages.groupBy("bucket").applyInArrow(lambda rows: _table(reply(rows.to_pylist()), schema), text)


def conclude(
    chunks: DataFrame, replies: DataFrame, finish: Callable[[Chunk, list[dict]], pa.Table], columns: dict[str, DataType]
) -> DataFrame:
    """What each chunk makes of the last replies: finish(chunk, replies to it) gives these columns and rest."""
    schema = StructType([StructField(name, kind) for name, kind in columns.items()] + [chunks.schema["rest"]])

    def end(rows: pa.Table, got: pa.Table) -> pa.Table:
        # Replies go to chunks that asked, so a chunk always has documents.
        return finish(chunk := Chunk(rows), got.to_pylist()).append_column("rest", chunk.rest)

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(end, schema)
