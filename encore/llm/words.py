"""Words of many texts at once, as numpy arrays over one buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SEPARATORS = b" \t\n\v\f\r"

_IS_SEPARATOR = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SEPARATORS, np.uint8))
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a list of texts: where each starts and ends in `data`, and whose it is.

    `starts` and `ends` are byte positions in `data`, the texts joined by one space; `doc` is the
    index of each word's text; the words of text d are numbers first[d] to first[d + 1] - 1.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join(texts) + b" " * 9
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(sizes + 1)))[: len(texts)].astype(np.int64)
        separator = _IS_SEPARATOR[np.frombuffer(self.data, np.uint8)]
        edges = np.flatnonzero(separator[1:] != separator[:-1]) + 1
        if not separator[0]:
            edges = np.concatenate(([0], edges))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.append(np.searchsorted(self.starts, self.text_starts), len(self.starts))
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = self.ends - self.starts
        out = left.astype(np.uint64) * _STEP
        at, rows = self.starts, slice(None)
        while len(left):
            block = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
            out[rows] = mixed(out[rows] * _MULTIPLIER + block)
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return out

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` consecutive words of one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = hashes[:n].copy()
        for k in range(1, size):
            total *= _MULTIPLIER
            total += hashes[k : k + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return at, mixed(total[at])


def covered(at: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of `length` places lie in a run of `size` places from one of `at`."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, at, 1) if len(at) < 1000 else np.add(change, np.bincount(at, minlength=length + 1), out=change, casting="unsafe")
    ends = np.bincount(np.minimum(at + size, length), minlength=length + 1)
    return np.cumsum(change - ends)[:length] > 0
