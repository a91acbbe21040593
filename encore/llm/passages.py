"""Removal of passages that an earlier document has too, word by word.

Every document is cut into blocks that don't overlap; these anchors are the index. Each run of as many words
in any document is looked up in it. As an anchor is short enough to lie whole inside every window of the
wanted length, windows without a hit can't be repeated. The others are compared as wholes, and adjoining
ones merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from encore.llm.chunks import (
    CHUNK_BYTES, Chunk, answer, ask, bucket_cuts, conclude, found_in, in_chunks, pack_numbers, pack_sorted,
    unpack_numbers, unpack_sorted,
)
from encore.llm.words import Words, covered

WINDOW_WORDS = 13
#: Bits of a block's hash that are sent. A false hit only costs a comparison.
BLOCK_BITS = 40


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove each word inside a run of `size` words that also stands in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text, the other words joined by one space, for each row. A null
    text has no words. A null doc_id counts as larger than all others. Rows with the same doc_id remove
    nothing from each other.
    """
    chunks, count = in_chunks(docs, chunk_bytes)
    block = (size + 1) // 2

    def blocks(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, values = words.windows(hashes, block)
        return at, values >> np.uint64(64 - BLOCK_BITS)

    def send_blocks(chunk: Chunk, _: list[dict]) -> Iterator[dict]:
        words = Words(chunk.texts)
        at, values = blocks(words, words.hashes())
        anchor = (at - words.first[words.doc[at]]) % block == 0
        probes, anchors = np.unique(values), np.unique(values[anchor])
        cuts, ends = (bucket_cuts(found, BLOCK_BITS, count) for found in (probes, anchors))
        for k in np.flatnonzero(np.diff(cuts)):
            yield {
                "bucket": int(k),
                "a": pack_sorted(probes[cuts[k] : cuts[k + 1]]),
                "b": pack_sorted(anchors[ends[k] : ends[k + 1]]),
            }

    def match_blocks(messages: list[dict]) -> Iterator[dict]:
        probes = [unpack_sorted(m["a"]) for m in messages]
        everywhere = np.sort(np.concatenate(probes))
        shared = np.unique(everywhere[1:][everywhere[1:] == everywhere[:-1]])
        anchors = np.unique(np.concatenate([unpack_sorted(m["b"]) for m in messages]))
        shared = shared[found_in(shared, anchors)]
        for m, own in zip(messages, probes):
            if len(hit := own[found_in(own, shared)]):
                yield {"chunk": m["chunk"], "a": pack_sorted(hit)}

    def send_windows(chunk: Chunk, replies: list[dict]) -> Iterator[dict]:
        words = Words(chunk.texts)
        hashes = words.hashes()
        at, values = blocks(words, hashes)
        hits = np.sort(np.concatenate([unpack_sorted(m["a"]) for m in replies] or [np.empty(0, np.uint64)]))
        before = np.zeros(len(words) + 1, np.int64)
        before[at[found_in(values, hits)] + 1] = 1
        before = np.cumsum(before)
        at, windows = words.windows(hashes, size)
        likely = before[at + size - block + 1] > before[at]
        # Documents are in order, so the first place of a window is in the smallest document.
        windows, first = np.unique(windows[likely], return_index=True)
        owners = chunk.ids[words.doc[at[likely][first]]]
        cuts = bucket_cuts(windows, 64, count)
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            yield {"bucket": int(k), "a": pack_sorted(windows[part]), "b": pack_numbers(owners[part].view(np.uint64))}

    def match_windows(messages: list[dict]) -> Iterator[dict]:
        sent = [unpack_sorted(m["a"]) for m in messages]
        windows = np.concatenate(sent)
        owners = np.concatenate([unpack_numbers(m["b"]) for m in messages]).view(np.int64)
        order = np.lexsort((owners, windows))
        begins = np.flatnonzero(np.append(True, windows[order][1:] != windows[order][:-1]))
        smallest = np.empty(len(windows), np.int64)
        smallest[order] = np.repeat(owners[order][begins], np.diff(np.append(begins, len(windows))))
        later, low = smallest < owners, 0
        for m, own in zip(messages, sent):
            if len(hit := own[later[low : low + len(own)]]):
                yield {"chunk": m["chunk"], "a": pack_sorted(hit)}
            low += len(own)

    def remove(chunk: Chunk, replies: list[dict]) -> pa.Table:
        words = Words(chunk.texts)
        at, windows = words.windows(words.hashes(), size)
        earlier = np.sort(np.concatenate([unpack_sorted(m["a"]) for m in replies] or [np.empty(0, np.uint64)]))
        _, first, which = np.unique(windows, return_index=True, return_inverse=True)
        owner = chunk.ids[words.doc[at]]
        gone = covered(at[(owner[first][which] < owner) | found_in(windows, earlier)], size, len(words))
        removed = np.bincount(words.doc[gone], minlength=len(chunk.texts))
        kept = []
        for k, text in enumerate(chunk.texts):
            own = text.split()
            if removed[k]:
                own = compress(own, ~gone[words.first[k] : words.first[k + 1]])
            kept.append(b" ".join(own))
        texts = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table([chunk.given, words.counts, removed, texts], ["doc_id", "n_words", "n_removed", "text"])

    hits = answer(ask(chunks, None, send_blocks), match_blocks)
    earlier = answer(ask(chunks, hits, send_windows), match_windows)
    columns = {"doc_id": LongType(), "n_words": LongType(), "n_removed": LongType(), "text": StringType()}
    return conclude(chunks, earlier, remove, columns).drop("rest")
