"""Removal of byte strings that stand earlier in the corpus, by sorting suffixes.

Which strings can be repeated is found first: every stretch of the wanted length has one marked place, the
least hash of a few bytes in it, and equal stretches have equal marks. Stretches around marks that occur
more than once meet in one bucket, where their suffixes are sorted by bucket-pointer refinement until equal
stretches stand side by side. Around a mark that occurs very often, as in a line that many documents have,
stretches are dealt to buckets by their own hashes instead, so that no bucket gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType

from encore.llm.chunks import (
    CHUNK_BYTES, LAST, Chunk, answer, ask, bucket_cuts, conclude, found_in, in_chunks, pack_numbers, pack_sorted,
    unpack_numbers, unpack_sorted,
)
from encore.llm.words import mixed

STRETCH = 100
MARK_BYTES = 16
#: Bits of a mark's hash. Marks that only share their hash cost a comparison.
MARK_BITS = 40
#: Stretches around a mark that occurs more often than this in the corpus are dealt out by their own hashes.
OFTEN = 10_000
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number; `data` ends with at least seven bytes more."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def marks(texts: list[bytes], stretch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring stretches that share a mark: first start, number of starts, and the mark's hash.

    Starts are places in the joined texts. A stretch never crosses two texts.
    """
    empty = np.empty(0, np.int64)
    data = b"".join(texts) + bytes(16)
    size = len(data) - 16
    if size < stretch:
        return empty, empty, empty.astype(np.uint64)
    eight = eight_bytes(data)
    hashes = mixed(eight[: size - 15] * _FACTOR + eight[8 : size - 7])
    # A hash with its place in the low half: the least in a stretch tells where its mark is.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, held = stretch - MARK_BYTES + 1, 1
    while held < span:
        step = min(held, span - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.repeat(np.cumsum(lengths), lengths)[: len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + stretch <= ends)
    if not len(starts):
        return empty, empty, empty.astype(np.uint64)
    mark = place[starts]
    begins = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (starts[1:] != starts[:-1] + 1)))
    # Marks are least hashes; mixing them again spreads them evenly over the buckets.
    values = mixed(hashes[mark[begins]]) >> np.uint64(64 - MARK_BITS)
    return starts[begins], np.diff(np.append(begins, len(starts))), values


def stretch_hashes(data: bytes, starts: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the stretch of `data` from each start on."""
    eight, places = eight_bytes(data), [*range(0, stretch - 8, 8), stretch - 8]
    one, two = np.zeros(len(starts), np.uint64), np.ones(len(starts), np.uint64)
    for place in places:
        block = eight[starts + place]
        one, two = mixed(one * _FACTOR + block), mixed(two * _FACTOR + block)
    return one, two


def owners(ids: np.ndarray, new_row: np.ndarray) -> np.ndarray:
    """A number for each id among ascending ones; every row without an id has its own."""
    return np.cumsum(np.append(True, ids[1:] != ids[:-1]) | (new_row & (ids == LAST)))


def repeats(order: np.ndarray, same: np.ndarray, row: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which places repeat an equal one of a smaller owner, or an earlier one of their own row.

    `order` has equal places side by side and ascending; `same` tells which equal the one before them.
    """
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    again = same & (row[order] == row[np.roll(order, 1)])
    return order[again | (owner[order] != owner[first])]


def repeated_starts(
    data: bytes, starts: np.ndarray, stretch: int, row: np.ndarray | None = None, owner: np.ndarray | None = None
) -> np.ndarray:
    """Which of the ascending starts begin a stretch of `data` that an earlier start begins too.

    With the row and owner of each start, different rows of one owner repeat nothing of each other.

    Bucket-pointer refinement: suffixes are first put into buckets by eight bytes. Then each bucket is sorted
    by the bucket that a later place of the suffix is in. Every pass doubles the length that a bucket's
    members share, as it reuses what the last one found for all places; suffixes alone in a bucket are done.
    """
    bucket = eight_bytes(data + bytes(7))
    known, left, out = min(8, stretch), np.arange(len(starts)), np.zeros(len(starts), bool)
    if row is None or owner is None:
        row = owner = np.zeros(len(starts), np.int8)
    while len(left):
        own = bucket[starts[left]]
        order = np.argsort(own, kind="stable")
        ordered = own[order]
        same = ordered[1:] == ordered[:-1]
        if known == stretch:
            out[repeats(left[order], np.append(False, same), row, owner)] = True
            break
        left = np.sort(left[order[np.append(same, False) | np.append(False, same)]])
        step = min(known, stretch - known)
        bucket[:-step] = mixed(bucket[:-step] * _FACTOR + bucket[step:])
        known += step
    return out


def remove_repeated_bytes(
    docs: DataFrame, stretch: int = STRETCH, chunk_bytes: int = CHUNK_BYTES, carry: tuple[str, ...] = (),
    often: int = OFTEN,
) -> DataFrame:
    """Remove each byte inside a string of `stretch` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or at an earlier byte of the same one. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal runs removed) and kept, the other bytes, for each row, and the
    columns to carry along as a struct named rest. A cut may fall inside a character. A null text is empty.
    Rows with the same doc_id remove nothing from each other. Rows without one come after all others, and
    each is a document of its own, so that one of them keeps what only they have.
    """
    if stretch < MARK_BYTES:
        raise ValueError(f"a string must have {MARK_BYTES} bytes at least")
    chunks, count = in_chunks(docs, chunk_bytes, carry)

    def send_marks(chunk: Chunk, _: list[dict]) -> Iterator[dict]:
        found, times = np.unique(marks(chunk.texts, stretch)[2], return_counts=True)
        cuts = bucket_cuts(found, MARK_BITS, count)
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            yield {"bucket": int(k), "a": pack_sorted(found[part]), "b": pack_numbers(times[part].view(np.uint64))}

    def match_marks(messages: list[dict]) -> Iterator[dict]:
        sent = [unpack_sorted(m["a"]) for m in messages]
        everywhere, which, chunks_with = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        times = np.bincount(which, np.concatenate([unpack_numbers(m["b"]) for m in messages]))
        shared = everywhere[chunks_with > 1]
        frequent = everywhere[(chunks_with > 1) & (times > often)]
        for m, own in zip(messages, sent):
            if len(hit := own[found_in(own, shared)]):
                yield {"chunk": m["chunk"], "a": pack_sorted(hit), "b": pack_sorted(hit[found_in(hit, frequent)])}

    def message(bucket: int, chunk: Chunk, offsets: np.ndarray, starts: list, counts: list, texts: list | None) -> dict:
        """Runs of starts (places in the joined texts) as documents and places there, with their bytes.

        A document is its index in the chunk; with bytes to compare, its id is sent too.
        """
        at = np.array(starts, np.int64)
        doc = np.searchsorted(offsets, at, side="right") - 1
        return {
            "bucket": bucket,
            "a": pack_numbers((doc if texts is None else np.concatenate((doc, chunk.ids[doc]))).view(np.uint64)),
            "b": pack_numbers((at - offsets[doc]).astype(np.uint64)),
            "c": pack_numbers(np.array(counts, np.uint64)),
            "d": None if texts is None else b"".join(texts),
        }

    def send_hashes(
        chunk: Chunk, data: bytes, offsets: np.ndarray, owner_of: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        """Each different stretch of these runs by its hashes; what repeats within the chunk is settled here."""
        starts = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        one, two = stretch_hashes(data, starts, stretch)
        row = np.searchsorted(offsets, starts, side="right") - 1
        order = np.lexsort((two, one))
        same = np.append(False, (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1]))
        gone = np.zeros(len(starts), bool)
        gone[repeats(order, same, row, owner_of[row])] = True
        if gone.any():
            yield message(chunk.number, chunk, offsets, starts[gone], np.ones(gone.sum(), np.int64), None)
        left = order[~gone[order]]
        cuts = bucket_cuts(one[left], 64, count)
        for k in np.flatnonzero(np.diff(cuts)):
            part = left[cuts[k] : cuts[k + 1]]
            # Buckets from `count` on compare hashes.
            yield message(count + int(k), chunk, offsets, starts[part], np.ones(len(part), np.int64), []) | {
                "c": pack_sorted(one[part]), "d": two[part].tobytes(),
            }

    def match_hashes(messages: list[dict]) -> Iterator[dict]:
        """The stretches that a smaller document has too."""
        docs_, ids = np.concatenate([unpack_numbers(m["a"]).reshape(2, -1) for m in messages], axis=1).view(np.int64)
        one = np.concatenate([unpack_sorted(m["c"]) for m in messages])
        two = np.concatenate([np.frombuffer(m["d"], np.uint64) for m in messages])
        places = np.concatenate([unpack_numbers(m["b"]) for m in messages])
        sizes = [len(m["d"]) // 8 for m in messages]
        sender = np.repeat([m["chunk"] for m in messages], sizes)
        order = np.lexsort((docs_, sender, ids, two, one))
        same = np.append(False, (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1]))
        first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        gone = np.zeros(len(order), bool)
        # Of documents without an id only the first in its bucket keeps the stretch; ids are equal otherwise.
        gone[order] = same & ((ids[order] != ids[first]) | (ids[order] == LAST))
        for m, own in zip(messages, np.split(np.arange(len(order)), np.cumsum(sizes)[:-1])):
            if len(own := own[gone[own]]):
                yield {
                    "chunk": m["chunk"], "a": pack_numbers(docs_[own].view(np.uint64)), "b": pack_numbers(places[own]),
                    "c": pack_numbers(np.ones(len(own), np.uint64)),
                }

    def send_stretches(chunk: Chunk, replies: list[dict]) -> Iterator[dict]:
        starts, counts, hashes = marks(chunk.texts, stretch)
        values, times = np.unique(hashes, return_counts=True)
        shared = [unpack_sorted(m["a"]) for m in replies] + [values[times > 1]]
        frequent = found_in(hashes, np.sort(np.concatenate([unpack_sorted(m["b"]) for m in replies] or [values[:0]])))
        chosen = np.flatnonzero(found_in(hashes, np.unique(np.concatenate(shared))) & ~frequent)
        data = b"".join(chunk.texts)
        lengths = np.fromiter(map(len, chunk.texts), np.int64, len(chunk.texts))
        offsets = np.cumsum(lengths) - lengths
        # Empty texts share their offset with the next text; the last of them is the one with bytes.
        buckets = (hashes[chosen] * np.uint64(count)) >> np.uint64(MARK_BITS)
        seen: dict[bytes, list[int]] = {}
        sent: dict[int, tuple[list, list, list]] = {}
        again: tuple[list, list] = ([], [])
        owner_of = owners(chunk.ids, np.ones(len(chunk.ids), bool))
        if frequent.any():
            yield from send_hashes(chunk, data, offsets, owner_of, starts[frequent], counts[frequent])
        row = np.searchsorted(offsets, starts[chosen], side="right") - 1
        owner = owner_of[row]
        runs = zip(starts[chosen].tolist(), counts[chosen].tolist(), buckets.tolist(), row.tolist(), owner.tolist())
        for start, number, bucket, *own in runs:
            text = data[start : start + number + stretch - 1]
            before = seen.setdefault(text, own)
            if before is not own and (before == own or before[1] != own[1]):
                again[0].append(start)
                again[1].append(number)
            else:
                for column, value in zip(sent.setdefault(bucket, ([], [], [])), (start, number, text)):
                    column.append(value)
        for bucket, columns in sent.items():
            yield message(bucket, chunk, offsets, *columns)
        if again[0]:
            yield message(chunk.number, chunk, offsets, *again, None)

    def match_stretches(messages: list[dict]) -> Iterator[dict]:
        if messages[0]["bucket"] >= count:
            yield from match_hashes(messages)
            return
        yield from ({"chunk": m["chunk"]} | {name: m[name] for name in "abc"} for m in messages if m["d"] is None)
        messages = [m for m in messages if m["d"] is not None]
        if not messages:
            return
        docs_, ids = np.concatenate([unpack_numbers(m["a"]).reshape(2, -1) for m in messages], axis=1).view(np.int64)
        places, counts = (np.concatenate([unpack_numbers(m[name]) for m in messages]).view(np.int64) for name in "bc")
        sender = np.repeat([m["chunk"] for m in messages], [len(unpack_numbers(m["b"])) for m in messages])
        joined, sizes = b"".join(m["d"] for m in messages), counts + stretch - 1
        begins = np.cumsum(sizes) - sizes
        order = np.lexsort((places, docs_, sender, ids))
        data = b"".join([joined[b : b + s] for b, s in zip(begins[order].tolist(), sizes[order].tolist())])
        docs_, ids, places, counts, sender, sizes = (x[order] for x in (docs_, ids, places, counts, sender, sizes))
        new_row = np.append(True, (docs_[1:] != docs_[:-1]) | (sender[1:] != sender[:-1]))
        row, owner = np.cumsum(new_row), owners(ids, new_row)
        run = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = (np.cumsum(sizes) - sizes)[run] + inside
        gone = np.flatnonzero(repeated_starts(data, starts, stretch, row[run], owner[run]))
        if not len(gone):
            return
        first = np.flatnonzero(np.append(True, (gone[1:] != gone[:-1] + 1) | (run[gone[1:]] != run[gone[:-1]])))
        lengths = np.diff(np.append(first, len(gone)))
        which, offset = run[gone[first]], inside[gone[first]]
        for chunk in np.unique(sender[which]):
            own = sender[which] == chunk
            yield {
                "chunk": int(chunk),
                "a": pack_numbers(docs_[which[own]].view(np.uint64)),
                "b": pack_numbers((places[which[own]] + offset[own]).view(np.uint64)),
                "c": pack_numbers(lengths[own].view(np.uint64)),
            }

    def remove(chunk: Chunk, replies: list[dict]) -> pa.Table:
        docs_, places, counts = (
            np.concatenate([unpack_numbers(m[name]) for m in replies] or [np.empty(0, np.uint64)]).view(np.int64)
            for name in "abc"
        )
        order = np.argsort(docs_, kind="stable")
        docs_, places, counts = docs_[order], places[order], counts[order]
        cuts = np.searchsorted(docs_, np.arange(len(chunk.texts) + 1))
        removed, spans, kept = [], [], []
        for text, a, b in zip(chunk.texts, cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                removed.append(0), spans.append(0), kept.append(text)
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, np.minimum(places[a:b], len(text)), 1)
            np.add.at(change, np.minimum(places[a:b] + counts[a:b] + stretch - 1, len(text)), -1)
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        sizes = np.fromiter(map(len, chunk.texts), np.int64, len(chunk.texts))
        columns = [chunk.given, sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        return pa.table(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    shared = answer(ask(chunks, None, send_marks), match_marks)
    repeated = answer(ask(chunks, shared, send_stretches), match_stretches)
    columns = dict.fromkeys(("doc_id", "n_bytes", "n_removed", "n_spans"), LongType()) | {"kept": BinaryType()}
    return conclude(chunks, repeated, remove, columns)
