"""Fingerprints of texts that stay close when a text is edited.

A random walk goes through a text's characters. At each step it notes the character it
is at and, by a draw for that step and character, stays or goes on. All texts share the
draws. After an edit two walks differ, but soon happen to be at the same character at the
same step again, and stay together until the next edit. So few edits change few of the
noted characters, whatever they did to positions.

A fingerprint keeps a few bits of the characters noted at some steps. The steps are drawn
evenly from the whole walk, and mostly the same ones for walks of similar length. Two
fingerprints are compared in full if a band of sampled digits agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import mixed

#: Digits of a fingerprint, four bits each.
DIGITS = 128
#: Two texts are compared if one of their bands of so many digits agrees.
BAND = 3
#: Draws repeat after so many steps; characters fall into so many classes.
PERIOD, CLASSES = 256, 251
#: Characters of one text that are looked at at once.
PIECE = 1 << 20
#: Fewer texts than this are walked one after the other.
FEWEST_TOGETHER = 12


def draws(count: int, seed: int) -> np.ndarray:
    """The same pseudo-random 64-bit numbers everywhere."""
    return mixed(mixed(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed))


@cache
def walk_table() -> np.ndarray:
    """Where in the period the walk is after a character of each class, from each place in the period."""
    goes_on = (draws(PERIOD * CLASSES, 1) >> np.uint64(63)).astype(bool).reshape(PERIOD, CLASSES)
    after = np.empty((PERIOD, CLASSES), np.uint8)
    for kind in range(CLASSES):
        leaves = np.flatnonzero(goes_on[:, kind])
        after[:, kind] = (leaves[np.searchsorted(leaves, np.arange(PERIOD)) % len(leaves)] + 1) % PERIOD
    return after


@cache
def walk_nodes() -> list[list]:
    """The same table as lists that lead to each other, each with its own number at the end."""
    nodes: list[list] = [[None] * CLASSES + [place] for place in range(PERIOD)]
    for place, after in enumerate(walk_table().tolist()):
        nodes[place][:CLASSES] = [nodes[k] for k in after]
    return nodes


@cache
def sampled_steps() -> np.ndarray:
    """For each digit, the steps that it is taken from as walks get longer.

    The last of them below a walk's length is a uniform draw from the walk, and stays
    the same until the length passes the next.
    """
    uniform = ((draws(DIGITS * 64, 2) >> np.uint64(11)).astype(float) + 1) / 2.0**53
    steps = np.zeros((DIGITS, 65), np.int64)
    for k, draw in enumerate(uniform.reshape(DIGITS, 64).T, 1):
        steps[:, k] = np.minimum(np.floor((steps[:, k - 1] + 1) / draw), 2.0**62)
    return steps


@cache
def class_digits() -> np.ndarray:
    return (draws(CLASSES, 3) >> np.uint64(60)).astype(np.uint8)


def classes_of(text: str) -> np.ndarray:
    """The class of each character; those of ASCII are all different."""
    return (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) % CLASSES).astype(np.uint8)


def walk(kinds: list[np.ndarray]) -> list[np.ndarray]:
    """For each text's characters, where in the period its walk is after each of them.

    Texts are walked together, a character of each at a time. The last few long ones go
    on alone.
    """
    order = sorted(range(len(kinds)), key=lambda k: -len(kinds[k]))
    sizes = np.array([len(kinds[k]) for k in order], np.int64)
    flat = np.concatenate([kinds[k] for k in order]) if order else np.empty(0, np.uint8)
    places = np.empty(len(flat), np.uint8)
    table, now = walk_table().ravel(), np.zeros(len(order), np.int64)
    starts = np.cumsum(sizes) - sizes
    at, done = starts.copy(), 0
    together = int(sizes[FEWEST_TOGETHER - 1]) if len(order) >= FEWEST_TOGETHER else 0
    for size in np.unique(np.minimum(sizes, together)).tolist():
        count = int(np.count_nonzero(sizes >= size))
        here, place = at[:count], now[:count]
        for _ in range(size - done):
            place[:] = table[place * CLASSES + flat[here]]
            places[here] = place
            here += 1
        done = size
    for k in np.flatnonzero(sizes > together).tolist():
        node = walk_nodes()[now[k]]
        for start in range(at[k], starts[k] + sizes[k], PIECE):
            passed = list(accumulate(flat[start : min(start + PIECE, starts[k] + sizes[k])].tobytes(), getitem, initial=node))
            node = passed[-1]
            places[start : start + len(passed) - 1] = np.fromiter(map(itemgetter(-1), passed[1:]), np.uint8, len(passed) - 1)
    out: list[np.ndarray] = [places[:0]] * len(order)
    for k, start, size in zip(order, starts.tolist(), sizes.tolist()):
        out[k] = places[start : start + size]
    return out


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, as hexadecimal digits; zeros for an empty one."""
    kinds = [classes_of(text) for text in texts]
    return [_digits(kind, places) for kind, places in zip(kinds, walk(kinds))]


def _digits(kinds: np.ndarray, places: np.ndarray) -> str:
    steps, digits, walked = sampled_steps(), np.zeros(DIGITS, np.uint8), 0
    for start in range(0, len(kinds), PIECE):
        held = places[start : start + PIECE]
        # A walk stays for 1 to PERIOD steps, so the difference within the period tells how many.
        before = np.concatenate((places[start - 1 : start] if start else [np.uint8(0)], held[:-1]))
        ends = np.cumsum((held - before - np.uint8(1)).astype(np.int64) + 1) + walked
        latest = steps[np.arange(DIGITS), (steps < ends[-1]).sum(axis=1) - 1]
        here = latest >= walked
        digits[here] = class_digits()[kinds[start + np.searchsorted(ends, latest[here], side="right")]]
        walked = int(ends[-1])
    return (digits[0::2] << 4 | digits[1::2]).astype(np.uint8).tobytes().hex()


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """The table with a fingerprint of one of its text columns; a null text is empty."""

    @F.arrow_udf("string")
    def of_texts(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            yield pa.array(fingerprints([text or "" for text in batch.to_pylist()]), pa.string())

    return texts.withColumn(name, of_texts(F.col(text).cast("string")))


def likeness(left: Column, right: Column) -> Column:
    """The share of digits that two fingerprints have in common, 0 if none of their bands agrees."""
    same = lambda size: lambda at: F.substr(left, at, F.lit(size)) == F.substr(right, at, F.lit(size))
    bands = F.sequence(F.lit(1), F.lit(DIGITS - BAND + 1), F.lit(BAND))
    share = F.size(F.filter(F.sequence(F.lit(1), F.lit(DIGITS)), same(1))) / DIGITS
    return F.when(F.exists(bands, same(BAND)), share).otherwise(F.lit(0.0))
