"""Counts over whole texts that quality rules and classifiers are learned from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.llm.words import SEPARATORS, Words, covered, mixed, texts_of

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

#: What is counted in each text, beside its words.
COUNTS = (
    "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks",
    "n_ends", "n_distinct_words",
)


def _flags(chosen: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chosen)).astype(np.uint8)


_BYTES = bytes(range(256))
#: Per count of characters, the bytes that count. Letters outside ASCII count by their first byte.
_CLASSES = {
    "word_chars": _flags(bytes(b for b in _BYTES if b not in SEPARATORS and b & 0xC0 != 0x80)),
    "n_symbols": _flags(SYMBOLS),
    "n_lines": _flags(b"\n"),
    "n_upper": _flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _flags(b"0123456789"),
    "n_marks": _flags(b"!?"),
    "n_ends": _flags(b".,;:"),
}


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def count_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Each count for each text."""
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    out = {"n_words": words.counts}
    for name, flags in _CLASSES.items():
        # Texts are joined by spaces, which no class counts, so each sum is that of one text.
        out[name] = np.add.reduceat(flags[data], words.text_starts, dtype=np.int64)
    out["n_lines"] = out["n_lines"] + 1
    out["n_dup_lines"] = np.array([repeated_lines(text) for text in texts], np.int64)
    hashes = words.hashes()
    salt = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))
    at, windows = words.windows(hashes, REPEAT_WINDOW)
    windows ^= salt[words.doc[at]]
    order = np.sort(windows)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
        hit = covered(at[found], REPEAT_WINDOW, len(words))
    else:
        hit = np.zeros(len(words), bool)
    out["n_repeat_words"] = np.bincount(words.doc[hit], minlength=len(texts))
    salted = hashes ^ salt[words.doc]
    order = np.argsort(salted)
    new = np.ones(len(order), bool)
    new[1:] = salted[order[1:]] != salted[order[:-1]]
    out["n_distinct_words"] = np.bincount(words.doc[order[new]], minlength=len(texts))
    return out


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Runs of rows whose texts together are of bounded size."""
    low, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > SLICE_BYTES:
            yield low, k
            low, held = k, 0
        held += len(text) + 1
    if low < len(texts):
        yield low, len(texts)


def text_statistics(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Counts over each document's whole text (doc_id, n_words and COUNTS).

    A null text counts as empty; repeated rows are counted each. Other columns are dropped, unless
    `with_rows` asks for the whole row as a struct named row, in place of doc_id.
    """
    key = StructField("row", docs.schema) if with_rows else StructField("doc_id", LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for low, high in slices(texts):
                found = count_texts(texts[low:high])
                columns = [pa.array(found[name].astype(np.int64)) for name in ("n_words", *COUNTS)]
                yield pa.record_batch([batch.column(0)[low:high], *columns], [key.name, "n_words", *COUNTS])

    schema = StructType([key] + [StructField(name, LongType()) for name in ("n_words", *COUNTS)])
    first = F.struct("*").alias("row") if with_rows else F.col("doc_id").cast("long")
    return docs.select(first, F.col("text").cast("string")).mapInArrow(count, schema)


#: Features that don't depend on a text's length: a count, and the count that it is divided by.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "ends_per_word": ("n_ends", "n_words"),
}


def feature(name: str) -> Column:
    """A feature over the columns of `text_statistics`; 0 for a text without words."""
    count, of = FEATURES[name]
    return F.col(count).cast("double") if of is None else F.col(count) / F.greatest(F.col(of), F.lit(1))
