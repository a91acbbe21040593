import random

import numpy as np
import pytest
from corpus import frame, made_up_texts, words
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from encore.llm import chunks, passages, suffixes


@pytest.mark.parametrize("chunk_bytes", [5_000, 1 << 22])
def test_passages_of_earlier_documents_go(spark, chunk_bytes):
    rows, seen, expected = made_up_texts(), {}, {}
    for doc_id, text in rows:
        own, gone = words(text), set()
        for k in range(len(own) - 12):
            if seen.setdefault(tuple(own[k : k + 13]), doc_id) < doc_id:
                gone.update(range(k, k + 13))
        expected[doc_id] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    found = passages.remove_repeats(frame(spark, rows), chunk_bytes=chunk_bytes).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.text) for row in found} == expected


@pytest.mark.parametrize("chunk_bytes, often", [(5_000, 10_000), (5_000, 3), (1 << 22, 10_000)])
def test_earlier_byte_strings_go(spark, chunk_bytes, often):
    rows, seen, expected = made_up_texts(seed=5), set(), {}
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        expected[doc_id] = len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)
    found = suffixes.remove_repeated_bytes(frame(spark, rows), chunk_bytes=chunk_bytes, carry=("source",), often=often).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in found} == expected
    assert {row.rest.source for row in found} == {"a"}


def test_rows_without_an_id_come_last_and_repeated_ids_keep_their_text(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(None, text), (5, text), (5, text), (9, text)]
    found = passages.remove_repeats(frame(spark, rows)).collect()
    assert sorted((row.doc_id or 99, row.n_removed) for row in found) == [(5, 0), (5, 0), (9, 40), (99, 40)]
    found = suffixes.remove_repeated_bytes(frame(spark, rows)).collect()
    assert [row.n_removed > 0 for row in found if row.doc_id in (None, 9)] == [True, True]


@pytest.mark.parametrize("chunk_bytes, often", [(300, 10_000), (300, 1), (1 << 22, 10_000)])
def test_byte_strings_are_cut_from_the_rows_that_repeat_them(spark, chunk_bytes, often):
    shared, other, lone = (" ".join(f"{name}{k}" for k in range(40)) for name in ("shared", "other", "lone"))
    rows = [(5, shared), (5, shared), (5, f"{shared}+{shared}"), (9, shared), (None, f"{shared}!"), (None, lone), (None, other), (None, other)]
    found = suffixes.remove_repeated_bytes(frame(spark, rows), chunk_bytes=chunk_bytes, often=often).collect()
    kept = [(row.doc_id or 99, bytes(row.kept).decode()) for row in found]
    assert sorted(kept) == sorted([(5, shared), (5, shared), (5, f"{shared}+"), (9, ""), (99, "!"), (99, lone), (99, other), (99, "")])


def test_a_phrase_in_very_many_documents_fills_no_bucket(spark, monkeypatch):
    """The texts around the phrase differ, so that nothing is repeated and no bucket needs all of them."""
    draw = random.Random(4)
    other = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=120))
    rows = [(k, f"{other()} the phrase that all of these documents have in common and more {other()}") for k in range(600)]
    answer = suffixes.answer

    def watched(messages, reply):
        largest.append(messages.groupBy("bucket").agg(F.sum(F.octet_length("d")).alias("held")).agg(F.max("held")).first()[0] or 0)
        return answer(messages, reply)

    largest = []
    monkeypatch.setattr(suffixes, "answer", watched)
    found = suffixes.remove_repeated_bytes(frame(spark, rows), chunk_bytes=10_000, often=20).collect()
    assert sum(row.n_removed for row in found) == 0
    assert max(largest) < 30_000


def test_an_empty_table_gives_no_rows(spark):
    assert passages.remove_repeats(frame(spark, [])).count() == 0
    assert suffixes.remove_repeated_bytes(frame(spark, [])).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_numbers_come_back(values):
    array = np.array(values, np.uint64)
    assert chunks.unpack_numbers(chunks.pack_numbers(array)).tolist() == values
    assert chunks.unpack_sorted(chunks.pack_sorted(np.sort(array))).tolist() == sorted(values)


@settings(max_examples=50, deadline=None)
@given(st.text("ab", min_size=20, max_size=200), st.sampled_from([16, 17, 20]))
def test_repeated_starts(text, stretch):
    data, seen, expected = text.encode(), set(), []
    starts = range(len(data) - stretch + 1)
    for k in starts:
        expected.append(data[k : k + stretch] in seen)
        seen.add(data[k : k + stretch])
    assert suffixes.repeated_starts(data, np.array(starts, np.int64), stretch).tolist() == expected
