import os
from collections import defaultdict

import numpy as np
import pytest
from corpus import frame, made_up_texts
from hypothesis import given, strategies as st

from encore.llm import packing
from encore.llm.tokens import PieceEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(VOCABULARY)


@given(text=st.text() | st.text("aBcÉß'sltre 09.,!?\n<|>"))
def test_ids_are_those_of_the_library(encoder, text):
    ids = np.frombuffer(encoder.encode(text.encode("utf-8", "replace")), "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False).ids


def test_special_tokens_and_letters_beyond_latin(encoder):
    for text in ("a<|endoftext|>b", "<|ENDOFTEXT|>", "ΑΣ ΑΣΑ “quoted” 日本語", "x\x1cy\xa0z", "It's I'LL don't"):
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_place_and_little_is_padded(spark, encoder):
    rows = made_up_texts(80) + [(1, "again"), (1, "again"), (None, "no id")]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(frame(spark, rows), VOCABULARY).collect():
        assert len(row.tokens) == 4 * row.length > 0
        pieces[row.doc_id].append((row.start, bytes(row.tokens), row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in rows:
        expected = encoder.encode((text or "").encode()) + (1).to_bytes(4, "little")
        own = sorted(pieces[doc_id])
        if doc_id == 1:
            assert sum(len(tokens) for _, tokens, _ in own) == 2 * len(expected)
            continue
        assert b"".join(tokens for _, tokens, _ in own) == expected
        assert {total for _, _, total in own} == {len(expected) // 4}
    padding = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        total, padding = total + end, padding + (0 if end & (end - 1) == 0 else 2048 - end)
    assert padding < 0.01 * total


def test_pieces_of_a_class_fit():
    for length in range(1, 5000):
        sizes = packing.piece_lengths(length)
        assert sum(sizes) == length and all(0 < size <= 2048 for size in sizes)


def test_an_empty_table_gives_no_rows(spark):
    assert packing.pack_documents(frame(spark, []), VOCABULARY).count() == 0
