"""Fill-in-the-middle outputs against a plain version on whole texts."""

import hashlib
import re

import pytest

import corpus
from encore.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """Form, sizes and output, from the definition."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("frame_bytes", [infilling.FRAME_BYTES, 64])
def test_outputs_equal_those_made_from_whole_texts(spark, monkeypatch, frame_bytes):
    monkeypatch.setattr(infilling, "FRAME_BYTES", frame_bytes)
    rows = corpus.made_up_texts(150) + [(5000, "a <P> b"), (5001, "<S"), (5003, " \n "), (5004, "x" * 100_000 + " y")]
    # In this process the setting above holds; in Spark's workers the tests below use the usual size.
    for doc_id, text in rows:
        data = (text or "").encode()
        made = infilling.Rearranged(doc_id, bool(re.search(b"<[PSM]>", data)), infilling.frames_of(data), 42)
        n, form, prefix, middle, output = plainly(doc_id, text)
        assert made.row() == {"n": n, "form": form, "prefix_chars": prefix, "middle_chars": middle}
        assert b"".join(made.pieces()).decode() == output
        assert b"".join(infilling.restored(made, form)) == data


def test_a_table(spark):
    rows = corpus.made_up_texts(80)
    store = infilling.store_frames(corpus.frame(spark, [*rows, rows[7]])).cache()
    outputs = {row.doc_id: tuple(row)[1:] for row in infilling.fill_in_middle(store).collect()}
    assert outputs == {doc_id: plainly(doc_id, text) for doc_id, text in rows}
    digests = infilling.fill_in_middle_digests(store).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    assert len(digests) == len(rows) + 1
    for row in digests:
        assert row.output_sha256 == hashlib.sha256(outputs[row.doc_id][-1].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
    no_id = infilling.fill_in_middle(infilling.store_frames(corpus.frame(spark, [(None, "a b c d")] * 2))).collect()
    assert len(set(no_id)) == 1 and infilling.fill_in_middle(store.limit(0)).count() == 0


def test_marks_across_pieces():
    pieces = [b"<", b"P>ab", b"c<", b"S", b">", b"d<M>", b"", b"e"]
    assert b"".join(infilling.restored(pieces, "psm")) == b"abced"
