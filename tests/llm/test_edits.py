"""Walks against a plain version, and fingerprints of edited texts."""

import random

from pyspark.sql import functions as F

import corpus
from encore.llm import edits


def plainly(text: str) -> list[int]:
    """The class of the character noted at each step, one step after the other."""
    goes_on = edits.draws(edits.PERIOD * edits.CLASSES, 1) >> 63
    noted, step = [], 0
    for kind in (ord(char) % edits.CLASSES for char in text):
        while True:
            noted.append(kind)
            step += 1
            if goes_on[(step - 1) % edits.PERIOD * edits.CLASSES + kind]:
                break
    return noted


def test_fingerprints_sample_the_walk(monkeypatch):
    texts = [text or "" for _, text in corpus.made_up_texts(40) if len(text or "") < 5000] + ["𝄞 x\ud800"]
    want = []
    for text in texts:
        noted = plainly(text)
        steps = [max((s for s in row if s < len(noted)), default=0) for row in edits.sampled_steps().tolist()]
        want.append("".join(f"{edits.class_digits()[noted[s]]:x}" for s in steps) if text else "0" * edits.DIGITS)
    assert edits.fingerprints(texts) == want
    assert [edits.fingerprints([text])[0] for text in texts] == want
    monkeypatch.setattr(edits, "PIECE", 100)
    assert edits.fingerprints(texts) == want


def test_edited_texts_stay_close(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    rows = []
    for k in range(60):
        text, other = (" ".join(draw.choices(vocabulary, k=400)) for _ in range(2))
        at = draw.randrange(len(text))
        rows.append((k, text, text[:at] + "xyz" + text[at + 1 :], other))
    rows += [(100, None, "", "a"), (101, "é", "é", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    for name in ("text", "edited", "other"):
        table = edits.with_fingerprint(table, name, f"{name}_print")
    near, far = (edits.likeness(F.col("text_print"), F.col(f"{name}_print")).alias(name) for name in ("edited", "other"))
    found = {row.doc_id: row for row in table.select("doc_id", near, far).collect()}
    close = [found[k].edited for k in range(60)]
    assert sorted(close)[6] > 0.7 and sum(close) / 60 > 0.9
    assert max(found[k].other for k in range(60)) < 0.45
    assert found[100].edited == found[101].edited == 1.0
