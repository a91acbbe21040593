"""The stages of the corpus pipeline on small tables made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

DRAW = random.Random(11)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(3, 8))) for _ in range(500)]


def sentence(count: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=count))


SHARED, LEAKED = sentence(60), sentence(12)
COPIED, CUT = sentence(80), sentence(50)
TEXTS = [
    (1, COPIED), (2, COPIED), (2, COPIED), (3, None), (4, ""),
    (5, f"{sentence(40)} {SHARED} \ufffd\x01a"), (6, f"{CUT} \ufffd\x01b {SHARED}"), (7, f"{sentence(30)} {LEAKED}"), (None, sentence(45)),
]


@pytest.fixture()
def folder(spark, tmp_root):
    def write(labels):
        path = os.path.join(tmp_root, f"tables-{len(labels)}")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
        spark.createDataFrame([("item", LEAKED)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
        return path

    return write


@pytest.mark.parametrize("extra", [[], ["kept_id", "rest", "n_removed", "row", "n_chars"]])
def test_stages_keep_what_is_clean(spark, folder, extra):
    """Without labels all documents are judged good; columns may have any name or be missing."""
    path = folder([])
    docs = spark.createDataFrame([(*row, *[5] * len(extra)) for row in TEXTS], ", ".join(["doc_id long", "text string", *[f"{name} long" for name in extra]]))
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == ["doc_id", "text", *extra]
    found = {row.doc_id: row.text for row in docs.collect()}
    # One of the copies and one of the texts without words stay; of the shared passage the later one goes.
    assert set(found) == {1, 3, 5, 6, None}
    assert found[1] == COPIED and found[5] == TEXTS[5][1]
    assert found[6].startswith(f"{CUT} \ufffd\x01b") and len(found[6]) < len(CUT) + 10
    packed = pipeline.training_sequences(spark, docs, path)
    assert {row.doc_id for row in packed.collect()} == set(found)


def test_one_kind_of_label_rejects_nothing(spark, folder):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    assert pipeline.good_documents(spark, docs, folder([(k, 0) for k in range(1, 8)])).count() == len(TEXTS)


def test_no_documents(spark, folder):
    docs, path = spark.createDataFrame([], "doc_id long, text string"), folder([(1, 1)])
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, path)
    assert docs.count() == 0
