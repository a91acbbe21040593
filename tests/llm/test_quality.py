import random
from collections import Counter

import numpy as np
from corpus import frame, made_up_texts, words
from pyspark.sql import functions as F

from encore.llm import classifier, rules
from encore.llm.labels import labelled_sample
from encore.llm.statistics import text_statistics


def test_counts_over_whole_texts(spark):
    rows = made_up_texts(50) + [(1, "a b\na b\n\n a b\n#x $5%\n|<>&*"), (2, "one two three four five six seven eight " * 2)]
    found = {row.doc_id: row for row in text_statistics(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        own, text = words(text), text or ""
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        times = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if times[w] > 1 for i in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert (row.n_dup_lines, row.n_distinct_words) == (len(lines) - len(set(lines)), len(set(own)))


def labelled_texts(count: int) -> tuple[list, list]:
    """Made-up prose, every third text spoilt by symbols or capitals and labelled 0."""
    draw = random.Random(4)
    texts, labels = [], []
    for k in range(count):
        own = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 200))]
        if k % 6 == 0:
            own = [w + "###" for w in own]
        if k % 6 == 3:
            own = [w.upper() + "!!" for w in own]
        texts.append((k, " ".join(own)))
        labels.append((k, int(k % 3 != 0), "x"))
    return texts, labels


def test_rules_and_scores_tell_unseen_texts_apart(spark):
    texts, labels = labelled_texts(600)
    docs = frame(spark, texts)
    known = spark.createDataFrame([row for row in labels if row[0] < 400], "doc_id long, quality int, text string")
    sample = labelled_sample(docs, known, "quality")
    learned, model = rules.learn_rules(*sample), classifier.fit_rules(spark, *sample)
    assert learned and model.rules
    found = text_statistics(docs.where("doc_id >= 400")).select("doc_id", rules.keeps(learned).alias("kept"), model.score().alias("score"))
    for row in found.collect():
        assert row.kept == (row.doc_id % 3 != 0)
        assert (row.score >= 0.7) == (row.doc_id % 3 != 0)


def test_without_labels_all_stay(spark):
    docs = frame(spark, [(1, "a b"), (2, None)])
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    sample = labelled_sample(docs, none, "quality")
    found = text_statistics(docs).select(rules.keeps(rules.learn_rules(*sample)), classifier.fit_rules(spark, *sample).score())
    assert [tuple(row) for row in found.collect()] == [(True, 0.5)] * 2
    one = np.ones(5, int)
    assert classifier.fit_rules(spark, np.zeros((5, 11)), one).rules == ()
    assert text_statistics(frame(spark, [])).agg(F.count("*")).first()[0] == 0
