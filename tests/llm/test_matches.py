import random
import string

from corpus import frame, made_up_texts
from pyspark.sql import functions as F

from encore.llm import decontamination, licenses
from encore.llm.grams import words as words_of
from encore.llm.license_texts import BSD_2_CLAUSE, MIT


def plain_words(text):
    lowered = (text or "").translate({ord(c): c.lower() for c in string.ascii_uppercase})
    return "".join(c if c.isdigit() and c.isascii() or "a" <= c <= "z" or ord(c) > 127 else " " for c in lowered).split(" ")


def test_words(spark):
    texts = ["", None, "A-b  c3\n", "ÉTÉ Straße x İ", "...", "x"]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select("k", words_of("text")).collect()
    assert {k: own for k, own in found} == {k: [w for w in plain_words(t) if w] for k, t in enumerate(texts)}


def test_leaks_are_all_found_and_only_leaking_documents_go(spark):
    rows = made_up_texts(40, seed=8)
    long = [text for _, text in rows if text and len(text.split()) > 60]
    items = [("b", " ".join(long[0].split()[5:30])), ("a", long[1].upper()), ("c", long[2].split()[3]), ("d", None), ("e", "no such words here"), (None, " ".join(long[0].split()[10:25]))]
    grams = {}
    for item, text in items:
        own = [w for w in plain_words(text) if w]
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            grams.setdefault(tuple(own[k : k + size]), set()).add(item)
    expected = {}
    for doc_id, text in rows:
        own, hit, found = [w for w in plain_words(text) if w], set(), set()
        for gram, names in grams.items():
            for k in range(len(own) - len(gram) + 1):
                if own[k] == gram[0] and tuple(own[k : k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    found |= names
        expected[doc_id] = len(own), len(hit), sorted(found - {None})
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = frame(spark, rows)
    found = {row.doc_id: (row.n_words, row.n_hit, row.items) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == expected
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {k for k, (_, hit, _) in expected.items() if not hit}


def test_an_empty_benchmark_finds_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    docs = frame(spark, [(1, "a " * 30), (1, "b"), (None, None)])
    assert sorted(row.n_hit for row in decontamination.find_leaks(docs, benchmark).collect()) == [0, 0, 0]
    assert decontamination.without_leaks(docs, benchmark).count() == 3
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_license_names_and_reworded_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any natural person obtaining a copy of this software"
    rows = [(1, "CC-BY cc by\ncc x by MIT License"), (2, notice), (3, None), (4, "gnu general public " * 3), (5, "x " * 3000 + "the Apache license"), (None, "mit license")]
    found = {row.doc_id: row for row in licenses.license_scan(frame(spark, rows)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 7, "cc-by,mit")
    assert (found[2].n_base, found[2].base_labels, found[2].labels) == (0, "", "mit") and 0.8 <= found[2].score < 1
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels, found[3].score) == (0, 0, None, "", 0)
    assert (found[4].n_base, found[5].first_word, found[None].labels) == (0, 3001, "mit")
    assert licenses.license_scan(frame(spark, [])).agg(F.count("*")).first()[0] == 0


def test_licenses_are_those_of_each_rows_own_text(spark):
    rows = [(None, "mit license"), (None, "x mit"), (None, "apache license x mit license"), (7, "cc by"), (7, "no mention"), (7, "cc by")]
    found = licenses.license_scan(frame(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_base, row.first_word, row.last_word, row.labels) for row in found if row.n_base) == [
        (0, 2, 1, 0, 0, "mit"), (0, 5, 2, 0, 3, "apache,mit"), (7, 2, 1, 0, 0, "cc-by"), (7, 2, 1, 0, 0, "cc-by"),
    ]
    assert sorted((row.doc_id or 0, row.score) for row in found if not row.n_base) == [(0, 0), (7, 0)]


def test_runs_are_gathered_for_each_text(spark):
    item = " ".join(f"w{k}" for k in range(10))
    docs = frame(spark, [(None, f"{k} {item}") for k in range(20)] + [(3, item), (3, f"{item} {item}"), (None, "clean")])
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = decontamination.found_runs(docs, decontamination.benchmark_grams(benchmark)).collect()
    assert sorted(len(row.found) for row in found) == [1] * 21 + [2]
    assert sorted(row.n_hit for row in decontamination.find_leaks(docs, benchmark).collect()) == [0] + [10] * 21 + [20]
    assert decontamination.without_leaks(docs, benchmark).count() == 1


def test_items_of_all_lengths_are_found_in_one_pass_over_the_documents(spark):
    text = " ".join(f"w{k}" for k in range(40))
    own = text.split()
    docs = frame(spark, [(1, text), (2, " ".join(own[3:6])), (3, "w1 w3"), (4, "")])
    items = [("three", own[3:6]), ("seven", own[8:15]), ("twelve", own[20:32]), ("none", ["w1", "w3", "w5"])]
    benchmark = spark.createDataFrame([(name, " ".join(run)) for name, run in items], "item_id string, text string")
    found = {row.doc_id: (row.n_hit, row.items) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: (22, ["seven", "three", "twelve"]), 2: (3, ["three"]), 3: (0, []), 4: (0, [])}

    def leaves(some):
        runs = decontamination.found_runs(docs, decontamination.benchmark_grams(some))
        return runs._jdf.queryExecution().optimizedPlan().collectLeaves().size()

    assert leaves(benchmark) == leaves(benchmark.where("item_id = 'three'"))


def test_exact_names_match_a_plain_search(spark):
    draw = random.Random(5)
    vocabulary = "gnu general public license apache cc by mit x".split()
    rows = [(k, " ".join(draw.choices(vocabulary, k=draw.randint(0, 400)))) for k in range(60)]
    found = {row.doc_id: row for row in licenses.license_scan(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        own, places = text.split(), []
        for label, phrase in licenses.PHRASES:
            size = len(phrase.split())
            places += [(k, label) for k in range(len(own)) if own[k : k + size] == phrase.split()]
        row, starts = found[doc_id], [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_whole_license_texts(spark):
    changed = MIT.replace("free of charge", "without any charge at all").replace("publish, distribute, ", "")
    half = " ".join(MIT.split()[:80])
    rows = [(1, f"int main\n{MIT} return 0"), (2, changed), (3, half), (4, BSD_2_CLAUSE), (5, "x " * 70)]
    found = {row.doc_id: row.labels.split(",") for row in licenses.license_scan(frame(spark, rows)).collect()}
    assert found == {1: ["mit", "mit-text"], 2: ["mit-text"], 3: ["mit"], 4: ["bsd", "bsd-2-clause-text"], 5: [""]}
    exact = licenses.license_mentions(frame(spark, rows), [("whole", MIT, True)]).collect()
    assert [(row.doc_id, row.first_word, row.alike) for row in exact] == [(1, 2, 1.0)]
