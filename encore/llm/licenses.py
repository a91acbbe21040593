"""License mentions in texts, found by voting on diagonals.

Every short run of words of a text is joined to the places where license templates have that run, by hash and
then word by word. Runs of one mention share a diagonal: the place in the text less the place in the template.
A diagonal on which all of a template's runs meet is an exact mention; neighbouring diagonals together show a
mention with words added or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from encore.llm.grams import runs_of_words, words
from encore.llm.license_texts import TEXTS

#: Label and words of license names, which count wherever their words stand consecutively.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Label and opening words of license notices, which may be slightly reworded.
NOTICES = [
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
]
#: Templates of more words than LONG are whole texts. They are found by longer runs, as any text has many of their pairs.
LONG, GRAM_WORDS, LONG_GRAM_WORDS = 64, 2, 5
#: Share of a notice's or text's runs that must be found.
ALIKE = 0.8
#: Words that may be added or missing between two parts of one mention; in whole texts a twentieth of them.
DRIFT = 2


def template_grams(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """Each run of words of each template and its place there.

    A template is a label, its words, two or more, and whether it must occur exactly.
    """
    if any(len(text.split()) < GRAM_WORDS for _, text, _ in templates):
        raise ValueError("a license template must have two words or more")
    rows = [(k, label, text, exact) for k, (label, text, exact) in enumerate(templates)]
    held = spark.createDataFrame(rows, "template int, label string, text string, exact boolean")
    held = held.select("template", "label", "exact", words("text").alias("words"), F.size(words("text")).alias("length"))
    kinds = [(held.where(F.col("length") <= LONG), GRAM_WORDS), (held.where(F.col("length") > LONG), LONG_GRAM_WORDS)]
    short, long = (runs_of_words(some.withColumn("runs", F.col("length") - size + 1), "words", [size]) for some, size in kinds)
    drift = F.when(F.col("exact"), 0).otherwise(F.greatest(F.lit(DRIFT), (F.col("length") / 20).cast("int")))
    return short.unionByName(long).select(
        "template", "label", "exact", "runs", drift.alias("drift"), F.col("start").alias("place"), "gram", F.col("run").alias("own_run")
    )


def license_mentions(docs: DataFrame, templates: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """Every license mention: doc_id, text_hash, label, exact, first_word (its place in the text) and alike (share of runs).

    Null texts have none. Every text is searched alone, also if rows share a doc_id or have none; rows with
    the same doc_id and text (told apart by text_hash) have their mentions once.
    """
    if templates is None:
        templates = [(*phrase, True) for phrase in PHRASES] + [(*notice, False) for notice in NOTICES + TEXTS]
    sizes = sorted({GRAM_WORDS if len(text.split()) <= LONG else LONG_GRAM_WORDS for _, text, _ in templates} | {GRAM_WORDS})
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("doc_words"))
    # The templates are the few texts given above or by the caller. Equal hashes count if the words are equal too.
    held = F.broadcast(template_grams(docs.sparkSession, templates).withColumnRenamed("gram", "own_gram"))
    runs = runs_of_words(texts, "doc_words", sizes)
    hits = runs.join(held, (F.col("gram") == F.col("own_gram")) & (F.col("run") == F.col("own_run")))

    # Places found are kept as bits, 64 in a row.
    kind = ["doc_id", "text_hash", "template", "label", "exact", "runs", "drift"]
    diagonals = hits.groupBy(*kind, (F.col("start") - F.col("place")).alias("diagonal"), F.expr("place div 64").alias("part")).agg(
        F.expr("bit_or(shiftleft(1L, place % 64))").alias("seen"), F.min("start").alias("first")
    )
    in_order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("drift")
    merged = diagonals.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    merged = merged.withColumn("mention", F.sum("begins").over(in_order))
    parts = merged.groupBy(*kind, "mention", "part").agg(F.expr("bit_or(seen)").alias("seen"), F.min("first").alias("first"))
    found = parts.groupBy(*kind, "mention").agg(F.sum(F.bit_count("seen")).alias("found"), F.min("first").alias("first_word"))
    alike = F.col("found") / F.col("runs")
    wanted = F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(ALIKE))
    return found.where(alike >= wanted).select(
        "doc_id", "text_hash", "label", "exact", F.col("first_word").cast("long"), alike.alias("alike")
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """The license mentions of each document, one row for each row of the table.

    n_base, first_word, last_word and base_labels are of exact license names; labels also has those of
    notices and whole license texts, and score is the highest share of a template's runs found (0 without a mention).
    """
    name = F.when(F.col("exact"), F.col("label"))
    place = F.when(F.col("exact"), F.col("first_word"))
    mentions = license_mentions(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.sort_array(F.collect_set(name)).alias("base_labels"), F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("alike").alias("score"),
    )
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words("text")).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    joined = counts.join(mentions, same, "left")
    listed = lambda column: F.coalesce(F.array_join(column, ","), F.lit("")).alias(column)
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        listed("base_labels"), listed("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
