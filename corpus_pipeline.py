"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from encore.llm import classifier, decontamination, packing, simhash, suffixes
from encore.llm.files import stored
from encore.llm.labels import held_out, labelled_sample
from encore.llm.statistics import text_statistics

#: Documents that are less likely than this to be of good quality are rejected.
LEAST_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; all, if there are no good and bad examples to learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    values, found = labelled_sample(docs, labels, "quality", usable=~held_out())
    if len(set(found)) < 2:
        return docs
    model = classifier.fit_rules(spark, values, found)
    return text_statistics(docs, with_rows=True).where(model.score() >= LEAST_QUALITY).select("row.*")


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; those without an id come last."""
    return simhash.without_near_duplicates(docs)


def whole_characters(data: Column) -> Column:
    """Bytes as text, without those that a cut inside a character left."""
    # Spark puts the replacement character in their place, so one that the text has itself is written otherwise meanwhile.
    text, mark, own = data.cast("string"), "\x01", "\ufffd"
    for old, new in ((mark, f"{mark}a"), (own, f"{mark}b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in ((own, ""), (f"{mark}b", own), (f"{mark}a", mark)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without byte strings that stand earlier in the corpus; those left without a word go."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    kept = suffixes.remove_repeated_bytes(docs, carry=others)
    text = F.when(F.col("n_removed") > 0, whole_characters(F.col("kept"))).otherwise(F.col("kept").cast("string"))
    cut = kept.select("doc_id", "n_removed", text.alias("text"), "rest")
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    made = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[made.get(name, F.col("rest").getField(name)).alias(name) for name in docs.columns])


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", different_documents),
    ("repeated byte string removal", unrepeated_texts),
    ("benchmark decontamination", unleaked_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
