"""The operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm import classifier, decontamination, infilling, licenses, packing, passages, rules, sharding, simhash, suffixes, warc
from encore.llm.labels import held_out, labelled_sample
from encore.llm.statistics import text_statistics
from encore.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in web archives, equal ones once, and read the archives back."""
    files = warc.write_archives(warc.page_records(table(spark, folder, "pages")), scratch_path(spark, "archives"))
    page = lambda column: F.try_element_at(F.split(column, ":"), F.lit(3)).cast("long")
    return warc.read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay under fixed limits and under a decision list learned from the quality labels."""
    documents = table(spark, folder, "documents")
    learned = rules.learn_rules(*labelled_sample(documents, table(spark, folder, "labels"), "quality"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keeps(learned)).alias("kept"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the labels that aren't held out."""
    documents = table(spark, folder, "documents")
    sample = labelled_sample(documents, table(spark, folder, "labels"), "quality", usable=~held_out())
    model = classifier.fit_rules(spark, *sample)
    return text_statistics(documents).select("doc_id", held_out().alias("held_out"), model.score().alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the output and of the restored text."""
    return infilling.fill_in_middle_digests(infilling.store_frames(table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item, and of which items."""
    leaks = decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return licenses.license_scan(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt to 24 shards of nearly equal size."""
    dealt = sharding.shard_documents(table(spark, folder, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of 13 words or more that an earlier document has."""
    kept = passages.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without strings of 100 bytes or more that stand earlier in the corpus."""
    kept = suffixes.remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
