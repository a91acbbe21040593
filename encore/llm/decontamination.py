"""Benchmark passages in training documents, found by runs of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.files import stored
from encore.llm.grams import runs_of_words, words

GRAM_WORDS = 10
#: A benchmark of at most this many different runs is broadcast, about 100 bytes each; a larger one is shuffled.
BROADCAST_GRAMS = 500_000


def benchmark_grams(benchmark: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """Every run of `size` words of each item (item_id, gram_words, gram).

    An item with fewer words is one run of its own; one without words has none.
    """
    items = benchmark.select("item_id", words("text").alias("item_words")).where(F.size("item_words") > 0)
    length = F.least(F.size("item_words"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("item_words") - length + 1))
    runs = items.select("item_id", "item_words", length.alias("length"), starts.alias("at"))
    runs = runs.select("item_id", F.slice("item_words", F.col("at"), F.col("length")).alias("gram_words"))
    return runs.distinct().withColumn("gram", F.xxhash64("gram_words"))


def _covered(hits: Column) -> Column:
    """How many words the runs cover, which are in order of their starts."""
    step = lambda seen, hit: F.struct(
        F.greatest(seen["end"], hit["start"] + F.size(hit["gram_words"])).alias("end"),
        (seen["words"] + F.greatest(F.lit(0), hit["start"] + F.size(hit["gram_words"]) - F.greatest(seen["end"], hit["start"]))).alias("words"),
    )
    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda seen: seen["words"])


def found_runs(docs: DataFrame, grams: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """The runs whose hashes the benchmark has too, gathered for each text (hit_id, hit_hash, found).

    A text is told by its doc_id and hash, so rows that share an id or have none don't pile up in one array.
    """
    lengths = [(row.n, row.grams) for row in
               grams.groupBy(F.size("gram_words").alias("n")).agg(F.count_distinct("gram").alias("grams")).collect()]
    keys = grams.select("gram", "gram_words").distinct()
    if sum(count for _, count in lengths) <= BROADCAST_GRAMS:
        keys = F.broadcast(keys)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("doc_words"))
    runs = runs_of_words(texts, "doc_words", sorted(n for n, _ in lengths) or [size]).drop("run")
    found = runs.join(keys, "gram")
    return found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "gram_words", "gram"))).alias("found")
    )


def _judged(docs: DataFrame, grams: DataFrame, size: int) -> DataFrame:
    """Each document as a struct named row, with its text's hash and words and the runs (hits) that the benchmark has too."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("own_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    judged = rows.join(found_runs(docs, grams, size), same, "left")
    judged = judged.select("row", "text_hash", "found", words("row.text").alias("doc_words"))
    real = F.filter("found", lambda hit: F.slice(
        "doc_words", hit["start"] + 1, F.size(hit["gram_words"])) == hit["gram_words"])
    return judged.select("row", "text_hash", "doc_words", real.alias("hits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """The documents, with all their columns, that share no run of `size` words with a benchmark item."""
    judged = _judged(docs, benchmark_grams(benchmark, size), size)
    return judged.where(F.coalesce(F.size("hits"), F.lit(0)) <= 0).select("row.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """The benchmark passages in each document.

    Returns a row for each document: doc_id; n_words; hits, the start and words of every run of words that
    an item also has; n_hit, the words inside them; and items, the sorted ids of items whose runs occur.
    Runs are looked up by hash in a broadcast table and then compared word by word. A null text has no
    words, a null item_id is not listed, rows that share a doc_id are judged each by its own text, and an
    empty benchmark or table gives no hits or rows.
    """
    grams = benchmark_grams(benchmark, size)
    judged = _judged(docs.select("doc_id", "text"), grams, size).select(
        "row.doc_id", "text_hash", F.size("doc_words").cast("long").alias("n_words"), "hits",
        F.coalesce(_covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("hits.gram"))).alias("grams"),
    )
    judged = stored(judged, "leaks")

    # Documents with the same runs have the same items. Clean documents match nothing; their own key spreads them.
    sets = judged.where("n_hit > 0").select("grams").distinct()
    items = sets.select("grams", F.explode("grams").alias("gram")).join(grams.select("gram", "item_id"), "gram")
    items = items.groupBy("grams").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    spread = F.when(F.col("n_hit") > 0, F.col("grams")).otherwise(F.array(F.xxhash64("doc_id", "text_hash")))
    nothing = F.array().cast("array<string>")
    return judged.withColumn("grams", spread).join(items, "grams", "left").select(
        "doc_id", "n_words", F.transform("hits", lambda hit: F.struct(hit["start"], hit["gram_words"])).alias("hits"),
        "n_hit", F.when(F.col("n_hit") > 0, F.coalesce("items", nothing)).otherwise(nothing).alias("items"),
    )
