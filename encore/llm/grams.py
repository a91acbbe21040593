"""Words and runs of words as Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

#: ASCII characters other than digits and lower-case letters end a word.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """A text's words: runs of digits, lower-cased letters A-Z and all characters beyond ASCII; none for a null."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # lower() would change letters beyond ASCII too, so it only serves texts without them.
    ascii_only = F.octet_length(value) == F.char_length(value)
    lowered = F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def runs_of_words(texts: DataFrame, held: str, sizes: Iterable[int]) -> DataFrame:
    """Every run of so many words, for each of the sizes, in place of the column of words.

    Adds start (the run's first word, from 0), run (its words) and gram (their hash). The texts' words are
    split once for all sizes. Texts with fewer words have no run.
    """
    # Plain explodes and slices stay in generated code, which a lambda over the array would leave.
    places = F.when(F.size(held) > 0, F.sequence(F.lit(1), F.size(held)))
    placed = texts.select("*", F.explode(places).alias("_at"))
    sized = placed.select("*", F.explode(F.array(*[F.lit(size) for size in sizes])).alias("_size"))
    whole = sized.where(F.col("_at") + F.col("_size") <= F.size(held) + 1)
    runs = whole.withColumns({"start": F.col("_at") - 1, "run": F.slice(held, F.col("_at"), F.col("_size"))})
    return runs.withColumn("gram", F.xxhash64("run")).drop(held, "_at", "_size")
