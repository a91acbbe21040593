"""Joins that spread hot keys over many tasks by salting.

A sort-merge join sends all rows of one key to one task; when one track holds a
third of all listens, that task does a third of the work. AQE's skew-join
splitting handles this at run time when it is enabled. `salted_left_join` does
it explicitly: rows of the hot keys on the large side get a deterministic salt
in [0, salts) taken from a hash of the whole row (the same on every task
retry), and the small side's rows of those keys are copied once per salt, so
the join key (key, salt) spreads each hot key over `salts` tasks. Rows of other
keys keep salt 0 and are not copied. The copies are bounded by the number of
hot keys times `salts` times their rows on the small side.

Rows whose key is null never match, but an outer join still shuffles them, all
to one task (a file without a track_id column makes every one of its listens
such a row). They are salted the same way, so they spread too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def frequent_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that may hold at least `share` of the rows (one pass, built-in sketch).

    The candidates can include a few keys below the share, never miss one
    above it, and number at most about 1 / share.
    """
    row = df.select(key).stat.freqItems([key], support=share).first()
    return [k for k in (row[0] if row else []) if k is not None]


def salted_left_join(
    big: DataFrame, small: DataFrame, key: str, hot: Sequence, salts: int = 32
) -> DataFrame:
    """big LEFT JOIN small ON key, with the `hot` keys spread over `salts` tasks.

    Returns big's columns followed by small's other columns, as a plain left
    join on the key would; unmatched rows keep nulls.
    """
    hot = list(hot)
    if salts <= 1:
        joined = big.join(small, big[key] == small[key], "left")
        return joined.select(big["*"], *[small[c] for c in small.columns if c != key])
    is_hot = F.col(key).isin(hot)
    spread = F.col(key).isNull() | is_hot
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn(SALT, F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    if not hot:
        copies = F.array(F.lit(0))
    salted_small = small.withColumn(SALT, F.explode(copies)).withColumn(SALT, F.col(SALT).cast("long"))
    cond = (salted_big[key] == salted_small[key]) & (salted_big[SALT] == salted_small[SALT])
    joined = salted_big.join(salted_small, cond, "left")
    return joined.select(
        *[salted_big[c] for c in big.columns],
        *[salted_small[c] for c in small.columns if c != key],
    )
