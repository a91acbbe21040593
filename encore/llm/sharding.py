"""Dealing documents to shards so that bytes, words and rows are balanced together.

Groups of equal texts are gathered into a bounded number of parcels. The parcels are placed one by one, the
largest first, each on the shard whose free capacity has the highest dot product with it. Only parcels and
the few groups too large for one reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from encore.llm.files import stored

SHARDS = 24
#: Parcels per shard that ordinary groups are hashed to.
PARCELS = 256
#: A group of more than this share of a shard would unbalance it, and is cut into parcels of the other share.
WHOLE, CUT = 1 / 2, 1 / 64
#: How much bytes, words and rows count in the dot product.
WEIGHTS = (0.8, 0.1, 0.1)
#: Rows numbered by one task.
NUMBERED = 20_000


def place_parcels(sizes: np.ndarray, shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of each parcel, given its size in each dimension.

    Sizes and free capacity are taken as shares of what a shard gets if all are equal. Parcels that are
    large in any dimension come first.
    """
    share = sizes / np.maximum(sizes.sum(axis=0) / shards, 1)
    free = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), int)
    for k in np.argsort(-share.max(axis=1), kind="stable"):
        out[k] = (free @ (share[k] * weights)).argmax()
        free[out[k]] -= share[k]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard from 0 on and a place in it for each document: doc_id, size, text_crc32, shard, slot.

    A document's size is that of its text in UTF-8 and 8 bytes for its id. Equal texts stay together
    unless they are more than half of a shard. A null text is empty; repeated rows each get a
    place of their own; an empty table gives no rows.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("words"),
        F.xxhash64(text).alias("equal"),
    )
    sized = stored(sized, "sizes")
    total = sized.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    share = max(1, int((total.size or 0) / shards))

    # Their number is bounded: at most shards / WHOLE groups can be above the limit.
    large = sized.groupBy("equal").agg(F.sum("size").alias("held"), F.count("*").alias("copies"))
    large = large.where((F.col("held") > share * WHOLE) & (F.col("copies") > 1))
    large = large.select("equal", F.ceil(F.col("held") / (share * CUT)).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", "equal"), F.col("parts"))
    parcel = F.when(F.col("parts").isNull(), F.pmod("equal", F.lit(shards * PARCELS))).otherwise(
        -1 - F.pmod(F.xxhash64("equal", part), F.lit(1 << 40))
    )
    parcelled = sized.join(F.broadcast(large), "equal", "left").withColumn("parcel", parcel)

    parcels = parcelled.groupBy("parcel").agg(F.sum("size"), F.sum("words"), F.count("*")).orderBy("parcel").collect()
    sizes = np.array([row[1:] for row in parcels], float).reshape(len(parcels), 3)
    placed = [(row.parcel, int(shard)) for row, shard in zip(parcels, place_parcels(sizes, shards))]
    places = spark.createDataFrame(placed, "parcel long, shard int")

    pieces = max(1, -(-total.rows // (shards * NUMBERED)))
    dealt = parcelled.join(F.broadcast(places), "parcel").withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)))
    dealt = dealt.select("doc_id", "size", "text_crc32", "shard", "piece")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    counts = counts.select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    numbered = dealt.withColumn("number", F.row_number().over(inside) - 1).join(counts, ["shard", "piece"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))
