"""Hard negatives for training embedding models, found by exact integer scores.

A vector's components are whole numbers, so scores have no rounding and ties are real
ties. Several candidates share one product: their components, made positive, stand in
separate fields of one wide number, which is multiplied once for each component of the
anchor. The fields of the sum are the candidates' scores.

All vectors are compared with the anchors in blocks, so memory depends on neither. Each
block keeps an anchor's best few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.files import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least so many percent of the positive's score, and at most so many.
LOWEST, HIGHEST = 80, 100
#: At most so many vectors, and so many anchors, are compared in one task at a time.
MOST_VECTORS, MOST_ANCHORS, FEWEST_VECTORS = 1 << 16, 1 << 14, 1 << 10
#: Doubles hold whole numbers of so many bits exactly, and have the fastest matrix product.
EXACT_BITS = 53
#: Beyond that, Python's whole numbers hold so many fields each.
WIDE_FIELDS = 16
#: Scores that a stretch of anchors makes at once.
SCORES_AT_ONCE = 1 << 22
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1

FOUND = "anchor_id long, bound long, vec_id long, score long"
FOUND_TYPE = pa.schema([(name, pa.int64()) for name in ("anchor_id", "bound", "vec_id", "score")])


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every vector, exactly; beyond 64 bits the nearest such number."""
    if not anchors.size or not vectors.size:
        return np.zeros((len(anchors), len(vectors)), np.int64)
    # With the smallest component taken off, no field is negative and none borrows from the next.
    off_anchor, off_vector = min(0, int(anchors.min())), min(0, int(vectors.min()))
    dims = anchors.shape[1]
    most = dims * (int(anchors.max()) - off_anchor) * (int(vectors.max()) - off_vector)
    width = max(1, most.bit_length())
    fields = EXACT_BITS // width
    kind = float if fields else object
    fields = fields or WIDE_FIELDS
    a = anchors.astype(kind) - off_anchor
    v = vectors.astype(kind) - off_vector
    count = -(-len(v) // fields)
    wide = np.zeros((count, dims), kind)
    for field in range(fields):
        part = v[field * count : (field + 1) * count]
        wide[: len(part)] += part * (1 << (field * width))
    sums = a @ wide.T
    whole = sums.astype(np.int64) if kind is float else sums
    scores = np.concatenate([(whole >> (field * width)) & ((1 << width) - 1) for field in range(fields)], axis=1)[:, : len(v)]
    # (a - oa)(v - ov) summed, less what the shifts added.
    total = scores + off_vector * anchors.astype(whole.dtype).sum(axis=1)[:, None]
    total = total + (off_anchor * vectors.astype(whole.dtype).sum(axis=1) - dims * off_anchor * off_vector)[None, :]
    return total if kind is float else np.clip(total, LEAST, GREATEST).astype(np.int64)


def best(scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """Of these places, those of the `count` highest scores; earlier places come first among equals."""
    held = scores[places]
    if len(held) > count:
        least = np.partition(held, len(held) - count)[len(held) - count]
        places = places[held >= least]
        # Only as many of the lowest score as there is room for.
        tied = np.flatnonzero(scores[places] == least)
        spare = len(places) - count
        if spare:
            places = np.delete(places, tied[-spare:])
    return places[np.argsort(-scores[places], kind="stable")]


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of possibly different length as rows, with zeros after the shorter ones."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _longest(table: pa.Table) -> int:
    return max((len(v) for v in table.column("vector").to_pylist()), default=0) if len(table) else 0


def _compare(anchors: pa.Table, vectors: pa.Table, count: int, limits: tuple[int, int] | None) -> pa.Table:
    """Each anchor's best vectors of a block: of its own label, or, with limits, of others under each of its bounds."""
    if not len(anchors) or not len(vectors):
        return FOUND_TYPE.empty_table()
    vectors = vectors.sort_by("vec_id")
    dims = max(_longest(anchors), _longest(vectors))
    ids, labels = (vectors.column(name).to_numpy() for name in ("vec_id", "label"))
    held, seeking = _matrix(vectors.column("vector"), dims), _matrix(anchors.column("vector"), dims)
    of_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    others = {label: np.flatnonzero(labels != label) for label in set(anchors.column("label").to_pylist())}
    keys = anchors.select(["anchor_id", "label", "bounds"]).to_pylist()
    found: list[list[np.ndarray]] = []

    def keep(anchor_id: int, bound: int, scores: np.ndarray, places: np.ndarray) -> None:
        chosen = best(scores, places, count)
        found.append([np.full(len(chosen), anchor_id), np.full(len(chosen), bound), ids[chosen], scores[chosen]])

    step = max(1, SCORES_AT_ONCE // len(vectors))
    for start in range(0, len(keys), step):
        products = packed_products(seeking[start : start + step], held)
        for key, scores in zip(keys[start : start + step], products):
            if limits is None:
                alike = of_label.get(key["label"], np.empty(0, np.int64))
                keep(key["anchor_id"], 0, scores, alike[ids[alike] != key["anchor_id"]])
                continue
            unlike = others[key["label"]]
            for bound in key["bounds"]:
                # Whole numbers n with limits[0] * bound <= 100 * n <= limits[1] * bound.
                low, high = -(-limits[0] * bound // 100), limits[1] * bound // 100
                near = (scores[unlike] >= max(low, LEAST)) & (scores[unlike] <= min(high, GREATEST))
                keep(key["anchor_id"], bound, scores, unlike[near])
    columns = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 4
    return pa.table([pa.array(column, pa.int64()) for column in columns], schema=FOUND_TYPE)


def _first(rows: DataFrame, by: list[str], count: int) -> DataFrame:
    """The rows of the `count` highest scores for each key, numbered; smaller ids first among equals."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search(vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], count: int, limits: tuple[int, int] | None) -> DataFrame:
    """Meet every block of vectors with every block of anchors, in a task for each pair."""
    many, few = blocks
    # Numbers in order of reading deal repeated rows evenly too.
    mine = F.monotonically_increasing_id()
    left = anchors.withColumn("_few", F.pmod(F.xxhash64("anchor_id"), F.lit(few)).cast("int")).withColumn("_many", F.explode(F.sequence(F.lit(0), F.lit(many - 1))))
    right = vectors.withColumn("_many", F.pmod(mine, F.lit(many)).cast("int")).withColumn("_few", F.explode(F.sequence(F.lit(0), F.lit(few - 1))))
    pairs = left.groupBy("_many", "_few").cogroup(right.groupBy("_many", "_few"))
    return pairs.applyInArrow(lambda anchors, vectors: _compare(anchors, vectors, count, limits), FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest of other labels that score no higher.

    `vectors` has vec_id, label and embedding. Rows without an id, a label or a vector, or
    with a component that is null or not finite, take no part. A shorter vector goes on
    with zeros. An anchor's own id is never its positive. Repeated rows count each, but an
    anchor that is repeated is one anchor. Scores beyond 64 bits count as the nearest such
    number. Returns anchor_id, positive_id, rank, negative_id and both scores.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = stored(
        vectors.where(usable).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")
        ),
        "whole-vectors",
    )
    anchors = kept.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "row.label", "row.vector")
    spread = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, seeking = kept.count(), anchors.count()
    many = max(-(-rows // MOST_VECTORS), min(-(-rows // FEWEST_VECTORS), spread), 1)
    blocks = (many, max(-(-seeking // MOST_ANCHORS), 1))

    candidates = kept.select("vec_id", "label", "vector")
    no_bounds = anchors.withColumn("bounds", F.array().cast("array<long>"))
    nearest = _first(_search(candidates, no_bounds, blocks, positives, None), ["anchor_id"], positives)
    nearest = stored(nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bounds = nearest.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("bounds"))
    found = _search(candidates, anchors.join(bounds, "anchor_id"), blocks, negatives, (LOWEST, HIGHEST))
    hard = _first(found, ["anchor_id", "bound"], negatives).withColumnRenamed("bound", "positive_score")
    return nearest.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
