"""Near duplicates by fingerprints of 64 bits that differ in few of them.

Fingerprints within a distance of r agree on one of r + 1 slices of their bits. So each slice's values deal
the fingerprints to shards, and inside a shard distance from a vantage point deals them to rings; one whose
neighbours may lie in the next ring is sent there too. What is left is searched with vantage-point trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.components import components
from encore.llm.files import stored
from encore.llm.words import texts_of

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
#: Fingerprints that a tree's leaf holds at most; they are compared with each other directly.
LEAF = 256
#: Distances held in memory at once.
COMPARED = 1 << 21
#: Rows of shards searched by one call.
SEARCHED = 100_000


def fingerprint(text: bytes, size: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """A bit is 1 if it is set in the hashes of over half of the text's shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 65536):
        part = hashes[low : low + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, hashed: bool = False) -> DataFrame:
    """The fingerprint of each document's whole text as a signed number (doc_id, fingerprint); a null text's is 0.

    If `hashed`, text_hash tells different texts with the same fingerprint apart.
    """
    more = [F.xxhash64("text").alias("text_hash")] if hashed else []

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, size) for text in texts_of(batch.column(1))], np.uint64)
            columns = [batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]]
            yield pa.record_batch(columns, ["doc_id", "fingerprint", "text_hash"][: len(columns)])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more)
    return texts.mapInArrow(compute, "doc_id long, fingerprint long" + (", text_hash long" if hashed else ""))


def _distance(points: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def close_pairs(points: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different points within a distance, from a vantage-point tree over them.

    A node's points are parted at the median distance from one of them. A pair can lie on both sides only if
    both are within `most` of the border, so the points just outside are searched with the inside too. Within
    a leaf all are compared. Where the distances part nothing, points are compared in blocks.
    """
    waiting = [points]
    while waiting:
        points = waiting.pop()
        if len(points) > LEAF:
            away = _distance(points, points[len(points) // 2]).astype(int)
            border = int(np.median(away))
            inside, outside = points[away <= border + most], points[away > border]
            if max(len(inside), len(outside)) <= 0.8 * len(points):
                waiting += [inside, outside]
                continue
        block = max(1, min(LEAF, COMPARED // max(1, len(points))))
        for low in range(0, len(points), block):
            part = points[low : low + block]
            a, b = np.nonzero(_distance(part[:, None], points[None, low:]) <= most)
            ordered = b > a
            yield part[a[ordered]], points[low + b[ordered]]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes of some links, each with the smallest node that it can reach through them."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def shards(prints: DataFrame, most: int) -> DataFrame:
    """Where fingerprints are compared (shard, fingerprint): equal slices meet, and near rings overlap."""
    point, count = F.col("fingerprint"), most + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    width = 2 * most + 2

    def places(low: int, high: int) -> Column:
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned(point, low).bitwiseAND(F.lit(mask))
        # The vantage point of a shard has its slice and otherwise a fixed pattern.
        away = F.bit_count(point.bitwiseXOR(F.lit(0x5555555555555555)))
        rings = F.array_distinct(F.array(F.floor(away / width), F.floor((away + most) / width)))
        return F.transform(rings, lambda ring: F.xxhash64(F.lit(low), value, ring))

    every = F.concat(*[places(low, high) for low, high in zip(cuts, cuts[1:])])
    return prints.select(F.explode(every).alias("shard"), "fingerprint")


def link_fingerprints(prints: DataFrame, most: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within a distance of each other.

    Of each shard's pairs only enough are returned to connect what the pairs connect.
    """
    placed = stored(shards(prints, most), "shards")
    count = max(1, -(-placed.count() // SEARCHED))

    def search(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard").to_numpy()
        points = rows.column("fingerprint").to_numpy().view(np.uint64)
        order = np.lexsort((points, shard))
        shard, points = shard[order], points[order]
        begins = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        sizes = np.diff(np.append(begins, len(shard)))
        a, b = [], []
        # Small shards are compared all at once, each point with the next, the one after it, and so on.
        large = np.repeat(sizes > 32, sizes)
        small, of = points[~large], shard[~large]
        for step in range(1, 32):
            near = (of[step:] == of[:-step]) & (_distance(small[step:], small[:-step]) <= most)
            a.append(small[:-step][near]), b.append(small[step:][near])
        for low, size in zip(begins[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
            for left, right in close_pairs(points[low : low + size], most):
                a.append(left), b.append(right)
        nodes, roots = spanning_links(np.concatenate(a), np.concatenate(b))
        other = nodes != roots
        return pa.table([nodes[other].view(np.int64), roots[other].view(np.int64)], ["a", "b"])

    grouped = placed.withColumn("part", F.pmod("shard", F.lit(count))).groupBy("part")
    return grouped.applyInArrow(lambda rows: search(rows.select(["shard", "fingerprint"])), "a long, b long")


def _groups(prints: DataFrame, first: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """The component of each fingerprint, and the least `first` of each component (component_id)."""
    # Equal fingerprints are one node, so that a large group of copies is compared once.
    nodes = prints.groupBy("fingerprint").agg(first.alias("first"))
    found = components(link_fingerprints(nodes.select("fingerprint"), most))
    labelled = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    # Stored, so that Spark can split the join where one group has very many fingerprints.
    return labelled, stored(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = DISTANCE) -> DataFrame:
    """The group of near duplicates of each document: doc_id, fingerprint (a signed number), component_id.

    Documents are linked if their fingerprints differ in at most `most` bits, and a group is what links
    connect; component_id is its smallest doc_id. Texts without words have fingerprint 0 and are linked like
    any other. Rows without a doc_id link others but don't name a group, unless none of it has one.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    labelled, smallest = _groups(prints, F.min("doc_id"), most)
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = DISTANCE) -> DataFrame:
    """One row, with all its columns, of each group of near duplicates: that with the smallest doc_id.

    Rows are told by doc_id and text, so those that share an id or have none are judged each by its own text.
    Rows without an id come last; among rows with the same id the smallest hash of the text decides.
    """
    prints = stored(fingerprints(docs, size, hashed=True), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    _, smallest = _groups(prints, F.min(key), most)
    kept = smallest.select("component_id.kept_id", "component_id.kept_hash")
    # The rows are structs here, so that no column of theirs can be taken for one of these.
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_hash"))
    return docs.select(F.struct("*").alias("row")).join(kept, same, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
