import random

import numpy as np
import xxhash
from corpus import frame, made_up_texts, words
from pyspark.sql import functions as F

from encore.llm import simhash
from encore.llm.components import components


def connected(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_follow_the_majority_of_shingles():
    for _, text in made_up_texts(30):
        own = words((text or "").lower())
        size = min(4, len(own))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + size]), 42) for k in range(len(own) - size + 1)] if own else []
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint((text or "").encode()) == expected


def test_groups_are_what_close_fingerprints_connect(spark):
    """Fingerprints made up around a few centres, so that chains of close ones arise."""
    draw = random.Random(1)
    points = {draw.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for centre in list(points)[:8]:
        for _ in range(80):
            centre ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            points.add(centre)
    points = np.array(sorted(points), np.uint64)
    pairs = [(int(a), int(b)) for k, a in enumerate(points) for b in points[k + 1 :][np.bitwise_count(points[k + 1 :] ^ a) <= 4]]
    signed = [(int(x),) for x in points.view(np.int64)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert len(links) < len(pairs)
    unsigned = [(row.a % 2**64, row.b % 2**64) for row in links]
    assert connected(unsigned, points.tolist()) == connected(pairs, points.tolist())


def test_trees_find_all_pairs_in_a_dense_group():
    draw = random.Random(2)
    points = np.array(sorted({1 << draw.randrange(64) | 1 << draw.randrange(64) | 1 << draw.randrange(64) for _ in range(1500)}), np.uint64)
    found = {(min(a, b), max(a, b)) for left, right in simhash.close_pairs(points, 4) for a, b in zip(left.tolist(), right.tolist())}
    expected = {(int(a), int(b)) for k, a in enumerate(points) for b in points[k + 1 :][np.bitwise_count(points[k + 1 :] ^ a) <= 4]}
    assert found == expected


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 199)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    nodes = [*range(41), *range(100, 140), 199, 200]
    assert {row.node: row.component for row in found} == connected([p for p in pairs if None not in p], nodes)
    assert len(found) == len(nodes)


def test_copies_and_texts_without_words(spark):
    rows = [(8, None), (3, "\n"), (5, "one two three four five"), (4, "ONE two\nthree four five"), (None, "one two three four five")]
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found == {8: 3, 3: 3, 5: 4, 4: 4, None: 4}
    assert simhash.near_duplicates(frame(spark, [])).agg(F.count("*")).first()[0] == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    draw = random.Random(6)
    one, two, three = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(50)) for _ in range(3))
    rows = [(None, one), (None, one.upper()), (None, one), (4, two), (5, two.upper()), (5, three), (5, three), (None, three)]
    kept = simhash.without_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    found = sorted((row.doc_id or 99, row.text.lower()) for row in kept.collect())
    assert found == [(4, two), (5, three), (99, one)]
