import zlib
from collections import Counter, defaultdict

import numpy as np
from corpus import frame

from encore.llm import sharding


def test_shards_are_balanced_and_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED", 20)
    draw = np.random.default_rng(1)
    rows = [(k, "ab " * int(n)) for k, n in enumerate(draw.pareto(2, 3000) * 30)]
    # A third of the rows are one text, which no shard could hold alone.
    rows += [(5000 + k, "copied text " * 8) for k in range(1500)] + [(9999, None), (9999, None), (None, "é")]
    found = sharding.shard_documents(frame(spark, rows), 8).collect()
    assert Counter(row.doc_id for row in found) == Counter(doc_id for doc_id, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for row in found:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    counts = [len(own) for own in slots.values()]
    assert max(counts) < 1.25 * min(counts)


def test_an_empty_table_gives_no_rows(spark):
    assert sharding.shard_documents(frame(spark, [])).count() == 0


def test_sizes_and_equal_texts(spark):
    """Equal texts share a shard unless half of one could not hold them."""
    rows = [(k, f"text {k} é" * (k % 40)) for k in range(2000)] + [(3000 + k, "a group of copies " * 3) for k in range(150)]
    found = sharding.shard_documents(frame(spark, rows), 8).collect()
    texts, shards = dict(rows), defaultdict(set)
    for row in found:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        shards[texts[row.doc_id]].add(row.shard)
    assert all(len(places) == 1 for places in shards.values())
    sizes = Counter()
    for row in found:
        sizes[row.shard] += row.size
    assert max(sizes.values()) < 1.05 * min(sizes.values())
