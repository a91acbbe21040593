"""Labelled statistics of a bounded number of documents, for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.statistics import FEATURES, feature, text_statistics

#: Labelled documents that a model is fitted on at most. Their statistics fit into a few MB.
SAMPLE_ROWS = 20_000


def held_out() -> Column:
    """Whether a document's label is kept for measuring, not for learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, usable: Column | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most `rows` labelled documents, drawn by a hash of their doc_id.

    `usable` tells which labels may be learned from. The rows come in a fixed order, so that a fit can be
    repeated. Rows without a doc_id or label are left out; without any row both arrays are empty.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = chosen.select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    # At most `rows` pairs of numbers, so the broadcast is bounded.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    counts = text_statistics(texts).select("doc_id", *[feature(name).alias(name) for name in FEATURES])
    found = counts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "label"])
    return found[list(FEATURES)].to_numpy(float), found["label"].to_numpy(int)
