"""Small corpora made up for the tests, with odd rows among them."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, n_words string, source string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(count: int = 60, seed: int = 3) -> list[tuple[int, str | None]]:
    """Texts over a small vocabulary: copies, shared passages, nulls, empty, very long and repetitive ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "é", "word " * 5000, " ".join(draw.choices(vocabulary, k=20_000))]
    while len(texts) < count:
        text = draw.choice([" ", "\n", "  "]).join(draw.choices(vocabulary, k=draw.randint(1, 300)))
        if draw.random() < 0.3:
            text = f"{text} {passage} {text[:50]}"
        if draw.random() < 0.2 and texts[-1]:
            text = texts[-1]
        texts.append(text)
    draw.shuffle(texts)
    return [(7 * k, text) for k, text in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, "extra", "a") for k, text in rows], SCHEMA).repartition(3)
