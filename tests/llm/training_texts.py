"""Small invented documents for the tests of the training-data operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve wi xo ya zu".split()


def invented_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n)]


def documents(spark: SparkSession, texts: dict[int | None, str | None]) -> DataFrame:
    """Documents with extra columns whose names operators might use themselves."""
    rows = [(i, text, "x", 1.0, "y") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double, id string").repartition(3)
