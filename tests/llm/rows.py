"""Rows that the tests of text operators share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ten ra su vel no di par ché ñu öl".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents with ids in reverse order of the texts, and columns whose names could clash."""
    n = len(texts)
    rows = [(first + n - 1 - i, t, "en", f"s{i % 3}", len(t) if t is not None else None, -1, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id int, score string"
    return spark.createDataFrame(rows, schema).repartition(3)


def by_id(df: DataFrame) -> dict[int, tuple]:
    found = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert len(found) == df.count()
    return found


#: Null, empty, white space only, one word, and a text far longer than the others.
ODD = [None, "", " \n\t ", "word", "long text of words " * 40_000, "same", "same"]
