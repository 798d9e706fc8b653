"""Made-up texts for the tests of this folder."""

import random

from pyspark.sql import SparkSession

ODD_TEXTS = [None, "", " ", "\n\n", "a", "É", "one two", "x" * 3000, "tab\tand\x0bother\x1cspace here", "same same same same same"]


def sentence(pick: random.Random, length: int) -> str:
    return " ".join("".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(pick.randint(2, 9))) for _ in range(length))


def documents(spark: SparkSession, folder, texts: list[str | None]) -> str:
    """Write ``texts`` as a documents table whose doc_id is the place in the list; returns its folder."""
    rows = [(i, text, "found") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, spans string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)
