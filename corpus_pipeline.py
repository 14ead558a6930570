"""Prepare a corpus for training: a chain of stages over the ``documents`` table.

Each stage is a function of ``(spark, docs, folder)`` and works on what the
stage before it kept.  ``folder`` holds the tables that some stages need
besides the documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.llm import decontaminate, near_texts, packing, surrogates, tokens, toxicity
from tablerank.llm.queries import surrogate_key, table
from tablerank.session import output_folder


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.keep_harmless(docs, table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_texts.drop_near_copies(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.drop_leaks(docs, table(spark, folder, "benchmark")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new length."""
    replaced = surrogates.with_surrogates(docs, surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return replaced
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents packed into training sequences."""
    return packing.pack(packing.measure(docs, tokens.definition()), expected_rows=docs.count())


STAGES = [
    ("harmless", harmless),
    ("distinct_texts", distinct_texts),
    ("without_benchmark", without_benchmark),
    ("without_personal_data", without_personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    target = output_folder(spark, "corpus-pipeline")
    docs = table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(target, f"{number}-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
