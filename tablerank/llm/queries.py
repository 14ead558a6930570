"""The operators applied to whole tables: functions of ``(spark, folder)``.

``folder`` holds ``documents``, ``embeddings``, ``labels``, ``benchmark`` and
``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablerank.llm import (
    decontaminate,
    domain_scores,
    licenses,
    main_text,
    near_texts,
    near_vectors,
    packing,
    phrases,
    secrets,
    surrogates,
    token_files,
    tokens,
    toxicity,
)
from tablerank.session import output_folder
from tablerank.sources.tables import table_path

#: Session setting with the key of surrogates; runs with one key agree on them.
SURROGATE_KEY = "tablerank.surrogates.key"
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def surrogate_key(spark: SparkSession) -> str:
    """The session's key, or a random one that nobody can replay."""
    return spark.conf.get(SURROGATE_KEY, None) or os.urandom(32).hex()


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and what was replaced."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key(spark), counts="replaced")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    docs = table(spark, folder, "documents")
    return packing.pack(packing.measure(docs, tokens.definition()), expected_rows=docs.count())


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents: 3-word shingles, a similarity of 0.85 or more."""
    return near_texts.near_texts(table(spark, folder, "documents"), words=3, percent=85)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    files = token_files.write_token_files(
        table(spark, folder, "documents"), output_folder(spark, "token-files"), tokens.definition(), END_ID
    )
    return token_files.read_documents(files)


def domain_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good, rather than like all documents."""
    good = table(spark, folder, "labels").filter("quality = 1")
    return domain_scores.domain_scores(table(spark, folder, "documents"), good)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most strikingly."""
    return phrases.collocations(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(table(spark, folder, "pages"))
