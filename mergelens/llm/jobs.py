"""Jobs over a folder of Parquet tables: each takes the session and the folder and returns its result.

The vocabularies come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mergelens.llm import (byte_pairs, centroids, decontamination, main_text, personal_data, quality, repeated_lines,
                            repeated_strings, simhash, similar_sets, token_counts)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    return byte_pairs.encoded_digests(table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.span_digests(table(spark, root, "documents"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 1,024."""
    return token_counts.document_lengths(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents hold."""
    return repeated_lines.line_digests(table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by their SimHash."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents meet the quality rules."""
    return quality.document_quality(table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.leaked_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.page_texts(table(spark, root, "pages"))


def drop_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return repeated_strings.string_digests(table(spark, root, "documents"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, with its distance and a digest of its centroid."""
    return centroids.cluster_digests(table(spark, root, "embeddings"))


def group_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share most of their runs of five words, directly or through others."""
    return similar_sets.similar_sets(table(spark, root, "documents"))
