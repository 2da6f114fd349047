"""From raw documents to token ids: quality, duplicates, mixture and tokens, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parquetry.llm import bpe, exact_dedup, jaccard, mixing, quality
from parquetry.llm.tables import only_rows, stored
from parquetry.sources.tables import table


# Shares of tokens wanted of clean and toxic documents; the quality rules have removed badly written ones by then.
MIX = {"clean": 0.98, "toxic": 0.02}


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return only_rows(docs, quality.judge_quality(docs).filter("kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return jaccard.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mixture takes them."""
    return mixing.mix(docs, mixing.writing_domains(table(spark, folder, "labels")), MIX)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mixture", mixed_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
