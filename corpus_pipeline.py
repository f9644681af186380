"""From raw documents to training tokens: filter, drop near copies, mask personal data, mix sources, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import read_corpus, rewritten
from ledgerlens.llm.jaccard_join import one_of_each
from ledgerlens.llm.merge_tokens import encode_documents
from ledgerlens.llm.personal_data import mask_personal_data
from ledgerlens.llm.quality_rules import keep_good_documents
from ledgerlens.llm.source_mixing import mix_documents


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, learned from the folder's labels."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs, size=5, percent=80)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: what the source weights take of each document, as often as they take it."""
    return mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("personal data", masked_documents),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = rewritten(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
