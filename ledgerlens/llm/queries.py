"""Corpus jobs: each takes (spark, data_dir), reads its table there and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (benchmark_overlap, hamming_search, importance_sampling, jaccard_join, language_profiles,
                            main_text, merge_tokens, personal_data, quality_rules, source_mixing, token_files,
                            vector_codes, warc_archive)
from ledgerlens.llm.common import read_corpus, rewritten


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    return language_profiles.identify_languages(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a training mix with fixed source weights."""
    return source_mixing.mix_report(read_corpus(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of what is written openly, and all spans."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("plain", plain).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.joined(F.col("plain")), 256).alias("base_sha256"),
        personal_data.joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through web archives that store repeated payloads once."""
    chunks = warc_archive.read_archives(warc_archive.write_archives(read_corpus(spark, data_dir, "pages")))
    return chunks.where("last").select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"),
                                       "record_type", "refers_to")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files, and their checksum as read back."""
    read = token_files.tokens_by_document(read_corpus(spark, data_dir, "documents"))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = merge_tokens.encode_documents(read_corpus(spark, data_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return hamming_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = quality_rules.judge_documents(read_corpus(spark, data_dir, "documents"),
                                           read_corpus(spark, data_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"stats.{n}") for n in names), "base_failed", "kept")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its four-word shingles."""
    return jaccard_join.near_copies(read_corpus(spark, data_dir, "documents"), size=4, percent=85)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = rewritten(vector_codes.encode_vectors(vectors, books, keep=["label"]), "codes")
    # Written first, so that Spark knows its size: few labels are broadcast, many are joined by a shuffle.
    labels = rewritten(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    drawn = importance_sampling.draw_documents(read_corpus(spark, data_dir, "documents"),
                                               read_corpus(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stem from benchmark items, and from which."""
    found = benchmark_overlap.find_benchmark_text(read_corpus(spark, data_dir, "documents"),
                                                  read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", benchmark_overlap.hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
