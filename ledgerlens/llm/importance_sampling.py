"""Draw the documents of a corpus that read most like a set of target texts.

Runs of words are hashed into buckets. How much more frequent a bucket is in the target texts than in the corpus is its
gain, and a document's weight is the sum of gains over its runs. Adding Gumbel noise to the weights and taking the
highest is the same as drawing without replacement in proportion to their exponentials.

Texts are read by an Aho-Corasick automaton. Its dictionary has the distinct words of a slice of texts, bounded by
their delimiters, and each word's payload leads to its CRC and length. Scanning a text emits one payload per word. The
CRC of a run follows from those of its words, so no run is ever put together as a string.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.llm.common import rewritten
from ledgerlens.llm.plain_words import spaced

BUCKETS = 10_000
#: Texts share a dictionary until they have this many bytes; it bounds the memory of a task.
SLICE_BYTES = 4_000_000


@lru_cache(maxsize=64)
def _zeros(power: int) -> tuple[int, ...]:
    """What appending 2**power zero bytes makes of each single bit of a CRC."""
    zeros = bytes(1 << power)
    return tuple(zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32))


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of two byte strings put together, from the CRC of each and the length of the second."""
    moved = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> power & 1)
        bits, result = moved[at], np.zeros(len(at), np.uint32)
        for bit, image in enumerate(_zeros(power)):
            result ^= np.where(bits >> np.uint32(bit) & np.uint32(1), np.uint32(image), np.uint32(0))
        moved[at] = result
    return moved ^ second


def _slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts with one character per byte, a space at both ends and no other separators, in groups of bounded size."""
    group, size = [], 0
    for text in texts:
        group.append(f" {spaced(text).decode('latin-1')} ")
        size += len(group[-1])
        if size >= SLICE_BYTES:
            yield group
            group, size = [], 0
    yield group


def run_buckets(texts: Iterable[str | None], longest: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of words and the bucket of every run of 1 to ``longest`` words."""
    for group in _slices(texts):
        words = sorted({word for text in group for word in text.split()})
        dictionary = ahocorasick.Automaton()
        for payload, word in enumerate(words):
            dictionary.add_word(f" {word} ", payload)
        dictionary.make_automaton()
        raw = [word.encode("latin-1") for word in words]
        crc = np.array([zlib.crc32(word) for word in raw], np.uint32)
        after_space = np.array([zlib.crc32(b" " + word) for word in raw] if longest > 1 else [], np.uint32)
        length = np.array([len(word) + 1 for word in raw], np.int64)
        for text in group:
            found = np.array([payload for _, payload in dictionary.iter(text)] if words else [], np.int64)
            runs = [crc[found]]
            for n in range(2, min(longest, len(found)) + 1):
                last = found[n - 1:]
                runs.append(joined_crc(runs[-1][:-1], after_space[last], length[last]))
            yield len(found), np.concatenate(runs) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int = 1) -> list[int]:
    """How many runs of all ``texts`` fall into each bucket. One row per bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in run_buckets(batch.column(0).to_pylist(), longest):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    return [found.get(bucket, 0) for bucket in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket, 1000 times the logarithm of its share in the target over its share in the corpus, one run added."""
    s, t = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target)]


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 1, seed: str = "2024") -> DataFrame:
    """One row per document: doc_id, n_words, n_features, ``weight`` and ``score`` (the weight with Gumbel noise)."""
    gains = np.array(bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest)), np.int64)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(text: pa.Array) -> pa.Array:
        found = [(n, len(buckets), int(gains[buckets].sum())) for n, buckets in run_buckets(text.to_pylist(), longest)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    # The noise depends on the id alone, so reruns agree.
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    return (docs.select("doc_id", weigh("text").alias("w"), noise.alias("noise"))
            .select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                   longest: int = 1) -> DataFrame:
    """``weigh_documents`` with ``rank``: the place of each drawn document, null for the others.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred (rounded down) with the highest scores
    are drawn, ties to the smaller doc_id. ``docs`` needs doc_id and text, ``target`` text; further columns are ignored.
    Null and empty texts have no runs and weigh 0. Repeated rows count and are drawn each for itself. Without target
    texts all gains come from the added runs; an empty table gives an empty result.
    """
    long_enough = F.col("n_words") >= min_words
    weighed = rewritten(weigh_documents(docs, target, longest), "weights")
    ranked = global_rank(weighed, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()], "place")
    drawn = weighed.where(long_enough).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
