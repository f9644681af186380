"""Language identification with rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, with word boundaries) of a language
by rank. A document's own most frequent n-grams are compared with each profile: the distance sums, over
these n-grams, how far the ranks are apart, with the longest possible distance for n-grams that the profile
lacks. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 500
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at the code points of letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """The sorted n-grams of a text, each as a number of up to three 21-bit characters; 0 is a word boundary."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one boundary between words
    if len(codes) < 3:
        return np.empty(0, np.int64)
    pairs = codes[:-1] | codes[1:] << 21
    return np.sort(np.concatenate([codes[codes > 0], pairs, pairs[:-1] | codes[2:] << 42]))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
    return grams[starts], np.diff(np.append(starts, len(grams)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, the most frequent first, from columns text and lang.

    All labelled rows count. Each input partition sends one count per language and n-gram; only the finished
    profiles come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_lang.setdefault(lang, []).append(letter_grams(text))
            for lang, found in by_lang.items():
                grams, n = _counted(np.sort(np.concatenate(found)))
                if lang in sums:
                    all_grams, at = np.unique(np.concatenate([sums[lang][0], grams]), return_inverse=True)
                    grams, n = all_grams, np.bincount(at, np.concatenate([sums[lang][1], n])).astype(np.int64)
                sums[lang] = grams, n
        for lang, (grams, n) in sums.items():
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n, pa.int64())],
                                  ["lang", "gram", "n"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (labelled.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= size)
           .select("lang", "gram", "rank").toPandas())
    return {lang: rows.sort_values("rank")["gram"].to_numpy(np.int64) for lang, rows in top.groupby("lang")}


def language_of(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """Column function: struct of ``lang`` and ``score`` (1 for equal ranks, 0 for nothing in common).

    Texts without a letter, nulls among them, are ``und`` with score 0, as is every text if no profile
    exists. Of equally near languages the first by name is taken.
    """
    names = sorted(profiles)
    vocabulary = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(names), len(vocabulary) + 1), -1, np.int64)  # the last column: in no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(vocabulary, profiles[name])] = np.arange(len(profiles[name]))

    def predict(text: str | None) -> dict:
        grams, n = _counted(letter_grams(text))
        if not len(grams) or not names:
            return {"lang": UNDETERMINED, "score": 0.0}
        top = grams[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(vocabulary, top)
        at[at < len(vocabulary)] = np.where(vocabulary[at[at < len(vocabulary)]] == top[at < len(vocabulary)],
                                            at[at < len(vocabulary)], len(vocabulary))
        there = ranks[:, at]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return {"lang": names[best], "score": 1 - float(distance[best]) / (size * len(top))}

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(text: pa.Array) -> pa.Array:
        return pa.array(map(predict, text.to_pylist()), pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predicted(text)


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred and score.

    Profiles are learned from documents with a known ``lang``, leaving out the fold of documents whose
    ``crc32`` of the id is divisible by ``folds``; on these (``held_out``) accuracy can be measured. Further
    columns are ignored, repeated rows are judged each for itself, an empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
