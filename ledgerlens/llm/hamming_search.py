"""Nearest vectors by cosine, found through binary codes.

Learned rotations turn each vector into a long binary code: rotated coordinates keep their sign only, and the
rotation is fitted so that little is lost by that. Codes are split into 16-bit substrings, and each substring
has an index of its values. If two codes differ in at most r bits, at least one of m substrings differs in at
most r / m bits, so probing every index value that near returns every code within r. The radius grows until
enough codes are found; these are ranked by the cosine of the original vectors.

Vectors are searched in blocks, each against blocks of queries, and the best of all blocks are merged. So no
task holds more than two blocks and memory does not depend on the size of the table.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
ROTATIONS = 4
SUBSTRING = 16
WANTED = 400
BLOCK_ROWS = 60_000
BLOCK_QUERIES = 2_000


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, steps: int = 20, seed: int = 5) -> np.ndarray:
    """Side by side, ``count`` rotations for which the signs of rotated unit vectors lose little."""
    random, dims = np.random.default_rng(seed), sample.shape[1]
    found = []
    for _ in range(count):
        rotation = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        for _ in range(steps if len(sample) >= dims else 0):
            u, _, v = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        found.append(rotation)
    return np.hstack(found)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One row of 16-bit substrings per vector; missing bits of the last one are 0."""
    bits = vectors @ rotations >= 0
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING)))
    return np.packbits(bits, axis=1, bitorder="little").view("<u2")


class SubstringIndex:
    """For each substring position, the rows that have each value."""

    def __init__(self, table: np.ndarray):
        self.table, self.parts = table, []
        for column in table.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.parts.append((values, np.append(starts, len(column)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        hit = np.zeros(len(self.table), bool)
        for part, (values, starts, order) in zip(code, self.parts):
            near = np.bitwise_count(values ^ part) <= radius // len(self.parts)
            hit[order[np.repeat(near, np.diff(starts))]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.table[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each query: query_id, rank, vec_id, score (the cosine).

    Both tables need vec_id and embedding; further columns are ignored. A query never finds rows with its own
    id; of rows that repeat a query's id one asks. Ties go to the smaller vec_id. Vectors that are null,
    zero, hold null or non-finite numbers or differ from the usual length take no part. Rotations are learned
    from at most about ``SAMPLE`` vectors; all are indexed.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & sound & F.exists(numbers, lambda x: x != 0))
                .select(F.col("vec_id").cast("long"), numbers.alias("v")))

    spark, rows, asked = vectors.sparkSession, usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    dims, total = lengths[0] if lengths else (0, 0)
    rows, asked = rows.where(F.size("v") == dims), asked.where(F.size("v") == dims)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-total // SAMPLE) or 1)) == 0).select("v").toPandas()["v"]
    unit = lambda x: (x := x / np.abs(x).max(axis=1, keepdims=True)) / np.linalg.norm(x, axis=1, keepdims=True)
    rotations = spark.sparkContext.broadcast(learn_rotations(unit(np.stack(sample))) if len(sample) else None)
    row_blocks, query_blocks = -(-total // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    spread = lambda df, own, n, other, m: df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                                                    F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1))).alias(other))

    def search(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asking):
            found = found.sort_values("vec_id", ignore_index=True)
            ids, table, points = found["vec_id"].to_numpy(), np.stack(found["v"]), np.stack(asking["v"])
            table, points = unit(table), unit(points)
            index = SubstringIndex(codes(table, rotations.value))
            parts = len(index.parts)
            for query, point, code in zip(asking["vec_id"], points, codes(points, rotations.value)):
                wanted = min(WANTED, int((ids != query).sum()))
                near = reduce(lambda got, r: got if len(got) > wanted else index.within(code, r),
                              range(parts - 1, parts * (SUBSTRING + 1), parts), np.empty(0, int))
                near = near[ids[near] != query]
                score = table[near] @ point
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (spread(rows, "b", row_blocks, "q", query_blocks).groupBy("b", "q")
             .cogroup(spread(asked, "q", query_blocks, "b", row_blocks).groupBy("b", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
