"""Compact codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

A vector is cut into equal parts, and every part position has a codebook of its own. The codebooks are learned by
Lloyd's rounds over all vectors. Between rounds the parts stay where they are: they are partitioned by position, entry
and salt, so whoever holds an entry's members updates that entry from them. Only parts that change to another entry
move in the next shuffle, and those get fewer with each round. The salt spreads an entry with very many members over
all partitions. This needs RDDs: a union of DataFrames forgets how its sides are partitioned and would move everything.

All arithmetic is in integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x), within LIMIT on either side, which keeps squared distances in 64 bits.
SCALE = 4096
LIMIT = 1 << 24



@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part position, number and component, for vectors of ``length`` components."""

    entries: np.ndarray
    length: int


Key = tuple[int, int, int]
Block = tuple[Key, np.ndarray]


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer components as an array (vector, part position, component); short last parts end in zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    whole = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(vectors), parts, -1)


def nearest_entries(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``members`` the nearest entry (the lower number on a tie) and its squared distance."""
    distances = np.stack([((members - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(members)), nearest]


def _assigned(key: Key, members: np.ndarray, books: np.ndarray) -> Iterator[Block]:
    """``members`` split by their nearest entry."""
    position, _, salt = key
    nearest, _ = nearest_entries(members, books[position])
    return (((position, int(entry), salt), members[nearest == entry]) for entry in np.unique(nearest))


def _owner(key: Key) -> int:
    """The partition, modulo their number, that has a key's members; each entry's salts cover all partitions."""
    position, entry, salt = key
    return salt + 7919 * (31 * position + entry)


def _first_blocks(vectors: DataFrame, books: np.ndarray) -> RDD:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            whole = _parts(batch.column(0), len(books))
            found = [b for position in range(len(books)) for b in _assigned((position, 0, salt), whole[:, position], books)]
            salt += 1
            keys = [pa.array([key[i] for key, _ in found], pa.int64()) for i in range(3)]
            yield pa.record_batch([*keys, pa.array([m.tobytes() for _, m in found], pa.binary())],
                                  ["position", "entry", "salt", "members"])

    width = books.shape[2]
    return vectors.mapInArrow(cut, "position long, entry long, salt long, members binary").rdd.map(
        lambda r: ((r[0], r[1], r[2]), np.frombuffer(r[3], np.int64).reshape(-1, width)))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks learned from all complete vectors.

    ``vectors`` needs vec_id and embedding. The codebooks start as the vectors with the smallest ids (equal ids: the
    smaller vector first); with fewer vectors than ``entries`` they have as many entries as vectors. An entry that no
    part is nearest to stays as it is. Vectors of another length than the first are left out. Without any complete
    vector the codebooks have no entries.
    """
    kept = vectors.where(complete(F.col("embedding"))).select("vec_id", "embedding")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toPandas()["embedding"]
    same = [v for v in first if len(v) == len(first[0])]
    if not same:
        return Codebooks(np.empty((parts, 0, 0), np.int64), 0)
    books = _parts(pa.array(same, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _first_blocks(kept.where(F.size("embedding") == len(same[0])).select("embedding"), books)
    members = blocks.partitionBy(partitions, _owner).persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        books = _updated(members, books)
        # Kept on disk; what a lost executor held is worked out again from the vectors, at most ``rounds`` steps.
        following = _reassigned(members, books, partitions).persist(StorageLevel.DISK_ONLY)
        members, before = following, members
        following.count()
        before.unpersist()
    members.unpersist()
    return Codebooks(books, len(same[0]))


def _updated(members: RDD, books: np.ndarray) -> np.ndarray:
    """Each entry as the rounded-down mean of its members. What is gathered has the size of the codebooks."""
    def total(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for (position, entry, _), rows in blocks:
            sums[position, entry, :-1] += rows.sum(axis=0)
            sums[position, entry, -1] += len(rows)
        yield sums

    sums = members.mapPartitions(total).treeReduce(np.add)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def _reassigned(members: RDD, books: np.ndarray, partitions: int) -> RDD:
    """``members`` after a round: those whose entry is still the nearest stay, the others move to their new owner."""
    def part(stay: bool):
        return lambda blocks: (b for key, rows in blocks for b in _assigned(key, rows, books) if (b[0] == key) == stay)

    staying = members.mapPartitions(part(True), preservesPartitioning=True)
    return staying.union(members.mapPartitions(part(False)).partitionBy(partitions, _owner))


def encode_vectors(vectors: DataFrame, books: Codebooks, keep: Iterable[str] = ()) -> DataFrame:
    """One row per vector: vec_id, the columns ``keep``, ``code`` and ``error``.

    ``code`` has one byte per part, the number of the nearest entry; ``error`` is the squared distance to these entries,
    summed over the parts. Incomplete vectors are left out, as are those of another length than the codebooks'.
    Repeated rows are encoded each for itself; further columns are ignored. An empty table gives an empty result.
    """
    entries, (parts, _, width) = books.entries, books.entries.shape

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(batch: pa.Array) -> pa.Array:
        whole = _parts(batch, parts) if len(batch) else np.empty((0, parts, width), np.int64)
        found = [nearest_entries(whole[:, position], entries[position]) for position in range(parts)]
        code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in code], pa.binary()),
                                           pa.array(sum(error for _, error in found), pa.int64())], ["code", "error"])

    fits = complete(F.col("embedding")) & (F.size("embedding") == books.length)
    return (vectors.where(fits).select("vec_id", *keep, encode("embedding").alias("coded"))
            .select("vec_id", *keep, "coded.code", "coded.error"))
