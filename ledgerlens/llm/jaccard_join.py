"""Near copies by the Jaccard similarity of their word shingles.

Two documents with shingle sets of n and m members are linked when the sets share at least T of them, where
T follows from the similarity. The search is a T-occurrence query in the manner of DivideSkip: of a
document's inverted lists, the T - 1 longest (its most frequent shingles) are set aside, because a partner
must then still occur in one of the remaining short lists. Only the short lists are merged, by joining on the
shingle. The long lists are never merged: whether a pair reaches T is settled by binary probes of one
document's sorted shingles in the other's.

All documents order their shingles alike, the rarest first. So the first shingle that a pair shares bounds what
can follow, and a meeting that leaves too few shingles on either side is dropped at once. A short bitmap of each set,
in which every shingle flips one bit, bounds how far two sets differ: each bit in which the bitmaps differ stands for
at least one shingle that only one of them has. Only texts that can still be similar enough are fetched and compared.

Groups of copies would meet in quadratically many pairs. Equal sets are reduced to one document per input
partition first. Then every document meets only one document of each of its lists, the least edited one. After linked documents are
joined into components, just the documents outside a list's largest component still meet the others. So no link
between components is lost, while the copies of a group are not compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ranking import materialize
from ledgerlens.llm.common import rewritten
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import overlap, shingle_sets

#: A shingle seen this often in one batch of rows counts as frequent. Only the order of the lists depends on it.
FREQUENT_IN_BATCH = 3
#: Frequent shingles whose order is kept; the rest is ordered by hash, which costs time but no result.
MAX_FREQUENT = 500_000
#: Length of the bitmaps in 64-bit words. Longer ones tell sets of more shingles apart.
BITMAP_WORDS = 16


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``docs``, sorted, and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), size))
            found = np.sort(np.concatenate([*sets, np.empty(0, np.uint64)]))
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.empty(0, np.int64)
            counts = np.diff(np.append(starts, len(found)))
            many = counts >= FREQUENT_IN_BATCH
            yield pa.record_batch([pa.array(found[starts[many]].view(np.int64)), pa.array(counts[many])], ["gram", "n"])

    top = (docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT).toPandas())
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["n"].to_numpy(np.int64)[order]


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of a set as 64-bit integers: a bit is set if an odd number of shingles falls on it."""
    odd = np.bincount((shingles % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def short_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, ``same_as``, ``short`` and ``bitmap``.

    ``same_as`` is an earlier document of the partition with an equal set, if there is one. Otherwise
    ``short`` has the shingles whose lists must be merged, the rarest first, and ``bitmap`` is that of the whole set.
    """
    grams, counts = frequent_shingles(docs, size)
    known = docs.sparkSession.sparkContext.broadcast((grams, counts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = known.value
        first: dict[bytes, int] = {}
        for batch in (s for b in batches for s in _slices(b)):
            ids, sizes, same, short, bitmaps = batch.column("doc_id").to_pylist(), [], [], [], []
            for doc_id, shingles in zip(ids, shingle_sets(batch.column("text").to_pylist(), size)):
                n = len(shingles)
                sizes.append(n)
                if not n or doc_id is None:
                    same.append(None)
                    short.append(None)
                    bitmaps.append(None)
                    continue
                earlier = first.setdefault(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), doc_id)
                same.append(earlier if earlier != doc_id else None)
                if earlier != doc_id:
                    short.append(None)
                    bitmaps.append(None)
                    continue
                at = np.searchsorted(grams, shingles)
                at[at == len(grams)] = 0
                seen = np.where(grams[at] == shingles, counts[at], 0) if len(grams) else np.zeros(n, np.int64)
                kept = n - -(-percent * n // 100) + 1
                short.append(shingles[np.argsort(seen, kind="stable")[:kept]].view(np.int64))
                bitmaps.append(parity_bitmap(shingles))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()),
                                   pa.array(short, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "same_as", "short", "bitmap"])

    return rewritten(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, same_as long, short array<long>, bitmap array<long>"), "short-lists")


def likely_in(docs: DataFrame, ids: DataFrame, bits: int = 1 << 27) -> DataFrame:
    """All rows of ``docs`` (doc_id, text) whose doc_id is in ``ids``, and few others.

    A hashed bitmap of fixed size removes most other rows where they are read, so their texts are never
    shuffled; a join by doc_id must follow. A full bitmap would only remove fewer.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    marks = ids.select(place.alias("place")).select(
        F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
    found = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(T.BooleanType())
    def likely(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return docs.where("doc_id is not null").where(likely(place))


def linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough, compared shingle by shingle."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in _slices(b, 200)):
            left = shingle_sets(batch.column("text_a").to_pylist(), size)
            right = shingle_sets(batch.column("text_b").to_pylist(), size)
            keep = []
            for x, y in zip(left, right):
                common = overlap(x, y)
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = materialize(pairs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    side = lambda k: likely_in(texts, pairs.select(F.col(k).alias("doc_id"))).select(
        F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long").distinct())


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two documents can reach the needed overlap if the list they meet in is the first they share.

    Each name with ``{}`` for ``n`` and ``p`` gives a document's number of shingles and how many come before.
    """
    n, p, m, q = (F.col(name.format(c)) for name in (one, other) for c in "np")
    return (100 + percent) * F.least(n - p, m - q) >= percent * (n + m)


def _differ_little(one: str, other: str, percent: int) -> Column:
    """Whether the bitmaps of two documents leave it open that their sets are similar enough.

    Each name with ``{}`` for ``n`` and ``bitmap`` gives a document's number of shingles and its bitmap.
    """
    n, x, m, y = (F.col(name.format(c)) for name in (one, other) for c in ("n", "bitmap"))
    apart = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(1, BITMAP_WORDS)), F.bit_count(x[0].bitwiseXOR(y[0])))
    return (100 + percent) * apart <= (100 - percent) * (n + m)


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """The lists worth merging, each with one of its documents as ``hub``: gram, doc_id, n, p, hub.

    The hub has the fewest shingles before the shared one. Rare shingles come first, so among edited copies of a text it
    is the one with the fewest edits, and most others are linked with it.

    Most lists have one document only and end here. A passage that several documents share gives many lists with the
    same documents; the first of them, which all these documents have before the others, stands for all. Equal members
    are told by hashes, like equal shingles.
    """
    of_list = Window.partitionBy("gram")  # joining the lists with their sizes would move all of them twice
    shared = rewritten(lists.withColumns({"first": F.min("doc_id").over(of_list), "last": F.max("doc_id").over(of_list)})
                       .where("first < last").select("gram", "doc_id", "n", "p"), "shared-lists")
    found = shared.groupBy("gram").agg(
        F.min(F.struct("p", "doc_id", "n")).alias("hub"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        F.count("*").alias("k"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.sum(F.hash("doc_id").cast("long")).alias("y"), F.sum("p").alias("place"))
    distinct = (found.groupBy("first", "last", "k", "x", "y").agg(F.min(F.struct("place", "gram", "hub")).alias("one"))
                .select("one.gram", "one.hub"))
    return rewritten(shared.join(distinct, "gram"), "distinct-lists")


def _hub_meetings(lists: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each list's hub and another document of the list that may be linked."""
    pairs = (lists.where(F.col("doc_id") != F.col("hub.doc_id")).where(_may_link("{}", "hub.{}", percent))
             .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    side = lambda k: bitmaps.select(F.col("doc_id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in ("n", "bitmap")))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(_differ_little("{}_a", "{}_b", percent))
            .select("a", "b").distinct())


def _outside_meetings(lists: DataFrame, groups: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components of ``groups`` that share a list and may still be linked."""
    parts = rewritten(lists.join(groups, F.col("doc_id") == F.col("node"), "left")
                      .select("gram", "doc_id", "n", "p", F.coalesce("component", "doc_id").alias("part")), "list-parts")
    largest = (parts.groupBy("gram", "part").agg(F.count("*").alias("k")).groupBy("gram")
               .agg(F.max(F.struct("k", "part")).alias("top"), F.count("*").alias("parts")))
    still_open = rewritten(parts.join(largest.where("parts > 1"), "gram")
                           .join(bitmaps, ["doc_id", "n"])
                           .select("gram", "doc_id", "n", "p", "part", (F.col("part") != F.col("top.part")).alias("outside"),
                                   "bitmap"), "open-lists")
    other = still_open.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "p", "part", "outside", "bitmap")))
    return (still_open.where("outside").join(other, "gram")
            .where("part <> part_b and (not outside_b or doc_id < doc_id_b)").where(_may_link("{}", "{}_b", percent))
            .where(_differ_little("{}", "{}_b", percent))
            .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct())


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked with.

    Documents are linked when ``100 * shared shingles >= percent * all shingles of both``. ``docs`` needs
    doc_id and text; further columns are ignored. Null and wordless texts have no shingles and no links;
    a null doc_id gets a null component. Rows that repeat a doc_id share one component. An empty table
    gives an empty result.
    """
    described = short_lists(docs, size, percent)
    lists = (described.where(F.col("short").isNotNull())
             .select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("short").alias("p", "gram")))
    shared = _distinct_lists(lists)
    bitmaps = described.where("bitmap is not null").select("doc_id", F.col("n_shingles").alias("n"), "bitmap")
    links = materialize(linked(_hub_meetings(shared, bitmaps, percent), docs, size, percent)
                        .union(described.where("same_as is not null").select("same_as", "doc_id")))
    rest = _outside_meetings(shared, connected_components(links), bitmaps, percent)
    groups = connected_components(links.union(linked(rest, docs, size, percent)))
    return (described.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest doc_id, all columns unchanged.

    Rows without a doc_id belong to no group and stay. Rows that repeat a doc_id with another text are documents of
    their own; of those that repeat the text too, one stays.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(doc_id, "text")
    known = docs.where(doc_id.isNotNull())
    groups = near_copies(known.select(key.alias("doc_id"), "text"), size, percent)
    chosen = (groups.groupBy(F.col("doc_id").alias("k")).agg(F.min("component_id").alias("component"))
              .join(known.groupBy(key.alias("k")).agg(F.min(doc_id).alias("id")), "k")
              .groupBy("component").agg(F.min(F.struct("id", "k")).alias("first")).select("first.k"))
    rows = known.select(F.struct("*").alias("row"), key.alias("k"))
    first = rows.join(chosen, "k", "left_semi").withColumn(
        "i", F.row_number().over(Window.partitionBy("k").orderBy(F.xxhash64("row")))).where("i = 1")
    return first.select("row.*").union(docs.where(doc_id.isNull()))
