"""Mixing sources to target weights.

The words of each source are packed, document after document, into blocks of a fixed number of words. The
mix is made of output shards with equally many block slots. For each shard the number of slots of every
source is a multinomial draw with the target shares (stratified: slot k draws inside the k-th of equal
slices of [0, 1), which keeps counts near their mean). The slots of a source are numbered through all
shards, and a keyed pseudorandom permutation of the source's block indexes maps slot numbers to blocks; each
further pass over the source has its own permutation. So a shard's content follows from its number alone, no
block order is ever stored, and equal input gives an equal mix.

Everything is DataFrame work: a hot source is one of many (source, block) keys, and its running word offsets
come from sums over hashed sections of it, not from one window over all its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import materialize
from ledgerlens.llm.common import rewritten, words


@dataclass(frozen=True)
class MixPlan:
    """How a mix is made: ``weights`` repeat over the sources in code-point order, null last."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    max_repeats: int = 3
    block_words: int = 64
    shard_blocks: int = 4096
    sections: int = 1024
    rounds: int = 12
    seed: int = 17


def source_targets(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """One row per source: key, source_size, target and its number of blocks.

    All words of all sources are shared by weight. A source gets at most ``max_repeats`` times its size;
    what it can't take goes to the others by weight, until no source is above. Sorted by limit per weight,
    the sources at their limit come first, so one running sum finds them.
    """
    sizes = sized.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*(F.lit(float(w)) for w in plan.weights)),
                   (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(plan.weights))
    limit = F.col("source_size") * plan.max_repeats
    order = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    everything = Window.partitionBy()
    at_limit = sizes.withColumn("weight", weight).withColumn("limit", limit).select(
        "*", F.sum("source_size").over(everything).alias("total"),
        (F.sum("limit").over(order) - F.col("limit")).alias("limits_before"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("weight_left"),
    ).withColumn("full", F.col("limits_before") + F.col("limit") / F.col("weight") * F.col("weight_left")
                 <= F.col("total"))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    share = (F.col("total") - spent) * F.col("weight") / open_weight
    return at_limit.select("key", "source_size",
                           F.when(F.col("full"), F.col("limit").cast("double")).otherwise(share).alias("target"),
                           F.ceil(F.col("source_size") / plan.block_words).alias("n_blocks"))


def block_draws(targets: DataFrame, plan: MixPlan) -> DataFrame:
    """How often the mix takes each block: key, block, times (only blocks taken at least once)."""
    share = F.col("target") * F.col("n_blocks") / F.col("source_size")  # in blocks
    cumulative = Window.orderBy("key")
    everything = cumulative.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = targets.where("source_size > 0").withColumn("slots", share).select(
        "key", "n_blocks", F.sum("slots").over(everything).alias("all_slots"),
        F.sum("slots").over(cumulative).alias("up_to"),
        F.lag(F.lit(1)).over(cumulative).isNull().alias("first"),
        F.lead(F.lit(1)).over(cumulative).isNull().alias("last"), "slots")
    shards = F.ceil(F.col("all_slots") / plan.shard_blocks)
    per_shard = F.ceil(F.col("all_slots") / shards)
    counted = shares.withColumn("per_shard", per_shard).withColumn("shard", F.explode(F.sequence(F.lit(1), shards)))

    def drawn_below(bound: Column) -> Column:
        """How many of the shard's slots draw a number below ``bound``, slot k drawing from [k, k + 1)."""
        slot = F.floor(bound)
        chance = F.pmod(F.xxhash64(F.lit(plan.seed), "shard", slot), F.lit(1 << 30)) / float(1 << 30)
        return slot + F.when(chance < bound - slot, 1).otherwise(0)

    scale = F.col("per_shard") / F.col("all_slots")
    upper = F.when(F.col("last"), F.col("per_shard")).otherwise(drawn_below(F.col("up_to") * scale))
    # The same expression for a source's upper and its follower's lower bound, so that no slot is lost.
    lower = F.coalesce(F.lag("upper").over(Window.partitionBy("shard").orderBy("key")), F.lit(0))
    draws = counted.withColumn("upper", upper).withColumn("draws", F.col("upper") - lower)
    offset = F.sum("draws").over(Window.partitionBy("key").orderBy("shard")) - F.col("draws")
    # Few (source, shard) rows become many slots: deal the rows out before they grow.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (draws.withColumn("offset", offset).where("draws > 0").repartition(tasks, "key", "shard")
             .select("key", "n_blocks", F.explode(F.sequence("offset", F.col("offset") + F.col("draws") - 1)).alias("slot"))
             .withColumn("turn", F.floor(F.col("slot") / F.col("n_blocks")))
             .where(F.col("turn") < plan.max_repeats))  # a draw past the last turn stays an empty slot
    block = _permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), plan, "key", "turn")
    return slots.select("key", block.alias("block")).groupBy("key", "block").agg(F.count("*").alias("times"))


def _permuted(index: Column, n: Column, plan: MixPlan, *keys: str) -> Column:
    """A pseudorandom permutation of 0 .. n - 1 chosen by ``keys``: in each round an index may swap with its mirror."""
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(F.lit(plan.seed), r, *keys), n) + n - x, n)
        coin = F.xxhash64(F.lit(plan.seed + 1), r, F.greatest(x, mirror), *keys)
        return F.when(coin > 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(plan.rounds)), index.cast("long"), swap)


def mixed_blocks(docs: DataFrame, plan: MixPlan, *carry: str) -> DataFrame:
    """One row per document: ``row`` (its columns ``carry``), ``size``, ``source_size``, ``target`` and ``parts``.

    ``parts`` are the stretches of the document that lie in blocks of the mix: first word (from 0), number
    of words, and how often the mix takes them. A document without words has none.
    """
    source = F.col("source").cast("string")
    key = F.when(source.isNull(), "null").otherwise(F.concat(F.lit("source "), source))
    # Texts are written once with a row number; all that follows moves numbers only.
    whole = rewritten(docs.select(F.monotonically_increasing_id().alias("n"), F.struct(*carry).alias("row"),
                                  "doc_id", source.alias("source"), key.alias("key"),
                                  F.size(words(F.col("text"))).cast("long").alias("size")), "mix")
    sized = whole.drop("row").withColumn("section", F.pmod(F.xxhash64("doc_id"), F.lit(plan.sections)))
    targets = materialize(source_targets(sized, plan))
    sections = (sized.groupBy("key", "section").agg(F.sum("size").alias("words"))
                .withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("section")) - F.col("words"))
                .drop("words"))
    within = Window.partitionBy("key", "section").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(sections, ["key", "section"]).withColumn("start", F.col("start") + F.col("before")))
    b = plan.block_words
    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0")
              .select("n", "key", "start", end.alias("end"),
                      F.explode(F.sequence(F.floor(F.col("start") / b), F.floor((end - 1) / b))).alias("block"))
              .join(block_draws(targets, plan).hint("merge"), ["key", "block"])  # grows with the data: no broadcast
              .select("n", F.struct((F.greatest("start", F.col("block") * b) - F.col("start")).alias("first"),
                                    (F.least("end", (F.col("block") + 1) * b)
                                     - F.greatest("start", F.col("block") * b)).alias("words"), "times").alias("part"))
              .groupBy("n").agg(F.sort_array(F.collect_list("part")).alias("parts")))
    nothing = F.array().cast("array<struct<first:bigint,words:bigint,times:bigint>>")
    return (whole.join(pieces.hint("merge"), "n", "left").join(targets.select("key", "source_size", "target"), "key")
            .select("row", "size", "source_size", "target", F.coalesce("parts", nothing).alias("parts")))


def mix_report(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words, repeats counted).

    ``docs`` needs doc_id, text and source; further columns are ignored. A null text has size 0 and gives
    nothing; a null source is a source of its own; repeated rows count as documents of their own. An empty
    table gives an empty result.
    """
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["words"] * p["times"])
    return mixed_blocks(docs, plan, "doc_id").select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document taken k times gives k rows.

    Turn t holds the words that lie in blocks taken at least t times, in order and with their white space;
    a document taken whole keeps its text as it is. ``n_chars``, where present, follows the text. Documents
    of which nothing is taken give no row.
    """
    spaced = F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    most = F.array_max(F.transform("parts", lambda p: p["times"]))
    turns = (mixed_blocks(docs, plan, "*").where(F.size("parts") > 0)
             .select("row", "size", "parts", F.explode(F.sequence(F.lit(1).cast("long"), most)).alias("turn"))
             .select("row", "size", F.filter("parts", lambda p: p["times"] >= F.col("turn")).alias("parts"),
                     spaced.alias("spaced")))
    some = F.flatten(F.transform("parts", lambda p: F.slice("spaced", (p["first"] + 1).cast("int"), p["words"].cast("int"))))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    text = F.when(taken == F.col("size"), F.col("row.text")).otherwise(
        F.regexp_replace(F.concat_ws("", some), r"\A[\x20\x09-\x0D]+", ""))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return turns.withColumn("new_text", text).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
