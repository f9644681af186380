"""Quality filtering with a learned decision list.

Each text is reduced to a handful of counts inside Spark's own expressions. From labelled documents,
sequential covering learns an ordered list of rules such as ``symbol_share > 0.2 and n_words <= 400``:
a rule is grown by the threshold with the largest information gain, pruned on rows held back from growing,
and the rows it covers leave before the next rule is learned. The list is applied as one conditional
expression. Learning reads only histograms (features x cut points), never rows, so all labelled documents
count and the driver holds a fixed amount.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import materialize
from ledgerlens.llm.common import words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` or ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.cut if self.above else value <= self.cut


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row, whatever its columns are called) and ``stats`` (a struct of counts).

    ``stats`` holds n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line), n_repeat_words (words inside
    three-word windows that occur twice or more in the text), n_upper and n_marks (capital letters, and
    ``!`` or ``?``). A null or empty text has zeros throughout. Windows are compared by 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kept_only = lambda chars: F.length(F.regexp_replace(body, f"[^{chars}]+", "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(F.struct("*").alias("row"), words(F.col(text)).alias("w"), lines.alias("lines"),
                       kept_only(r"#*$%&|<>").alias("n_symbols"), kept_only(r"\p{Lu}").alias("n_upper"),
                       kept_only("!?").alias("n_marks"))
    window = lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2))
    hashed = base.select("row", "n_symbols", "n_upper", "n_marks", F.size("w").cast("long").alias("n_words"),
                         F.length(F.concat_ws("", "w")).cast("long").alias("word_chars"),
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                         F.slice(F.transform("w", window), 1, F.greatest(F.size("w") - 2, F.lit(0))).alias("h"))
    # Only texts with a repeated window need to know where; sorting brings equal windows together.
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    placed = hashed.withColumn("at", F.when(repeats, F.sort_array(F.transform(
        "h", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))).drop("h")
    twice = lambda x, i: ((x["h"] == F.get("at", i - 1)["h"]) | (x["h"] == F.get("at", i + 1)["h"]))
    starts = F.sort_array(F.transform(F.filter("at", lambda x, i: F.coalesce(twice(x, i), F.lit(False))),
                                      lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda a, i: F.struct((i + 3).alias("end"),
                                                (a["n"] + 3 - F.greatest(a["end"] - i, F.lit(0))).alias("n")))
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_upper", "n_marks")
    return placed.select("row", F.struct(*counts, F.coalesce(covered["n"], F.lit(0)).cast("long")
                                         .alias("n_repeat_words")).alias("stats"))


def features(stats: Column) -> Column:
    """What rules may test: shares that do not depend on a text's length, and its number of words."""
    share = lambda a, b: F.coalesce(F.try_divide(stats[a].cast("double"), stats[b].cast("double")), F.lit(0.0))
    return F.struct(stats["n_words"].cast("double").alias("n_words"), share("word_chars", "n_words").alias("word_length"),
                    share("n_symbols", "n_words").alias("symbol_share"), share("n_marks", "n_words").alias("mark_share"),
                    share("n_upper", "word_chars").alias("upper_share"),
                    share("n_dup_lines", "n_lines").alias("dup_line_share"),
                    share("n_repeat_words", "n_words").alias("repeat_share"))


def base_failed(stats: Column) -> Column:
    """Fixed limits that hold whatever was learned: too short, or mostly repetition."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, cuts: int = 32,
                min_precision: float = 0.8) -> list[list[Condition]]:
    """Rules that recognise bad documents, in order, from columns ``f`` (features), ``bad``, ``held`` (booleans).

    ``held`` rows prune and judge a rule, the others grow it. A rule is kept if, of the held rows that it
    covers, at least ``min_precision`` are bad (with one good row added, so that few rows prove little).
    Without bad or without good rows the list is empty, which keeps everything.
    """
    names = labelled.schema["f"].dataType.fieldNames()
    flat = materialize(labelled.select("f", "bad", "held"))
    points = flat.select("f.*").approxQuantile(names, [i / cuts for i in range(cuts)], 0.001)
    points = {n: sorted(set(p)) for n, p in zip(names, points)}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule = _grow(flat, points, rules, max_conditions)
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on the held rows.
        worth = lambda c: c[1] / (c[1] + c[0] + 1)
        best = max(range(len(rule)), key=lambda i: (worth(rule[i][1]), -i))
        if worth(rule[best][1]) < min_precision:
            break
        rules.append([c for c, _ in rule[:best + 1]])
    return rules


def _grow(flat: DataFrame, points: dict[str, list[float]], rules: list[list[Condition]],
          max_conditions: int) -> list[tuple[Condition, tuple[int, int]]]:
    """One rule for the rows that no earlier rule covers: each condition with the held rows (good, bad) left by it."""
    rest = flat.where(~_any(rules, F.col("f")))
    rule: list[tuple[Condition, tuple[int, int]]] = []
    while len(rule) < max_conditions:
        counts = _histogram(rest, points)
        total = [sum(v[k] for v in counts[next(iter(points))].values()) for k in range(4)]
        good, bad = total[0], total[1]
        if not bad or rule and not good:
            break
        found = []
        for name, cut_points in points.items():
            below = [0, 0, 0, 0]
            for at, cut in enumerate(cut_points):
                below = [a + b for a, b in zip(below, counts[name].get(at, (0, 0, 0, 0)))]
                for above in (False, True):
                    left = [t - b for t, b in zip(total, below)] if above else below
                    if left[1]:
                        gain = left[1] * (math.log2(left[1] / (left[0] + left[1])) - math.log2(bad / (good + bad)))
                        found.append((gain, name, above, -cut, (left[2], left[3])))
        gain, name, above, cut, held = max(found, default=(0, "", False, 0, (0, 0)))
        if gain <= 1e-9:
            break
        rule.append((Condition(name, above, -cut), held))
        rest = rest.where(rule[-1][0].holds(F.col("f")))
    return rule


def _histogram(rest: DataFrame, points: dict[str, list[float]]) -> dict[str, dict[int, tuple[int, ...]]]:
    """Per feature and cut interval: good and bad rows for growing, then good and bad held rows."""
    at_most = lambda n: F.size(F.filter(F.array(*map(F.lit, points[n])), lambda c: c < F.col("f")[n]))
    pairs = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), at_most(n).alias("at")) for n in points)))
    count = lambda held, bad: F.count_if((F.col("held") == held) & (F.col("bad") == bad))
    rows = (rest.select("held", "bad", pairs.alias("p")).groupBy("p.name", "p.at")
            .agg(count(False, False), count(False, True), count(True, False), count(True, True)).collect())
    found: dict[str, dict[int, tuple[int, ...]]] = {n: {} for n in points}
    for name, at, *counts in rows:
        found[name][at] = tuple(counts)
    return found


def _any(rules: list[list[Condition]], f: Column) -> Column:
    """True if some rule holds: an ordered conditional, one branch per rule."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        holds = rule[0].holds(f)
        for condition in rule[1:]:
            holds = holds & condition.holds(f)
        verdict = F.when(holds, True).otherwise(verdict)
    return verdict


def learn_from_labels(measured: DataFrame, labels: DataFrame, **options) -> list[list[Condition]]:
    """Rules from documents measured by ``with_statistics`` and ``labels`` (doc_id, quality 0 or 1).

    Labels without a document, a doc_id or a quality are ignored; a document labelled both ways counts as
    bad. Documents that the base limits reject teach nothing new and are left out. A third of the rest,
    chosen by hash of the id, is held back for pruning.
    """
    quality = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
               .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    rows = measured.where(~base_failed(F.col("stats"))).select(F.col("row.doc_id").alias("doc_id"), features(F.col("stats")).alias("f"))
    return learn_rules(rows.join(quality, "doc_id")
                       .select("f", "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")), **options)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``stats``, ``base_failed`` and ``kept``.

    ``docs`` needs doc_id and text; further columns are ignored. A null or empty text fails the base
    limits. Repeated rows are judged each for itself. An empty table gives an empty result.
    """
    measured = materialize(with_statistics(docs.select("doc_id", "text"))
                           .select(F.struct("row.doc_id").alias("row"), "stats"))
    rules = learn_from_labels(measured, labels)
    failed = base_failed(F.col("stats"))
    return measured.select("row.doc_id", "stats", failed.alias("base_failed"),
                           (~failed & ~_any(rules, features(F.col("stats")))).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that the base limits and learned rules keep, with all their columns unchanged.

    Rules are learned from about ``sample`` labelled documents, chosen by hash of the id, so that only their texts are
    measured twice. Null and empty texts fail the base limits and go; repeated rows are judged each for itself; an empty
    table gives an empty result.
    """
    share = -(-labels.count() // sample) or 1
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    # Of bounded size by the sample, so the texts stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    measured = materialize(with_statistics(labelled).select(F.struct("row.doc_id").alias("row"), "stats"))
    rules = learn_from_labels(measured, labels)
    good = ~base_failed(F.col("stats")) & ~_any(rules, features(F.col("stats")))
    # Always true, but not deterministic: so the filter stays above the statistics instead of being pushed
    # below them, where each mention of a count would compute it anew.
    counted = F.monotonically_increasing_id() >= 0
    return with_statistics(docs).select("row", (good & counted).alias("good")).where("good").select("row.*")
