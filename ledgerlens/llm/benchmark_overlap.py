"""Find and remove benchmark items that have leaked into training documents.

The items' word sequences form one suffix automaton: each state stands for word runs that occur at the same places in
the items. A document is read word by word. The automaton then always knows the longest run ending at the current word
that some item contains. Runs of ``window`` words or more are marked, as are whole items shorter than that.

The automaton is small beside the documents and goes to every task. Items beyond ``BLOCK_WORDS`` words are searched
for in blocks, one pass over the documents each, so memory does not grow with the benchmark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import rewritten
from ledgerlens.llm.plain_words import SEPARATORS, plain_words, spaced

WINDOW = 10
#: Item words in one automaton. Each takes some 500 bytes in every Python worker.
BLOCK_WORDS = 100_000
#: Longer items are cut into overlapping pieces of about this many words, which have the same windows.
PIECE_WORDS = 10_000

FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
Span = tuple[int, int]


class ItemAutomaton:
    """The suffix automaton of several word sequences, each with a name."""

    def __init__(self, items: Iterable[tuple[str, list[str]]], window: int = WINDOW):
        self.window, self.words = window, {}
        self.following: list[dict[int, int]] = [{}]
        self.shorter, self.longest = [-1], [0]  # per state: the state of its next shorter runs, its longest run
        sequences = [(name, [self.words.setdefault(w.encode(), len(self.words)) for w in words]) for name, words in items]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extended(last, word)
        self._name_windows(sequences)

    def _state(self, following: dict[int, int], longest: int, shorter: int) -> int:
        self.following.append(following)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.longest) - 1

    def _extended(self, last: int, word: int) -> int:
        """The state of the run of ``last`` with ``word`` after it, added where it is new."""
        if word in self.following[last]:
            return self._exact(last, word)
        new, at = self._state({}, self.longest[last] + 1, 0), last
        while at >= 0 and word not in self.following[at]:
            self.following[at][word] = new
            at = self.shorter[at]
        if at >= 0:
            self.shorter[new] = self._exact(at, word)
        return new

    def _exact(self, at: int, word: int) -> int:
        """The state after ``at`` by ``word``, split off if that one also stands for longer runs."""
        target = self.following[at][word]
        if self.longest[target] == self.longest[at] + 1:
            return target
        split = self._state(dict(self.following[target]), self.longest[at] + 1, self.shorter[target])
        self.shorter[target] = split
        while at >= 0 and self.following[at].get(word) == target:
            self.following[at][word] = split
            at = self.shorter[at]
        return split

    def _name_windows(self, sequences: list[tuple[str, list[int]]]) -> None:
        """Per state, ``named``: the items that have the window its runs end in. ``whole``: short items they end in."""
        named: dict[int, set[str]] = defaultdict(set)
        whole: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for name, sequence in sequences:
            state = 0
            for at, word in enumerate(sequence):
                state = self.following[state][word]
                while self.longest[self.shorter[state]] >= self.window:
                    state = self.shorter[state]  # still ends in the same window
                if at + 1 >= self.window:
                    named[state].add(name)
            if 0 < len(sequence) < self.window:
                whole[state].add((len(sequence), name))
        self.named, self.whole = [()] * len(self.longest), [()] * len(self.longest)
        for state in sorted(range(1, len(self.longest)), key=self.longest.__getitem__):
            above = self.shorter[state]
            self.named[state] = self.named[above] if self.longest[above] >= self.window else tuple(named.get(state, ()))
            self.whole[state] = self.whole[above] + tuple(whole[state]) if state in whole else self.whole[above]

    def search(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Marked stretches of ``words`` (end exclusive, apart from each other) and the items found there."""
        following, shorter, longest, whole, window = self.following, self.shorter, self.longest, self.whole, self.window
        spans: list[Span] = []
        items: set[str] = set()
        state = size = 0
        for end, word in enumerate(map(self.words.get, words), 1):
            if word is None:
                state = size = 0
                continue
            while state and word not in following[state]:
                state = shorter[state]
                size = longest[state]
            state = following[state].get(word, 0)
            size = size + 1 if state else 0
            if size >= window:
                _mark(spans, end - size, end)
                items.update(self.named[state])
            if whole[state]:
                for length, name in whole[state]:
                    if length <= size:
                        _mark(spans, end - length, end)
                        items.add(name)
        return spans, items


def _mark(spans: list[Span], start: int, end: int) -> None:
    while spans and spans[-1][1] >= start:
        last = spans.pop()
        start, end = min(start, last[0]), max(end, last[1])
    spans.append((start, end))


def _item_blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[str]]]]:
    """The items' words in blocks of about BLOCK_WORDS; at least one block."""
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), plain_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = named.where(F.size("w") > 0).select("name", "w", F.explode(starts).alias("start")).select(
        "name", F.slice("w", F.col("start") + 1, PIECE_WORDS + window - 1).alias("w"), "start")
    blocks = -(-(pieces.agg(F.sum(F.size("w"))).first()[0] or 1) // BLOCK_WORDS)
    for block in range(blocks):
        yield [(r.name, r.w) for r in pieces.where(F.pmod(F.xxhash64("name", "start"), F.lit(blocks)) == block)
               .select("name", "w").distinct().collect()]


def _finder(automaton: ItemAutomaton, docs: DataFrame):
    """A function of a text column, and of what earlier blocks have found there, if any."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf(FOUND)
    def find(text: pa.Array, *before: pa.Array) -> pa.Array:
        rows = []
        for at, value in enumerate(text):
            words = spaced(value.as_py()).split()
            spans, items = shared.value.search(words)
            if before:
                known = before[0][at].as_py()
                spans = sorted([*spans, *((s["start"], s["end"]) for s in known["spans"])])
                items |= set(known["items"])
            merged: list[Span] = []
            for start, end in spans:
                _mark(merged, start, end)
            rows.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in merged], "items": sorted(items)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return find


def _searched(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Columns ``row`` (the input row), ``text`` and ``found``."""
    rows, found = docs.select(F.struct("*").alias("row"), "text"), None
    for items in _item_blocks(benchmark, window):
        find = _finder(ItemAutomaton(items, window), docs)
        if found is None:
            found = rows.withColumn("found", find("text"))
        else:
            found = rewritten(found, "benchmark-block").withColumn("found", find("text", "found"))
    return found


def hit_words(spans: Column) -> Column:
    """How many words lie in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, ``spans`` and ``items``.

    ``spans`` are the stretches of words (counted from 0, end exclusive) that consist of windows of items, ``items`` the
    sorted ids, as strings, of the items that these windows are from. ``docs`` needs doc_id and text, ``benchmark``
    item_id and text; further columns are ignored. Null and empty texts have no words, items without words are never
    found, and an item without an id is named by an empty string. Repeated rows are searched each for itself; rows that
    repeat an item_id count as one item. An empty table gives an empty result.
    """
    return _searched(docs.select("doc_id", "text"), benchmark, window).select("row.doc_id", "found.*")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                          max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text, all other columns unchanged.

    Each span is cut out of its document, with the separators after it. Documents of which more than ``max_share`` of
    the words would go are dropped. Documents without a span keep their text as it is, null or not.
    """
    between = re.compile(SEPARATORS.encode())

    @F.arrow_udf("string")
    def rest(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(t, s, between) if s else t for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    found = _searched(docs, benchmark, window).where(hit_words(F.col("found.spans")) <= max_share * F.col("found.n_words"))
    return (found.select("row", rest("text", "found.spans").alias("rest"))
            .select(F.col("row").withField("text", F.col("rest")).alias("row")).select("row.*"))


def _without(text: str, spans: list[dict[str, int]], between: re.Pattern) -> str:
    raw = text.encode("utf-8", "surrogatepass")
    gaps = [m.span() for m in between.finditer(raw.lower())]
    starts = [end for start, end in gaps if end < len(raw)]  # where words begin
    if not gaps or gaps[0][0] > 0:
        starts.insert(0, 0)
    starts.append(len(raw))
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:starts[span["start"]]])
        at = starts[span["end"]]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
