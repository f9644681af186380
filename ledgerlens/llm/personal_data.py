"""Personal data in texts, including disguised forms, with exact character positions.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found in the text as it stands.
Disguised ones are found in a normalised copy: a first transducer replaces look-alike characters one for one,
a second one rewrites ``(at)`` and ``(dot)`` forms and spelled-out digits and notes where each rewritten piece
came from. Matches in the copy are mapped back to the characters of the source text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("disguised", pa.bool_())]))

# Runs are matched from their first character only (look-behind) and never given back (possessive), so a
# very long run of digits or letters costs one pass.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones; full-width forms follow from their code points.
LOOKALIKES = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s",
              "х": "x", "у": "y", "ο": "o", "ν": "v", "ı": "i", "ɡ": "g", "‐": "-", "‑": "-", "–": "-", "․": "."}
_PLAIN = str.maketrans(LOOKALIKES | {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)})
_ODD = re.compile("[" + "".join(map(chr, _PLAIN)) + "]")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?ai:" + "|".join(DIGIT_WORDS) + ")"
#: Domain endings that let plain words such as "ann at example dot org" count as an address.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "co", "uk", "us", "eu", "de", "fr", "es", "it", "nl", "ch", "at")
_FORMS = (
    r"(?P<at>\s{0,3}[(\[{<]\s{0,3}(?:at|@)\s{0,3}[)\]}>]\s{0,3})"
    r"|(?P<dot>\s{0,3}[(\[{<]\s{0,3}(?:dot|\.)\s{0,3}[)\]}>]\s{0,3})"
    rf"|(?P<words>(?<=[a-z0-9]) at (?=(?:[a-z0-9-]{{1,63}} dot ){{1,5}}(?:{'|'.join(ENDINGS)})\b))"
    r"|(?P<point>(?<=[a-z0-9]) dot (?=[a-z0-9]))")
#: A number word beside a number may belong to it ("+1 five five five 867 5309") or not ("one 4111 ..."), so texts
#: are read both ways: with every number word as a digit, and with long runs of them only.
_READINGS = tuple(re.compile(rf"{_FORMS}|(?P<digits>\b{_DIGIT}(?:[ -]{_DIGIT}){{{more},}}\b)", re.IGNORECASE)
                  for more in (0, 3))
_HINT = re.compile(rf"[(\[{{<]\s{{0,3}}(?:at|dot|@|\.)\s{{0,3}}[)\]}}>]| dot "
                   rf"|\b{_DIGIT}[ ().-]++(?:[0-9]|{_DIGIT}\b)|[0-9][ ().-]++{_DIGIT}\b", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of everything written openly, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def normalised(text: str, rewrites: re.Pattern) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """The undisguised text, and a function from a span in it to the span in ``text`` that it came from."""
    plain = text.translate(_PLAIN)
    pieces, starts, sources, done, length = [], [0], [(0, None)], 0, 0
    for m in rewrites.finditer(plain):
        new = ("@" if m.lastgroup in ("at", "words") else "." if m.lastgroup in ("dot", "point")
               else "".join(DIGIT_WORDS[w.lower()] for w in re.split("[ -]", m[0])))
        pieces += [plain[done:m.start()], new]
        length += m.start() - done
        starts += [length, length + len(new)]
        sources += [(m.start(), m.end()), (m.end(), None)]
        length, done = length + len(new), m.end()
    pieces.append(plain[done:])

    def back(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (a, rewritten), (b, last) = sources[i], sources[j]
        return a if rewritten else a + start - starts[i], last or b + end - starts[j]

    return "".join(pieces), back


def find_spans(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind. Disguised ones may overlap a span that is written openly, as where
    only part of an address is disguised, but never lie inside one."""
    if not text:
        return []
    found = {(a, False, -b, k) for a, k, b in plain_spans(text)}
    if _HINT.search(text) or not text.isascii() and _ODD.search(text):
        copies = {copy: back for copy, back in (normalised(text, r) for r in _READINGS) if copy != text}
        for copy, back in copies.items():
            for a, k, b in plain_spans(copy):
                a, b = back(a, b)
                found.add((a, True, -b, k))
    # How far the spans so far reach: those written openly, and the disguised ones of each kind.
    spans, covered, reach = [], 0, [0] * len(KINDS)
    for a, disguised, b, k in sorted(found):
        b = -b
        if not disguised:
            covered = max(covered, b)
        elif b <= max(covered, reach[k]):
            continue
        else:
            reach[k] = b
        spans.append((a, k, b, disguised))
    return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in sorted(spans)]


@F.arrow_udf(SPANS)
def personal_spans(text: pa.Array) -> pa.Array:
    """Column function: the spans of each text; positions count characters, ends are exclusive. Null gives none."""
    return pa.array([find_spans(t) for t in text.to_pylist()], _SPANS)


@F.arrow_udf(T.StringType())
def masked(text: pa.Array) -> pa.Array:
    """Column function: each text with its spans replaced by their kind, such as ``<EMAIL>``. Null stays null."""
    def mask(t: str | None) -> str | None:
        parts, done = [], 0
        for s in find_spans(t):
            if s["start"] >= done:
                parts += [t[done:s["start"]], f"<{s['kind'].upper()}>"]
            done = max(done, s["end"])
        return "".join(parts) + t[done:] if parts else t

    return pa.array(map(mask, text.to_pylist()), pa.string())


def joined(spans: Column) -> Column:
    """Spans as text, such as ``email:3:17,ip:20:28``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its ``spans``.

    ``docs`` needs doc_id and text; further columns are ignored. Null and empty texts have no spans, repeated
    rows are searched each for itself, an empty table gives an empty result.
    """
    return docs.select("doc_id", personal_spans("text").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, where present, follows the text."""
    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
