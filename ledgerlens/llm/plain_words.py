"""Words for comparing texts with each other: runs of digits, letters and non-ASCII characters, A to Z in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TABLE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def spaced(text: str | None) -> bytes:
    """A text as UTF-8 with each separator as a space; ``split()`` gives its words. A null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE)


def plain_words(text: Column) -> Column:
    """The same words, as an array."""
    lower = F.translate(F.coalesce(text, F.lit("")), _LETTERS, _LETTERS.lower())
    return F.array_remove(F.split(lower, SEPARATORS), "")
