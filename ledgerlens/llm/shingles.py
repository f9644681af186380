"""Word shingles of texts as sets of 64-bit hashes, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    Letters A to Z count as lower case, words end at ASCII white space. A text with fewer words is one
    shingle; a null text or one without words has an empty set.
    """
    for text in texts:
        # On bytes, lower() changes A to Z only and split() knows ASCII white space only.
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        if not words:
            yield np.empty(0, np.uint64)
            continue
        hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        width = min(size, len(words))
        mixed = hashes[:len(words) - width + 1].copy()
        for k in range(1, width):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD + hashes[k:len(mixed) + k]
        mixed = np.sort(mixed ^ (mixed >> np.uint64(29)) if width == size else ~mixed)
        yield mixed[np.append(True, mixed[1:] != mixed[:-1])]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets, probing the longer one for each value of the shorter."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
