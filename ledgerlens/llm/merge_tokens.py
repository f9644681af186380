"""Encoding with merge-type SentencePiece vocabularies, and decoding.

A word's characters start as its symbols. An agenda holds every pair of neighbours that forms a vocabulary
piece, best score first and leftmost among equals; taking a pair merges it and adds the pairs that the new
symbol forms with its neighbours. What is in no piece falls back to bytes. Where no piece reaches across a
boundary, both sides are independent: so each distinct word is encoded once per worker. Every newly encoded
word is checked against the sentencepiece library within its Arrow batch.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TOKENS = "struct<ids:array<int>,decoded:string>"
_TOKENS = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
#: Memory for encoded words per Python worker; when full, it starts afresh.
REMEMBERED_BYTES = 64_000_000
#: What a remembered word takes beside its characters and ids; longer words than this are not remembered.
WORD_BYTES, LONGEST_WORD = 200, 64
#: Up to this length a list is searched faster than a heap is kept in order.
SHORT_WORD = 40
NO_PIECE = float("inf")


class MergeEncoder:
    """Encodes texts with the pieces and scores of one SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.vocab_size())
        self.pieces = {p.id_to_piece(i): i for i in ids if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))}
        self.costs = {piece: -p.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = p.is_byte(self.bytes[0])
        self.letters = f"[{re.escape(''.join(sorted({c for c in chain.from_iterable(self.pieces) if c.isalpha()})))}]"
        self.words = re.compile(self._word_pattern())
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _word_pattern(self) -> str:
        """The finest cut that no piece crosses: letters from other characters, else at word marks, else none."""
        inner = [piece.lstrip(MARK) for piece in self.pieces]
        if any(MARK in piece for piece in inner):
            return r"(?s).+"
        other = f"[^{MARK}{self.letters[1:]}"
        if any(re.search(f"{self.letters}{other}|{other}{self.letters}", piece) for piece in inner):
            return f"{MARK}*[^{MARK}]+|{MARK}+"
        return f"{MARK}*(?:{self.letters}+|{other}+)|{MARK}+"

    def merge(self, word: str) -> list[int]:
        """The ids of one word, by the agenda. That of a short word is a plain list of costs, which needs no upkeep."""
        return self._merge_long(word) if len(word) > SHORT_WORD else self._merge_short(word)

    def _merge_short(self, word: str) -> list[int]:
        symbols, cost = list(word), self.costs.get
        pairs = list(map(add, word, word[1:]))
        agenda = [cost(pair, NO_PIECE) for pair in pairs]
        while agenda and (best := min(agenda)) < NO_PIECE:
            i = agenda.index(best)
            symbols[i:i + 2] = [piece] = [pairs[i]]
            del agenda[i], pairs[i]
            if i:
                pairs[i - 1] = pair = symbols[i - 1] + piece
                agenda[i - 1] = cost(pair, NO_PIECE)
            if i < len(agenda):
                pairs[i] = pair = piece + symbols[i + 1]
                agenda[i] = cost(pair, NO_PIECE)
        return self._all_ids(symbols)

    def _merge_long(self, word: str) -> list[int]:
        symbols: list[str | None] = [*word, None]  # the last one is no symbol but an end
        before, after = list(range(-1, len(word))), list(range(1, len(word) + 2))
        costs = self.costs
        agenda = [(costs[pair], i, i + 1, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged elsewhere since
            symbols[left], symbols[right] = piece, None
            following = after[left] = after[right]
            before[following] = left
            if (i := before[left]) >= 0 and (pair := symbols[i] + piece) in costs:
                heapq.heappush(agenda, (costs[pair], i, left, pair))
            if following < len(word) and (pair := piece + symbols[following]) in costs:
                heapq.heappush(agenda, (costs[pair], left, following, pair))
        return self._all_ids(filter(None, symbols))

    def _all_ids(self, symbols: Iterable[str]) -> list[int]:
        symbols = list(symbols)
        try:
            return [self.pieces[symbol] for symbol in symbols]
        except KeyError:
            return list(chain.from_iterable(map(self._ids, symbols)))

    def _ids(self, symbol: str) -> Iterable[int]:
        if symbol in self.pieces:
            return (self.pieces[symbol],)
        return [self.bytes[b] for b in symbol.encode()] if self.fallback else (self.library.unk_id(),)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.words.findall(t) for t in self.library.normalize(texts)]
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        new = list(set(chain.from_iterable(split)).difference(self.known))
        found = self._checked(new, [self.merge(w) for w in new])
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, found))
        encoded = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word, ids in zip(new, found):
            if len(word) > LONGEST_WORD:
                del self.known[word]
            else:
                self.held += WORD_BYTES + len(word) + 4 * len(ids)
        return encoded

    def _checked(self, words: list[str], found: list[list[int]]) -> list[list[int]]:
        """The ids ``found`` for each word, or those of the library where it disagrees: its answer holds.

        The library puts a mark before a text by itself. A word without one therefore follows another word, a
        letter or a comma, from which it is independent.
        """
        lead = ["" if w[0] == MARK else "," if re.match(self.letters, w) else "a" for w in words]
        skip = {c: len(self.library.encode(c)) for c in ("", ",", "a")}
        texts = [(c + w).removeprefix(MARK).replace(MARK, " ") for c, w in zip(lead, words)]
        return [ids[skip[c]:] if ids else own for c, own, ids in zip(lead, found, self.library.encode(texts, num_threads=1))]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, ``ids`` (no begin or end ids) and ``decoded``, the text that they stand for.

    ``model_path`` is a SentencePiece model of merge type, by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names. The calling process reads it and ships it with the
    job. ``docs`` needs doc_id and text; further columns are ignored. Null and empty texts have no ids and
    decode to an empty text. Repeated rows are encoded each for itself; an empty table gives an empty result.
    """
    model = Path(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    @F.arrow_udf(TOKENS)
    def tokens(text: pa.Array) -> pa.Array:
        encoder, parts = _encoder(model), []
        for at in range(0, max(len(text), 1), 500):
            ids = encoder.encode([t or "" for t in text.slice(at, 500).to_pylist()])
            offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            flat = np.concatenate([*ids, np.empty(0, np.int32)])
            parts.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array([encoder.library.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())],
                fields=list(_TOKENS)))
        return pa.concat_arrays(parts)

    return docs.select("doc_id", tokens("text").alias("t")).select("doc_id", "t.ids", "t.decoded")
