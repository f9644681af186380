"""Token files: documents as ids in patched frame-of-reference blocks, with an index of block starts.

A block holds up to ``BLOCK`` ids. The block's smallest id is subtracted, and the rest is packed with as many
bits as ``PERCENTILE`` percent of the values need; larger values go to an exception list of positions and
values. A file is: blocks, then the offset of every block, each document's id and length, and a fixed tail
that says where the index starts. So a reader can begin at any block, and a training job at any token.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import rewritten, scratch_path, shared_file, spread_files, task_file

BLOCK = 4096
PERCENTILE = 95
END = np.zeros(1, "<u4").tobytes()
HEAD = "<IHHB"  # smallest id, number of ids, number of exceptions, bits
TAIL = "<QQQ"  # start of the index, blocks, documents
#: The published pattern by which byte-level tokenizers cut a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, which it cuts in half the time.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                        r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: The same for texts of Latin letters with accents and the usual punctuation; any other character matches ``NOT_LATIN``.
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[0-9²³¹¼½¾]+| ?(?:[^\w\t-\r \x85\xa0]|_)+"
                        r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
NOT_LATIN = re.compile("[^\0-\u024f\u2010-\u2027\u2030-\u205e\u20ac]")
#: Words remembered per Python worker; when full, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Longer words, and texts encoded whole, are not remembered.
LONGEST_WORD = 64


def pack(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK`` ids."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    bits = int(np.partition(rest, at := (len(rest) - 1) * PERCENTILE // 100)[at]).bit_length()
    beyond = np.flatnonzero(rest >> np.uint32(bits)) if bits < 32 else np.empty(0, np.int64)
    matrix = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return b"".join([struct.pack(HEAD, low, len(ids), len(beyond), bits), np.packbits(matrix, bitorder="little").tobytes(),
                     beyond.astype("<u2").tobytes(), rest[beyond].astype("<u4").tobytes()])


def unpack(block: bytes) -> np.ndarray:
    """The ids of one block."""
    low, n, beyond, bits = struct.unpack_from(HEAD, block)
    size = (n * bits + 7) // 8
    matrix = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(block, np.uint8, size, struct.calcsize(HEAD))
    matrix[:, :bits] = np.unpackbits(packed, count=n * bits, bitorder="little").reshape(n, bits)
    ids = np.packbits(matrix, axis=1, bitorder="little").view("<u4").ravel().copy()
    at = struct.calcsize(HEAD) + size
    ids[np.frombuffer(block, "<u2", beyond, at)] = np.frombuffer(block, "<u4", beyond, at + 2 * beyond)
    return ids + np.uint32(low)


class WordEncoder:
    """A byte-level tokenizer that encodes each distinct word once.

    Byte-level tokenizers cut texts by ``WORD`` and never merge across a cut, so each word is encoded alone
    with equal ids. Only texts that spell out one of the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if any(token in text for token in self.added):
            return [text]
        return (ASCII_WORD if text.isascii() else WORD if NOT_LATIN.search(text) else LATIN_WORD).findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [self._words(t or "") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        # As one input of ready-made words: far cheaper than an input of its own for each.
        encoded, = self.tokenizer.encode_batch([new], is_pretokenized=True, add_special_tokens=False)
        flat = np.array(encoded.ids, "<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(encoded.word_ids, int), minlength=len(new)))).tolist()
        self.known.update((word, flat[a:b]) for word, a, b in zip(new, chain([0], ends), ends))
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Encode documents in ascending doc_id order into token files; one row per file: number, path, n_ids.

    ``tokenizer_path`` is a definition for the tokenizers library, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names; ``folder`` must be shared by all executors. Every document ends with id
    0, so null and empty texts are one id long. Only files that the returned table lists are complete.
    """
    definition = Path(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    folder = folder or scratch_path(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = _encoder(shared.value), task_file(folder, ".tokens")
        doc_ids, lengths, starts, rest, offset = [], [], [], b"", 0
        with shared_file(path, write=True) as out:
            def put(ids: np.ndarray) -> None:
                nonlocal offset
                starts.append(offset)
                offset += out.write(pack(ids))

            for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
                found = [ids + END for ids in encoder.encode(batch.column("text").to_pylist())]
                doc_ids += batch.column("doc_id").to_pylist()
                lengths += [len(ids) // 4 for ids in found]
                ids = np.frombuffer(b"".join([rest, *found]), "<u4")
                whole = len(ids) // BLOCK * BLOCK
                for i in range(0, whole, BLOCK):
                    put(ids[i:i + BLOCK])
                rest = ids[whole:].tobytes()
            if rest:
                put(np.frombuffer(rest, "<u4"))
            missing = np.iinfo(np.int64).min
            out.write(np.array(starts, "<u8").tobytes()
                      + np.array([missing if d is None else d for d in doc_ids], "<i8").tobytes()
                      + np.array(lengths, "<u8").tobytes() + struct.pack(TAIL, offset, len(starts), len(doc_ids)))
        if doc_ids:
            yield pa.record_batch([[TaskContext.get().partitionId()], [path], [sum(lengths)]], ["number", "path", "n_ids"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return rewritten(ordered.mapInArrow(write, "number long, path string, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for b in batches for p, s in zip(b["path"].to_pylist(), b["start"].to_pylist())):
            with shared_file(path) as file:
                data = file.read_buffer()
            index, n_blocks, n_docs = struct.unpack_from(TAIL, data, len(data) - struct.calcsize(TAIL))
            starts = np.append(np.frombuffer(data, "<u8", n_blocks, index), np.uint64(index)).astype(int)
            doc_ids = np.frombuffer(data, "<i8", n_docs, index + 8 * n_blocks)
            lengths = np.frombuffer(data, "<u8", n_docs, index + 8 * (n_blocks + n_docs)).astype(np.int64)
            blocks = (unpack(data[a:b]).tobytes() for a, b in zip(starts, starts[1:]))
            held, out = bytearray(), []
            for at, (doc_id, n) in enumerate(zip(doc_ids.tolist(), lengths.tolist())):
                while len(held) < 4 * n:
                    held += next(blocks)
                out.append((None if doc_id == np.iinfo(np.int64).min else doc_id, start, bytes(held[:4 * n])))
                del held[:4 * n]
                start += n
                if len(out) == 500 or at == n_docs - 1:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))],
                                          ["doc_id", "start", "ids"])
                    out = []

    before = F.sum("n_ids").over(Window.orderBy("number")) - F.col("n_ids")  # one row per file
    placed = files.withColumn("start", before).select("path", "start")
    return spread_files(placed, files.count()).mapInArrow(read, "doc_id long, start long, ids binary")


def tokens_by_document(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write token files for ``docs`` (doc_id, text; further columns are ignored) and read them back.

    Repeated rows are documents of their own, a null doc_id comes first, an empty table gives an empty result.
    """
    return read_token_files(write_token_files(docs, tokenizer_path))
