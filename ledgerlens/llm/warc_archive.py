"""Web archives (WARC 1.1): writing pages with repeated payloads stored once, and reading records in chunks.

Reading turns an archive into a chunked record table: each row is one piece of a record's payload with the
record's id, the chunk's number and the digest of the payload up to there. A payload of any size passes
through in pieces; the row marked ``last`` has the digest of the whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import rewritten, scratch_path, shared_file, spread_files, task_file

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()),
           ("data", pa.binary()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("last", pa.bool_())]


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def write_archives(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write one record per page; one row per archive file: path. Only listed files are complete.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is a
    response and the others revisit it; smaller payloads are always responses. Rows that share that page_id
    are all responses. ``pages`` needs page_id, url and html (null: empty); further columns are ignored.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"sha1": F.sha1(F.encode("html", "utf-8")), "n": F.octet_length("html").cast("long")})
    largest = records.where(F.col("n") >= least_bytes).groupBy("sha1", "n").agg(F.max("page_id").alias("largest"))
    records = records.join(largest, ["sha1", "n"], "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))).drop("largest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, any_row = task_file(folder, ".warc.gz"), False
        with shared_file(path, write=True) as out:
            for row in (r for b in batches for i in range(0, b.num_rows, 100) for r in b.slice(i, 100).to_pylist()):
                any_row, revisit = True, row["refers_to"] is not None
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['n']}\r\n\r\n")
                head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(row['page_id'])}",
                        f"WARC-Date: {written}", "Content-Type: application/http; msgtype=response",
                        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
                        f"Content-Length: {len(http) + (0 if revisit else row['n'])}"]
                if row["url"]:
                    head.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}")
                if revisit:
                    head += [f"WARC-Refers-To: {_name(row['refers_to'])}", f"WARC-Profile: {PROFILE}"]
                member = zlib.compressobj(3, wbits=31)  # each record is a gzip member of its own
                out.write(member.compress(("\r\n".join(head) + "\r\n\r\n" + http).encode()))
                for at in range(0, 0 if revisit else len(row["html"]), CHUNK):
                    out.write(member.compress(row["html"][at:at + CHUNK].encode()))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        if any_row:
            yield pa.record_batch([[path]], ["path"])

    return rewritten(records.mapInArrow(write, "path string"), "archive-list")


def _head(file: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; the first line is under an empty name."""
    found = {"": file.readline().decode().strip()}
    while line := file.readline().decode().strip():
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def record_chunks(file: gzip.GzipFile, chunk: int = CHUNK) -> Iterator[tuple]:
    """The rows of the chunked record table for one archive, in the order of ``_FIELDS``."""
    while (warc := _head(file))[""]:
        http = _head(file)
        size, digest = int(http["content-length"]), warc["warc-payload-digest"].partition(":")[2]
        about = _page(warc["warc-record-id"]), warc["warc-type"], _page(warc.get("warc-refers-to"))
        if warc["warc-type"] == "revisit":
            yield *about, 0, b"", digest, size, True
        else:
            sha, done, number = hashlib.sha1(), 0, 0
            while not number or done < size:
                data = file.read(min(chunk, size - done))
                if not data and size:
                    raise EOFError(f"record {warc['warc-record-id']} ends after {done} of {size} bytes")
                sha.update(data)
                done += len(data)
                so_far = base64.b32encode(sha.digest()).decode()
                if done == size and so_far != digest:
                    raise ValueError(f"record {warc['warc-record-id']} has digest {so_far}, not {digest}")
                yield *about, number, data, so_far, done, done == size
                number += 1
        file.read(4)


def read_archives(files: DataFrame) -> DataFrame:
    """The chunked record table of the listed archives.

    Columns: page_id, record_type, refers_to, chunk, data, digest (base-32 SHA-1 up to here), payload_bytes
    (up to here) and last. A revisit has one row without data and the digest and size of its payload. A
    payload that does not match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _FIELDS)], [n for n, _ in _FIELDS])

        for path in (p for b in batches for p in b["path"].to_pylist()):
            rows, held = [], 0
            with shared_file(path) as stream, gzip.GzipFile(fileobj=stream) as file:
                for row in record_chunks(file):
                    rows.append(row)
                    held += len(row[4])
                    if held >= 4 * CHUNK or len(rows) == 2000:
                        yield full(rows)
                        rows, held = [], 0
            if rows:
                yield full(rows)

    return spread_files(files, files.count()).mapInArrow(
        read, "page_id long, record_type string, refers_to long, chunk long, data binary, digest string, "
              "payload_bytes long, last boolean")
