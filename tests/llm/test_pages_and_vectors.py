"""Web archives, main text and vector search on small rows made for the tests."""

import base64
import gzip
import hashlib
import io
import itertools
import math

import numpy as np
import pytest

from ledgerlens.llm import hamming_search, main_text, warc_archive


def test_archives_store_equal_payloads_once(spark):
    big = "<p>é</p>" * 200_000  # longer than one chunk
    pages = [(1, "http://a.example/ü", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", big),
             (None, "u", "<p>same</p>"), (6, "u\r\nX: 1", "WARC/1.1\r\n\r\nWARC/1.1")]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, n int")
    chunks = warc_archive.read_archives(warc_archive.write_archives(df.drop("n"))).collect()
    last = {r.page_id: r for r in chunks if r.last}
    assert len(last) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (last[page_id].payload_bytes, last[page_id].digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: last[i].refers_to for i in last if last[i].record_type == "revisit"} == {1: 2, None: 2, 3: 4}
    assert b"".join(r.data for r in sorted((r for r in chunks if r.page_id == 5), key=lambda r: r.chunk)) == big.encode()
    assert warc_archive.read_archives(warc_archive.write_archives(df.where("false"))).collect() == []


def test_damaged_archive_is_noticed():
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:AAAA\r\n\r\n"
              b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    try:
        list(warc_archive.record_chunks(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record)))))
        raise AssertionError("no error")
    except ValueError as error:
        assert "digest" in str(error)


PAGE = """<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><div class="ad">Buy!</div>
<article><h1>Head &amp; line</h1><p><b>First   para.<br><p>Second <a href="x>y">link</a> one.</p>
<div class="comments"><p>Nice post.</p></div></article><script>var t="</p>";</script><footer>(c)</footer></body></html>"""


def test_main_text_of_pages(spark):
    df = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "<nav>x</nav>"), (3, "u", "<p"), (4, "u", "")],
                               "page_id long, url string, html string")
    rows = main_text.extract_main_text(df).collect()
    assert sorted(r.text for r in rows)[-1] == "Head & line\n\nFirst para.\n\nSecond link one."
    assert len(rows) == 5 and main_text.extract_main_text(df.where("false")).collect() == []


STORY = "<h1>Title</h1><p>First words of it.</p><p>And some more of them.</p>"
ASIDE = '<aside class="related"><article>Read on.</article></aside><div class="comments"><p>Nice.</p></div>'


@pytest.mark.parametrize("page", [
    f"<body class='right-sidebar'><nav>Home</nav><article>{STORY}</article>{ASIDE}",
    f"<body class='right-sidebar'><nav>Home</nav>{STORY}<footer>End</footer>",
    f"<div class='content with-comments'><article>{STORY}</article>{ASIDE}</div>",
    f"<div class='content with-comments'><article class='has-sidebar'>{STORY}</article>{ASIDE}</div>",
    f"<main class='with-sidebar'>{STORY}{ASIDE}</main>",
    f"<form id=page><nav>Home</nav><article>{STORY}<div class=comments><article>Nice post.</article></div></article></form>",
    f"<form id=page><nav>Home</nav><div>{STORY}</div><footer>End</footer></form>"])
def test_names_around_the_content_do_not_hide_it(page):
    odds = {"sentence True": 1.0, "words 2": 0.5, "words 1": 0.5}
    assert main_text.main_text(page, odds) == "Title\n\nFirst words of it.\n\nAnd some more of them."


@pytest.mark.parametrize("end", ["", "</head>", "<body>", "</head><body>"])
def test_the_end_of_the_head_may_be_left_out(end):
    page = f"<html><head class=nav><meta charset=utf-8><title>T</title><style>p{{}}</style>{end}<article><p>Some words.</article>"
    assert main_text.main_text(page, {}) == "Some words."
    assert main_text.main_text(page.replace("article", "div"), {"sentence True": 1.0}) == "Some words."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(2)
    for _ in range(40):
        odds, edges = rng.normal(size=7).tolist(), [(i, j, float(rng.random())) for i in range(7) for j in (i + 1, i + 2) if j < 7]
        cost = lambda labels: (sum(max(o, 0) if not x else max(-o, 0) for o, x in zip(odds, labels))
                               + sum(c for a, b, c in edges if labels[a] != labels[b]))
        best = min(map(cost, itertools.product([False, True], repeat=7)))
        assert math.isclose(cost(main_text.minimum_cut(odds, edges)), best, abs_tol=1e-6)


def test_search_finds_the_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 16)).round(3)
    points[7] = points[8] = points[9]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [1.0, None] * 8), (1200, [1.0]), (0, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = hamming_search.nearest_vectors(df, df.where("vec_id % 50 = 0 or vec_id = 9")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in [*range(0, 600, 50), 9]:
        score = unit @ unit[q]
        score[q] = -2
        expected = sorted(range(600), key=lambda i: (-round(score[i], 12), i))[:5]
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in got] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in got} & set(expected))
    assert hits >= 0.9 * 5 * 13
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 9][:2] == [7, 8]
    assert {r.query_id for r in found} == {*range(0, 600, 50), 9}
    assert hamming_search.nearest_vectors(df.where("false"), df.where("false")).collect() == []


def test_probing_returns_every_code_within_the_radius():
    rng = np.random.default_rng(6)
    table = rng.integers(0, 2**16, (500, 4)).astype(np.uint16)
    index = hamming_search.SubstringIndex(table)
    for radius in (0, 7, 20, 27, 64):
        expected = np.flatnonzero(np.bitwise_count(table ^ table[3]).sum(axis=1) <= radius)
        assert index.within(table[3], radius).tolist() == expected.tolist()


def test_icons_teasers_and_broken_pages():
    odds = {"sentence True": 1.0, "sentence False": -2.0}
    words = "A long article about boats, which says much of them. " * 5
    page = f"<nav><svg class='i'/></nav><main><article>{words}</article><article class=teaser>Read more</article></main>"
    assert main_text.main_text(page, odds) == words.strip()
    for piece in ("<a ", "<div>", "<div>x", "</b>", "<!"):  # takes hours if time grows with the square of the length
        main_text.main_text(piece * (1_000_000 // len(piece)), odds)
