"""Vector codes, importance sampling and benchmark overlap against brute-force versions. All texts are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import benchmark_overlap, importance_sampling, queries, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, row string, found string, w string"
ODD = [None, "", " .,\n", "one", "ONE two", "é漢字 \U0001f600 x1", "a " * 40_000]


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(text):
    return WORD.findall(ascii_lower(text))


def prose(rng, n, words=60):
    return "".join(f"W{rng.randrange(words)}{rng.choice([' ', ', ', '-'])}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCS)


def lloyd(rows, rounds):
    """Codes, errors and codebooks by plain Python integers; rows are (vec_id, vector)."""
    whole = [[[math.floor(4096 * x) for x in v[p * len(v) // 8:(p + 1) * len(v) // 8]] for p in range(8)] for _, v in sorted(rows)]
    books = [[list(v[p]) for v in whole[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, part: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for v in whole:
            for p in range(8):
                members[p][near(p, v[p])].append(v[p])
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, ms)] for book, ms in zip(books, members)]
    codes = [[near(p, v[p]) for p in range(8)] for v in whole]
    return codes, [sum(far(v[p], books[p][c[p]]) for p in range(8)) for v, c in zip(whole, codes)], books


def test_vector_codes_match_plain_lloyd(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 16)).astype(np.float32))]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # one vector makes up 40 %
    odd = [(2000, None), (2001, [1.0] * 15 + [None]), (2002, [float("nan")] * 16), (2003, [float("-inf")] * 16), (2004, [])]
    labelled = [(i, v, None if i % 5 == 0 else i % 3, "x") for i, v in rows + odd]
    schema = "vec_id long, embedding array<float>, label int, code string"
    spark.createDataFrame(labelled, schema).repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = lloyd(rows, 6)
    label = {i: None if i % 5 == 0 else i % 3 for i, _ in rows}
    per_label = {k: sum(e for (i, _), e in zip(sorted(rows), errors) if label[i] == k) for k in (None, 0, 1, 2)}
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {i: (r.code, r.error, r.label_error) for i, r in found.items()} == {
        i: ("".join(f"{c:02x}" for c in code), e, per_label[label[i]]) for (i, _), code, e in zip(sorted(rows), codes, errors)}
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(flat.encode()).hexdigest()}


def test_members_that_keep_their_entry_are_not_shuffled(spark):
    rng = np.random.default_rng(5)
    books = rng.integers(-4000, 4000, (8, 4, 2))
    blocks = [((p, 0, s), rng.integers(-4000, 4000, (50, 2))) for p in range(8) for s in range(5)]
    members = spark.sparkContext.parallelize(blocks, 3).partitionBy(5, vector_codes._owner)
    after = vector_codes._reassigned(members, books, 5)
    assert after.getNumPartitions() == 5  # both sides of the union lie together
    rows = after.flatMap(lambda b: [(b[0][:2], *r) for r in b[1].tolist()]).collect()
    expected = [((p, int(e)), *r) for (p, _, _), m in blocks for e, r in zip(vector_codes.nearest_entries(m, books[p])[0], m.tolist())]
    assert sorted(rows) == sorted(expected)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(5, [1.0, 2.0, 3.0]), (5, [1.0, 2.0, 3.0]), (7, [1.0])]])
def test_codes_of_few_and_uneven_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = vector_codes.encode_vectors(table, vector_codes.learn_codebooks(table)).collect()
    assert [(r.vec_id, r.error) for r in rows] == [(5, 0)] * (2 if len(vectors) == 3 else 0)


def test_joined_crc():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.choice([0, 1, 7, 3000]))) for _ in range(50)]
    first, second = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    found = importance_sampling.joined_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_brute_force(spark, longest):
    rng = random.Random(2)
    texts = list(enumerate([prose(rng, rng.randrange(60)) for _ in range(150)] + ODD))
    target = [(i, prose(rng, 30, words=20)) for i in range(20)] + [(99, None)]
    buckets = lambda t: [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000
                         for w in [plain(t)] for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    s, t = (np.bincount([b for _, x in side for b in buckets(x)], minlength=10_000).tolist() for side in (texts, target))
    S, T = sum(s), sum(t)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    expected = {}
    for i, text in texts:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        expected[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-expected[i][2], i) for i, text in texts if len(plain(text)) >= 20)
    for rank, (_, i) in enumerate(able[:len(able) // 10], 1):
        expected[i][3] = rank
    found = importance_sampling.draw_documents(documents(spark, texts), documents(spark, target), longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected


def brute_overlap(text, items, window):
    words, hit, names = plain(text), set(), set()
    for name, item in items:
        w = plain(item)
        n = min(window, len(w))
        runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1) if w else ():
            if tuple(words[i:i + n]) in runs:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(words), sorted(hit), sorted(names)


@pytest.mark.parametrize("block", [100_000, 60])
def test_benchmark_overlap_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", block)
    monkeypatch.setattr(benchmark_overlap, "PIECE_WORDS", min(block, 7))
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([1, 3, 4, 5, 12, 30]), words=6)) for i in range(30)] + [(30, None), (31, "?!"), (3, "w1 w2 w3 w4 w5")]
    texts = list(enumerate([prose(rng, rng.randrange(40), words=7) for _ in range(80)] + ODD + [t for _, t in items]))
    found = benchmark_overlap.find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), 4)
    got = {r.doc_id: (r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r.items) for r in found.collect()}
    assert got == {i: brute_overlap(t, items, 4) for i, t in texts}


def test_benchmark_text_is_cut_out(spark):
    item = "the quick brown fox jumps over the lazy dog again"
    texts = [(1, f"Before it, {item.upper()}! And after, é, as much text again as was cut out."), (2, item), (3, None), (4, "clean, as it was"), (5, f"... {item}" + " x" * 11)]
    kept = benchmark_overlap.remove_benchmark_text(documents(spark, texts), spark.createDataFrame([("a", item)], "item_id string, text string"), 10)
    rows = {r.doc_id: r for r in kept.collect()}
    assert {i: r.text for i, r in rows.items()} == {1: "Before it, And after, é, as much text again as was cut out.", 3: None, 4: "clean, as it was", 5: "... " + "x " * 10 + "x"}
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words here")])
    none, items = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    assert importance_sampling.draw_documents(none, docs).collect() == []
    assert benchmark_overlap.find_benchmark_text(none, items).collect() == []
    assert [r.items for r in benchmark_overlap.find_benchmark_text(docs, items).collect()] == [[]]
    assert [r["rank"] for r in importance_sampling.draw_documents(docs, none).collect()] == [None]
