"""Document operators against brute-force versions, on small rows that include odd ones. All texts are made up."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (jaccard_join, language_profiles, merge_tokens, personal_data, quality_rules, source_mixing,
                            token_files)
from ledgerlens.llm.common import spread_files
from ledgerlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, stats string, w string"


def frame(spark, texts, lang=None, source=None):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source(i) if source else "s", len(t or ""), "x", "y", "z")
                                  for i, t in texts], SCHEMA)


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "no id here"), (5, "twice"), (5, "twice"), (6, "é 漢字 \U0001f600 x")]
OPERATORS = [language_profiles.identify_languages, source_mixing.mix_report, source_mixing.mix_documents,
             personal_data.find_personal_data, personal_data.mask_personal_data, token_files.tokens_by_document,
             merge_tokens.encode_documents, jaccard_join.near_copies, jaccard_join.one_of_each]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_odd_rows_and_empty_tables(spark, operator):
    docs = frame(spark, ODD + [(7, prose(7, 30_000))], source=lambda i: None if i == 4 else "s")
    rows = operator(docs).collect()
    if operator not in (source_mixing.mix_documents, jaccard_join.one_of_each):
        assert len(rows) == len(ODD) + 1
    assert operator(docs.where("false")).collect() == []


def test_near_copies_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = prose(group, 80).split()
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts = list(enumerate(texts)) + [(900, "short one"), (901, "SHORT  one"), (902, None), (903, "")]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for i, t in texts}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
        if group == before:
            break
    found = jaccard_join.near_copies(frame(spark, texts), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard_join.one_of_each(frame(spark, texts), size=4, percent=85)
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_compared_pairs_grow_with_the_copies_not_their_square(spark, monkeypatch):
    """Edited copies of one text, a part of them too far from all others to be linked."""
    rng, texts = random.Random(5), []
    for doc_id in rng.sample(range(10**6), 300):
        copy = prose(1, 150).split()
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts.append((doc_id, " ".join(copy)))
    compared, linked = [], jaccard_join.linked

    def counted(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    jaccard_join.near_copies(frame(spark, texts))
    assert sum(compared) < 3 * len(texts)


def test_other_texts_under_a_repeated_id_stay(spark):
    texts = [(1, prose(1, 50)), (1, prose(2, 50)), (1, prose(2, 50)), (2, prose(1, 50)), (0, prose(3, 50)), (3, prose(3, 50))]
    kept = jaccard_join.one_of_each(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({texts[0], texts[1], texts[4]})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (100, 95)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}


def test_quality_statistics_and_learned_rules(spark):
    good = [(i, prose(i, 80)) for i in range(60)]
    bad = [(100 + i, prose(i + 100, 80).replace(" ", " # ")) for i in range(60)]
    odd = [(200, None), (201, "a b c a b c\na b\na b"), (202, "word " * 90)]
    docs = frame(spark, good + bad + odd)
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(None, 0), (3, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in bad)
    s = got[201].stats
    assert (s.n_words, s.word_chars, s.n_lines, s.n_dup_lines, s.n_repeat_words) == (10, 10, 3, 1, 8)  # the last two words are in no repeated window
    assert got[200].stats.n_words == 0 and got[202].base_failed
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()} == {i for i, _ in good}
    unlabelled = quality_rules.judge_documents(docs, labels.where("false"))
    assert all(r.kept != r.base_failed for r in unlabelled.collect())


def test_personal_data_keeps_source_positions():
    # Made-up addresses and numbers.
    text = "é mail ann (at) example (dot) org or bob@example.org, ip 10.0.0.300 10.0.0.3, card 4111 1111 1111 1111"
    spans = {(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in personal_data.find_spans(text)}
    assert spans == {("email", "ann (at) example (dot) org", True), ("email", "bob@example.org", False),
                     ("ip", "10.0.0.3", False), ("card", "4111 1111 1111 1111", False)}
    hidden = "call +１ ５５５ ０１２ ３４５６ now"
    assert [hidden[s["start"]:s["end"]] for s in personal_data.find_spans(hidden)] == ["+１ ５５５ ０１２ ３４５６"]
    words = "write ann at mail dot example dot org today"
    assert [words[s["start"]:s["end"]] for s in personal_data.find_spans(words)] == ["ann at mail dot example dot org"]
    assert personal_data.find_spans("look at the dot on the map at one two") == []


@pytest.mark.parametrize("address", ["j\u043ehn@example.com", "john (dot) smith@example.com", "john@example.c\u043em"])
def test_partly_disguised_addresses_are_masked_whole(spark, address):
    # Made-up addresses, two of them with a Cyrillic letter.
    text = f"mail {address}, or ann@example.org"
    found = [(text[s["start"]:s["end"]], s["disguised"]) for s in personal_data.find_spans(text)]
    assert (address, True) in found and ("ann@example.org", False) in found and len(found) == 3
    row = personal_data.mask_personal_data(frame(spark, [(1, text)])).first()
    assert row.text == "mail <EMAIL>, or <EMAIL>"


@pytest.mark.parametrize("kind, number", [
    ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "192 dot 168 dot 1 dot 10"), ("ip", "10.0.zero.one"),
    ("phone", "+1 five five five 867 5309"), ("phone", "+1 555 eight six seven 5309"), ("card", "4111 1111 1111 111 one"),
    ("card", "\uff14111 1111 1111 1111")])
def test_spelled_digits_are_found_in_short_runs(kind, number):
    # Made-up numbers.
    text = f"see {number}, please"
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.find_spans(text)] == [(kind, number)]


def test_number_words_beside_numbers():
    # Made-up numbers. The first word is no part of the card, whose first digit is a full-width one.
    text = "one \uff14111 1111 1111 1111"
    assert [(s["kind"], s["start"], s["end"]) for s in personal_data.find_spans(text)] == [("card", 4, len(text))]
    assert personal_data.find_spans("one \u017fix, one or two of 3 dot 5 five") == []


def test_languages_on_held_out_documents(spark):
    parts = {"aa": "ka lo mi tu re", "bb": "sch ung ein ver keit"}
    docs = None
    for k, (lang, syllables) in enumerate(parts.items()):
        rng = random.Random(k)
        texts = [(1000 * k + i, " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(40))) for i in range(50)]
        docs = frame(spark, texts, lang) if docs is None else docs.union(frame(spark, texts, lang))
    rows = language_profiles.identify_languages(docs.union(frame(spark, [(5000, "12 34"), (5001, None)]))).collect()
    assert all(r.lang_pred == ("bb" if r.doc_id >= 1000 else "aa") for r in rows if r.doc_id < 5000)
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id >= 5000} == {("und", 0.0)}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_mix_meets_targets_and_limits(spark):
    docs = frame(spark, [(i, prose(i, 200)) for i in range(90)] + [(91, None)],
                 source=lambda i: None if i % 10 == 0 else "a" if i % 10 == 1 else "b")
    rows = source_mixing.mix_report(docs).collect()
    by_source = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(90 * 200)
    assert all(sum(taken) == pytest.approx(target, rel=0.05, abs=130) for (_, target), taken in by_source.items())
    assert sorted(rows) == sorted(source_mixing.mix_report(docs).collect())
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)


TEXTS = ["", "a", "Hello  world,\n\n it's   here. ", " lead", "tab\tend\n", "x" * 3000, "漢字かな ▁ mark é\U0001f600", "<s> </s> <|endoftext|> b"]


def test_merge_tokens_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in merge_tokens.encode_documents(frame(spark, list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode(text), text
        assert rows[i].decoded == library.decode(library.encode(text))


def test_token_files_round_trip(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, start = token_files.tokens_by_document(frame(spark, list(enumerate(TEXTS)))).orderBy("doc_id").collect(), 0
    for text, row in zip(TEXTS, rows, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids), text
        start += len(ids)


def test_files_are_read_by_many_tasks(spark):
    files = spark.createDataFrame([(f"file {i}",) for i in range(20)], "path string").coalesce(1)
    assert spread_files(files, 20).select(F.spark_partition_id()).distinct().count() == 20


@pytest.mark.parametrize("text", ["it's\n\nTo  b ", "x\u00b2.\u00e9caf\u00e9,a", "\x1c\x85 \u00a0a\t", "<|endoftext|>a", "\u2581\u2581a<s>"])
def test_word_cuts_change_no_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        merger = merge_tokens.MergeEncoder(file.read())
    assert merger.encode([text])[0].tolist() == merger.library.encode(text)


def test_latin_texts_are_cut_alike():
    """The faster pattern cuts as the published one does around every character that it is used for."""
    for c in (chr(c) for c in range(0x3000) if not token_files.NOT_LATIN.search(chr(c))):
        text = f"a{c}1{c}.{c} {c}  {c}_{c}"
        assert token_files.LATIN_WORD.findall(text) == token_files.WORD.findall(text), hex(ord(c))


def test_words_are_remembered_between_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = ["caf\u00e9 caf\u00e9 tea", None, "", "tea caf\u00e9 " + "x" * 100, "\u0436\u0443\u043a tea"]
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    assert " tea" in encoder.known and max(map(len, encoder.known)) <= token_files.LONGEST_WORD


def test_shingle_lists_move_once(spark, monkeypatch):
    """Also where the tables are too large to broadcast."""
    plans, rewritten = {}, jaccard_join.rewritten

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return rewritten(df, name)

    monkeypatch.setattr(jaccard_join, "rewritten", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jaccard_join.near_copies(frame(spark, [(i, prose(i // 2, 50)) for i in range(20)]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans["shared-lists"].count("Exchange hashpartitioning") == 1


def test_repeated_new_words_need_little_memory():
    """A new word is looked up once per batch of texts; its occurrences hold nothing but their own letters and a reference."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.WordEncoder(file.read())
    text = " tea" * 200_000
    tracemalloc.start()
    ids, = encoder.encode([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(set(np.frombuffer(ids, "<u4").tolist())) == 1 and peak < 200 * 200_000


def test_short_words_merge_like_long_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        merger = merge_tokens.MergeEncoder(file.read())
    rng = random.Random(5)
    made_up = ["".join(rng.choices("aaeinrst\u00e9\u2581\u6f22", k=rng.randrange(1, 60))) for _ in range(2000)]
    for word in ["a", "\u2581", "aaaa", "\u2581international", "\U0001f600", *made_up]:
        assert merger._merge_short(word) == merger._merge_long(word), word


def test_packed_blocks_keep_every_value():
    rng = np.random.default_rng(1)
    for ids in ([0], [7] * 50, [2**32 - 1, 0], [*range(100), 2**31], rng.integers(0, 60_000, 4096), rng.integers(0, 2**32, 999)):
        ids = np.array(ids, np.uint32)
        assert token_files.unpack(token_files.pack(ids)).tolist() == ids.tolist()


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    """Good documents pass once each, without their personal data; bad ones and copies do not."""
    import corpus_pipeline

    good = [(i, prose(i, 120, 5000) + (" write to me@example.com" if i == 0 else "")) for i in range(40)]
    texts = good + [(100, good[3][1]), (101, "spam spam spam " * 40), (102, None), (103, "too short")]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(101, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {i for i, _ in good} and "me@example" not in rows[0].decoded
    assert sum(t.count("w") for t in (r.decoded for r in rows.values())) > 0.8 * 40 * 120
