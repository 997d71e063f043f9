"""The corpus operators on small tables made up for the tests, odd rows
included, against brute force, exact round trips or known answers."""

import base64
import hashlib
import itertools
import math
import os
import random
import shutil
import subprocess
import sys
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import Row
from tokenizers import Tokenizer

from examflow.llm import jaccard_join as J
from examflow.llm.compression_quality import drop_low_quality, judge_quality, repeated_words
from examflow.llm.fingerprints import fingerprint_edits, fingerprints, likeness
from examflow.llm.licences import scan_licences
from examflow.llm.packing import pack_sequences, plan_packing
from examflow.llm.piece_lattice import SegmentEncoder, decode_texts, encode_texts, read_pieces
from examflow.llm.queries import document_pieces
from examflow.llm.quotations import link_quotations
from examflow.llm.rows import small_batches
from examflow.llm.subwords import SubwordReader
from examflow.llm.toxicity import score_toxicity, train_toxicity
from examflow.llm.warc import read_archives, resolve_revisits, write_archives

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "el", "or")]
SCHEMA = "doc_id long, text string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and blank texts, repeated rows, copies, near copies and a long text; a clashing column."""
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t", None), (3, "Two words", "x"), (3, "Two words", "x")]
    for i in range(6):
        base = prose(i, 120).split()
        rows.append((10 * i + 10, " ".join(base), "x"))
        rows.append((10 * i + 11, " ".join(base), "x"))
        rows += [(10 * i + 12 + k, " ".join(base[:k] + ["edit"] * (k % 3 + 1) + base[k + k % 3 + 1:]), "x") for k in range(1, 5)]
    rows.append((99, prose(99, 9000), "x"))
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, n):
    words = (text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block", [J.BLOCK_NGRAMS, 150])
def test_join_finds_every_class(spark, docs, block):
    rows = {r["doc_id"]: shingles((r["text"] or "").lower(), 4) for r in docs.collect()}
    least = {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        common = len(rows[a] & rows[b])
        if common and 100 * common >= 85 * len(rows[a] | rows[b]):
            old, new = max(least[a], least[b]), min(least[a], least[b])
            least = {i: new if x == old else x for i, x in least.items()}
    found = J.similar_classes(docs, n=4, percent=85, block_ngrams=block).collect()
    assert len(found) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), least[i]) for i, s in rows.items()}


def test_common_phrases_make_no_groups(spark):
    """Each of 22 phrases is in about ten texts and each text has two, which must not join them all; a near copy joins its original."""
    rows = [(i, f"{prose(500 + i, 80)} {prose(900 + i // 10, 9)} {prose(950 + i % 10, 9)}", "") for i in range(120)]
    rows.append((1000, rows[7][1] + " one more word", ""))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(60)
    sets = J.banded_sets(docs, "doc_id", "text", 4, 85).withColumnRenamed("doc_id", "rep")
    assert {tuple(r) for r in J.candidate_groups(sets).collect()} == {(7, 7), (1000, 7)}


def test_linked_sets_share_bands():
    rng, bands = np.random.default_rng(5), J.bands_needed(80)
    shared = []
    for _ in range(400):
        grams = rng.integers(0, 2**64, 100, dtype=np.uint64)
        one, other = J.band_keys([np.sort(grams[:90]), np.sort(np.concatenate([grams[:80], grams[90:]]))], bands)
        shared.append((one == other).sum())
    assert min(shared) > 5
    assert abs(np.mean(shared) - bands * 0.8**J.BAND_WIDTH) < 1


def test_search_agrees_with_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 10**6, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(60) < 0.93], rng.integers(0, 10**6, 3, dtype=np.uint64)]))
            for _ in range(60)]
    links = {(i, j) for i, j in itertools.combinations(range(60), 2)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
    root = J.search_links(sets, 85)
    assert all(root[i] == root[j] for i, j in links)
    assert len(set(root)) == 60 - len(_forest(60, links))


def _forest(n, links):
    root, used = list(range(n)), []
    for i, j in links:
        if root[i] != root[j]:
            used.append((i, j))
            root = [root[i] if x == root[j] else x for x in root]
    return used


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge_quality(none).count() == 0
    assert fingerprint_edits(none).count() == 0
    assert J.similar_classes(none).count() == 0
    assert pack_sequences(none).count() == 0


def test_packing_places_every_token_once(spark, docs):
    rows = pack_sequences(docs, capacity=512).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows) - 1  # one row is repeated
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 512
    empty = [r for r in rows if r["doc_id"] == 0]
    assert [(r["length"], r["ids_crc32"]) for r in empty] == [(1, zlib.crc32(b"\1\0\0\0"))]


def test_subwords_are_those_of_the_library(monkeypatch):
    """Made-up texts of signs, accents, contractions and scripts, side by side without order."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    signs = [*"aB1'sStTrRe vVlLmMdD \t\n.,!?-éÉßİΑΣς´µª²\u0301\u00a0\x1c\x85日本\x01\x00ﬁ’_~\x7f÷×", "'s", "'re", "don't", "O'LL"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)] + ["", None]
    monkeypatch.setattr(SubwordReader, "BYTES", 20_000)
    monkeypatch.setattr(SubwordReader, "LIMIT", 300)
    reader, library = SubwordReader(path), Tokenizer.from_file(path)
    ids, sizes = reader.read(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    words = [f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz"]
    reader.known.clear()
    coded = []
    monkeypatch.setattr(reader, "stretches", SimpleNamespace(encode_batch_fast=lambda batch, **options: coded.extend(
        " ".join(batch).split()) or reader.whole.encode_batch_fast(batch, **options)))
    reader.read(pa.array([f"{w} ({w.upper()}), {w}!" for w in words]))
    assert sum(map(str.isalpha, coded)) == len(words)  # each different word is tokenized once


def test_plan_is_close_to_the_lower_bound():
    rng = random.Random(5)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    assert plan_packing(counts, 4096).sequences <= 1.005 * sum(lengths) / 4096 + 1
    assert plan_packing({3000: 5}, 4096).sequences == 5


def test_compression_rules(spark):
    loop, random_text = "buy now " * 200, "".join(chr(random.Random(1).randrange(33, 0x2FFF)) + " " * (i % 4 == 0)
                                                  for i in range(3000))
    rows = [(1, prose(1, 400), ""), (2, loop, ""), (3, None, ""), (4, "few words", ""), (5, random_text, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["doc_id"]: r["kept"] for r in judge_quality(df).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert [r["doc_id"] for r in drop_low_quality(df).collect()] == [1]
    assert repeated_words(b"a b c x a b c y".split()) == 6


def test_fingerprints_do_not_depend_on_neighbours():
    texts = [prose(i, n) for i, n in enumerate([3] * 60 + [40] * 30 + [900] * 10)] + ["a", "aa", "ab"]
    alone = [fingerprints([t])[0].tobytes() for t in texts]
    for order in (texts, texts[::-1], [x for t in texts for x in (t, "zebra", "")]):
        found = dict(zip(order, (f.tobytes() for f in fingerprints(order)), strict=True))
        assert [found[t] for t in texts] == alone


def test_toxic_words_raise_the_score(spark):
    rng = random.Random(2)

    def text(i, toxic):  # "zzykq" and "wqxzu" stand for insults
        words = prose(i, 60).split()
        return " ".join(words[:20] + [rng.choice(["zzykq", "wqxzu"])] * toxic + words[20:40] + ["zzykq"] * toxic + words[40:])
    rows = [(i, text(i, i % 4 == 0), "x") for i in range(400)] + [(1000, None, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(df, train_toxicity(df, labels)).collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert found[1000] < 0.7
    untrained = train_toxicity(df, labels.where("toxic = 0"))
    assert score_toxicity(df, untrained).where("score > 0.01").count() == 0


def test_archives_keep_every_payload_once(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: y", "<p>\r\n\r\nWARC/1.1"), (2, None, "<p>\r\n\r\nWARC/1.1"), (3, "u", None), (4, "u", ""),
             (5, "u", "é" * 9999)]
    table = resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "html")
    write_archives(table, f"{tmp_path}/warc", "page_id", "url", "html")
    found = {int(r["record_id"]): r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        assert found[i]["payload_bytes"] == len((html or "").encode())
        if found[i]["record_type"] == "response":
            assert bytes(found[i]["payload"]) == (html or "").encode()


def test_fingerprints_follow_shared_text(spark, docs):
    a, b = prose(1, 500), prose(2, 500)
    same, shifted, other = likeness(fingerprints([a, a, a])[[0]], fingerprints([a, "shifted by this " + a, b]))
    assert same == 1 and shifted > 0.85 and other < 0.3
    rows = fingerprint_edits(docs.where("doc_id <> 3")).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] != 3}
    order = sorted(texts)
    for r in rows:
        own, after = texts[r["doc_id"]], texts[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        edited = own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert len(rows) == len(order)


def test_licence_notices_are_found(spark):
    rows = [(1, "A first line of a few words.\nlicensed under the APACHE license, version 2.0\nAnd more words after it.", "x"), (2, None, "x"), (3, "", "x"),
            (4, "Released under the MIT License.", "x"), (5, prose(5, 300), "x")]
    found = scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["line"], r["licence"]) for r in found} == {(1, 2, "Apache-2.0"), (4, 1, "MIT")}


def test_quotations_rebuild_threads(spark):
    # Made-up mail: 3 answers 2, which answers 1; 5 quotes nothing known.
    rows = [(1, "When do we start?"), (2, "> When do we start?\nAt nine."), (3, "> > When do we start?\n> At nine.\nFine, thanks."),
            (4, None), (5, "> lost words\nHello")]
    found = {r["message_id"]: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(found[i]["thread_id"], found[i]["reply_to"], found[i]["position"]) for i in range(1, 6)] == [
        (1, None, 0), (1, 1, 1), (1, 2, 2), (4, None, 0), (5, None, 0)]
    assert found[3]["own_text"] == "Fine, thanks." and found[3]["max_level"] == 2 and found[4]["own_text"] == ""


def test_short_and_resent_messages_stay_in_their_threads(spark):
    # Made-up mail: two threads with the same answer, a copy of the second one, and the same greeting in two more.
    rows = [(1, "Shall we paint it?"), (2, "> Shall we paint it?\nYes."), (3, "Is lunch at noon?"), (4, "> Is lunch at noon?\nYes."),
            (5, "> > Shall we paint it?\n> Yes.\nBlue, then."), (6, "> > Is lunch at noon?\n> Yes.\nGood."),
            (7, "Is lunch at noon?"), (8, "> Is lunch at noon?\nYes."), (9, "> > Is lunch at noon?\n> Yes.\nGood."),
            (10, "Hello"), (11, "> Hello\nWho is it?"), (12, "Hello"), (13, "> Hello\nNot now.")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in found} == {
        1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: None, 8: 7, 9: 8, 10: None, 11: 10, 12: None, 13: 12}
    assert {r["thread_id"] for r in found} == {1, 3, 7, 10, 12}


def test_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(name), spark.range(0, 5000, 1, 1)

    def sizes():
        return [r["n"] for r in rows.mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    with small_batches(spark, 1000):
        assert sizes() == [1000] * 5
    assert sizes() == [5000] and spark.conf.get(name) == before


def test_pieces_round_trip(spark):
    texts = ["the cat sat  on a\nmat ", "", None, "日本 ▁x 🙂 ünï", " ", "a" * 200]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = read_pieces(spark)
    coded = encode_texts(df, pieces)
    assert {r["doc_id"]: r["text"] for r in decode_texts(coded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_are_those_of_the_library(spark, docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    real = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = ["the information", "  two  and    five     spaces  ", "a\tb\r\n日本語🙂ünï ﬁ", "=" * 50 + "abcabcabc" * 9, None, ""]
    texts += [r["text"] for r in real.select("text").union(docs.select("text")).collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["ids"] for r in encode_texts(df, read_pieces(spark)).collect()}
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}


def test_pieces_of_long_texts_and_repeated_rows(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(4)
    solid = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/日本語の") for _ in range(1_000_000))  # made up, no spaces
    letters = "".join(rng.choice("etaoinsr") for _ in range(20_000))
    rows = [(1, solid), (2, letters), (3, "two rows"), (3, "two rows"), (3, "of one id"), (None, "no id"), (None, None)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), read_pieces(spark)).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == sorted((str(i), library.encode(t or "")) for i, t in rows)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), read_pieces(spark)).count() == 0


def test_texts_are_encoded_where_they_are_read(spark):
    df = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert "Exchange" not in encode_texts(df, read_pieces(spark))._jdf.queryExecution().executedPlan().toString()


def test_letters_without_a_piece_are_spelled_within_segments():
    pieces = [Row(piece=x, id=i, score=-float(i), byte=None) for i, x in enumerate([" ", "b", "bc", "abd", "cab"])]
    pieces += [Row(piece=None, id=100 + i, score=0.0, byte=i) for i in range(256)]
    wanted = [[0, 197, 2], [0, 197, 1], [0, *[197, 2] * 20], []]  # 197 spells a
    assert SegmentEncoder(pieces).read(["abc", "ab", "abc" * 20, None]).to_pylist() == wanted


def test_document_pieces_decode_to_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in document_pieces(spark, folder).collect()} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert {"doc_id", "sequence_id", "offset"} <= set(rows.columns) and rows.count() > 50
