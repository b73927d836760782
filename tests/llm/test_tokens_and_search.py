"""Packing, token files, inner products, licenses and scores against plain versions."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsmith.llm import context_mixing, inner_products, licenses, packing, token_files, tokens
from logsmith.llm.textbuf import text_slices
from tests.llm.conftest import prose


def plain_ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [0]


def test_ids_around_every_white_space(tokenizer):
    """Made-up strings of letters, marks, special tokens and white space of all scripts."""
    parts = ["a", "word", "é", "日", "'s", "!", "3", "<|endoftext|>", "|>", "\u2019", " ", "  ", "\n", "\x1c",
             "\x85", "\xa0", "\u1680", "\u2003", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000", "\ufeff"]
    pick = random.Random(1)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(5000)]
    library = Tokenizer.from_file(tokenizer)
    for rows, data, offsets in text_slices(pa.array(texts)):
        ids, begins = tokens.load_tokenizer(tokenizer).encode(data, offsets)
        for text, a, b in zip(texts[rows], begins, begins[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids + [0], text


def test_packing(documents, no_documents, tokenizer):
    rows = packing.pack_documents(documents, tokenizer, 64).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.ids_crc32, r.start), r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    lengths = np.array([r.length for r in rows])
    assert packing.fewest_bins(lengths, 64) <= len(sequences) <= packing.fewest_bins(lengths, 64) + 1
    for d in documents.where("doc_id <> 6").collect():
        ids, at = np.array(plain_ids(tokenizer, d.text), "<u4"), 0
        for length in packing.split_lengths(len(ids), 64):
            assert pieces[d.doc_id, zlib.crc32(ids[at:at + length]), at].length == length
            at += length
    assert packing.pack_documents(no_documents, tokenizer).collect() == []


def test_partitions_exchange_pieces(spark):
    table = spark.range(3000).select("id", (1 + F.pmod(F.xxhash64("id"), F.lit(64))).alias("length"))
    packed = packing.pack_pieces(table, 64, partition_pieces=500)
    fill = [r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    lengths = np.array([r.length for r in table.collect()])
    assert sum(fill) == lengths.sum() and max(fill) <= 64 and packed.count() == 3000
    assert len(fill) <= 1.02 * packing.fewest_bins(lengths, 64)


def test_token_files_round_trip(spark, documents, no_documents, tokenizer, tmp_path):
    token_files.write_token_files(documents, f"file://{tmp_path}/a", tokenizer)
    back = token_files.read_token_files(spark, f"file://{tmp_path}/a").collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in back) == sorted(
        (str(d.doc_id), plain_ids(tokenizer, d.text)) for d in documents.collect())
    at = 0
    for r in sorted(back, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(back, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    token_files.write_token_files(no_documents, f"file://{tmp_path}/b", tokenizer)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").collect() == []


def test_dictionary_learns_from_all_sources_and_places(spark):
    rows = [(i, "a" * 4000 + "b" * 8000, "common") for i in range(3000)] + [(5000, "rare " * 9, "small")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = [r.text for r in token_files.training_pieces(table).collect()]
    assert len(pieces) == 500 and "rare " * 9 in pieces
    assert "b" * 4000 in pieces and any(p.startswith("a") for p in pieces)


def test_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None] + [0.0] * 6), (302, [float("nan")] * 8), (303, vectors[0][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    numbers = table.select("vec_id", inner_products.whole_numbers(F.col("embedding")).alias("numbers"))
    found = inner_products.largest_inner_products(numbers, F.col("vec_id") % 50 == 0)
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
         for i, v in vectors if i < 300 or i == 303}
    expected = {(q, n + 1, i, s) for q in range(0, 300, 50) for n, (s, i) in enumerate(
        (-s, i) for s, i in sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:5])}
    assert {tuple(r) for r in found.collect()} == expected
    assert inner_products.largest_inner_products(numbers.limit(0), F.lit(True)).collect() == []


def test_short_blocks_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 8)
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(size=(400, 6)) * 10.0 ** rng.uniform(0, 4, (400, 1))).astype(int)
    x[100], x[150] = 0, x[151]  # a query without direction, and a tie
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, numbers array<long>")
    expected = {(q, n + 1, i, s) for q in range(0, 400, 50) for n, (s, i) in enumerate(
        (-s, i) for s, i in sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:5])}
    found = inner_products.largest_inner_products(table.repartition(7), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == expected


def test_length_needed_by_queries():
    queries = np.array([[3, 4], [0, 0], [6, 8]])
    needed = inner_products.length_needed
    assert abs(needed(queries[[0, 2]], np.array([501.0, 501.0])) - 50) < 1e-6
    assert needed(queries, np.array([501.0, 0.0, 501.0])) == -np.inf  # any vector has a product of 0
    assert needed(queries[:1], np.array([-np.inf])) == -np.inf


def test_licenses(spark, documents, no_documents):
    notice = "permission is granted, free of charge, to any person obtaining a copy of this software " \
             "and associated documentation files"
    texts = ["The MIT License. MIT license, mit-license", "Under CC BY-NC 4.0", notice, "gnu general public"]
    extra = spark.createDataFrame([(100 + i, t, "en", "a", 0) for i, t in enumerate(texts)], documents.schema)
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents.unionAll(extra)).collect()}
    assert rows[100][1:] == (7, 3, 1, 5, "mit", "mit", 1.0)
    assert rows[101][3:7] == (1, 1, "cc-by", "cc-by")
    assert (rows[102].n_base, rows[102].labels, rows[102].score > 0.8) == (0, "mit", True)
    assert rows[103].labels == "" and rows[0][1:4] == (0, 0, None)
    for d in documents.where("doc_id <> 6").collect():
        assert rows[d.doc_id].n_words == len(re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (d.text or "").lower()))
    assert licenses.scan_licenses(no_documents).collect() == []


def test_scores(spark, documents, no_documents):
    known = spark.createDataFrame([(1000 + i, prose(i, 200), "en", "a", 0) for i in range(150)],
                                  documents.schema)
    noise = spark.createDataFrame([(5005, "zq xj vvk qqz jx kzz qv", "en", "a", 0)], documents.schema)
    table = documents.unionAll(known).unionAll(noise)
    held_out = F.col("doc_id") % 7 == 0
    rows = context_mixing.score_documents(table, held_out).collect()
    assert len(rows) == table.count() and all(r.score < 0 for r in rows)
    fresh = [r for r in rows if r.held_out and 1000 <= r.doc_id < 5000]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh)
    strange = next(r for r in rows if r.doc_id == 5005)
    assert strange.n_known == 1 and strange.bits_per_byte > 3 * fresh[0].bits_per_byte
    assert context_mixing.score_documents(no_documents, held_out).collect() == []


def test_scores_keep_every_context_of_a_large_corpus(spark, documents):
    # Random letters made up for the test: nearly every context of four bytes is a new one.
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzäöüßéèêçñåøæœłşğабвгдежзиклмн"))
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(letters, 2000)) for _ in range(1000)]
    mean = []
    for n in (100, 1000):
        # Each text stands under two ids, so its copy predicts it, whatever else there is.
        table = spark.createDataFrame([(i + copy, text, "en", "a", 0) for i, text in enumerate(texts[:n])
                                       for copy in (0, 5000)], documents.schema)
        rows = context_mixing.score_documents(table, F.lit(False)).where("doc_id < 100").collect()
        mean.append(sum(r.bits_per_byte for r in rows) / len(rows))
    assert mean[1] < 1.2 * mean[0]


def test_weights_learn_from_every_position(monkeypatch):
    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 1)  # each document is a block
    asked = context_mixing.request(zstandard.compress(b"abcdef \nxyz \n"))
    each = np.empty(len(asked.order), np.int64)
    each[asked.order] = np.repeat(np.arange(len(asked.text)), asked.times)
    paths = np.full((context_mixing.PREDICTORS, len(asked.text), 8), 5, np.int8)

    def last_score(paths):
        return context_mixing.refined_scores(context_mixing.Mixer.start(), asked, paths, each)[-1]

    for position in each[:asked.bounds[1]]:
        other = paths.copy()
        other[:, position] = -5
        assert last_score(other) != last_score(paths)
