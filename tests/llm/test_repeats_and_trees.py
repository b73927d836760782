"""Word runs, similar documents and the conversation tree against plain versions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from logsmith.llm import ngram_join
from logsmith.llm.conversation_trie import merge_conversations
from logsmith.llm.ngram_join import group_similar
from logsmith.llm.word_runs import collapse_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def repeating(spark, odd_texts):
    """Odd texts and made-up ones in which passages repeat; an extra column clashes."""
    pick = random.Random(1)
    texts = [t for t in odd_texts if len(t or "") < 9000]
    for _ in range(150):
        parts = []
        for _ in range(pick.randint(1, 4)):
            passage = [pick.choice("abc"[:pick.randint(1, 3)]) for _ in range(pick.randint(1, 30))]
            parts += passage * pick.randint(1, 7) + passage[:pick.randint(0, 30)]
        texts.append(" ".join(parts))
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[-3:])],
                                 "doc_id long, text string, runs string").repartition(3)


def test_runs_and_collapsed_texts(repeating):
    found = {row.doc_id: row for row in collapse_runs(repeating, ["doc_id"]).collect()}
    some = 0
    for doc in repeating.collect():
        words = WORD.findall(doc.text or "")
        runs, row = plain_runs(words), found[doc.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        some += bool(runs)
    assert some > 50


def test_no_documents(no_documents):
    assert collapse_runs(no_documents, ["doc_id"]).collect() == []
    assert group_similar(no_documents).collect() == []


def plain_groups(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("block_sets,block_elements,part", [(1024, 1 << 20, 1 << 20), (20, 1500, 700)])
def test_similar_documents(spark, documents, monkeypatch, block_sets, block_elements, part):
    """Also with so small blocks and parts that families and runs are cut."""
    monkeypatch.setattr(ngram_join, "PART_ELEMENTS", part)
    monkeypatch.setattr(ngram_join.similar_sets, "__defaults__", (80, block_sets, block_elements))
    pick = random.Random(2)
    sources = [[pick.choice("abcdefghij") * pick.randint(1, 3) for _ in range(pick.randint(3, 80))] for _ in range(9)]
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    for i in range(250):
        words = list(pick.choice(sources))
        for _ in range(pick.choice([0, 0, 1, 2])):
            words[pick.randrange(len(words))] = pick.choice("xyz") * pick.randint(1, 9)
        rows.append((100 + i, " ".join(words)))
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_groups(rows)


@pytest.mark.parametrize("shards", ["1", "5", "16"])
def test_conversation_tree(spark, shards):
    """Made-up chats; many begin alike or are equal, so nodes spread over several shards."""
    pick = random.Random(3)
    chats = {i: [(pick.choice(["user", None]), pick.choice(["hi there", "a b c", None, ""]))
                 for _ in range(pick.choice([0, 1, 2, 2, 3, 6]))] for i in range(300)}
    chats |= {i: [("user", "same words here")] * 4 for i in range(300, 500)}
    turns = spark.createDataFrame([(i, None if t == 0 else t, *said, "x") for i, chat in chats.items()
                                   for t, said in enumerate(chat)] + [(None, 1, "user", "nobody's", "x")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = merge_conversations(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    members = {}
    for i, chat in chats.items():
        path = tuple((role or "", text or "") for role, text in chat)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((i, len(path)))
    expected = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        expected.append((own[0][0], len(path), members[path[:-1]][0][0] if path else None, len(own),
                         sum(len(p) == len(path) + 1 for p in below),
                         sum(all(n == len(p) for _, n in members[p]) for p in below), saved,
                         [i for i, n in own if n == len(path)]))
    assert sorted((tuple(r) for r in found), key=str) == sorted(expected, key=str)
    assert merge_conversations(turns.where(F.lit(False))).collect() == []
