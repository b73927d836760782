"""Near-duplicate groups and source mixing against plain versions."""

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logsmith.llm import mixing, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(len(words) - 2, 1))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_roots(prints):
    root = {p: p for p in prints}
    for _ in prints:
        before = dict(root)
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_groups(documents):
    rows = simhash.group_near_duplicates(documents, ["text"]).collect()
    prints = {r.fingerprint % 2**64 for r in rows}
    root, least = plain_roots(prints), defaultdict(list)
    for r in rows:
        assert r.fingerprint % 2**64 == plain_fingerprint(r.text)
        least[root[r.fingerprint % 2**64]].append(r.doc_id)
    for r in rows:
        ids = [i for i in least[root[r.fingerprint % 2**64]] if i is not None]
        assert r.component_id == (min(ids) if ids else None)


@pytest.mark.parametrize("bucket", [2, 400])
def test_links_are_complete_with_small_and_large_buckets(spark, bucket):
    rng = np.random.default_rng(5)
    prints = set(rng.integers(0, 2**63, 30).tolist())
    for start in list(prints)[:8]:  # chains of fingerprints one or two bits apart
        for _ in range(12):
            start ^= int(1 << int(rng.integers(63))) | int(1 << int(rng.integers(63)))
            prints.add(start)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, 2, bucket)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == plain_roots(prints)


def test_one_document_of_each_group_stays(documents, no_documents):
    odd = documents.withColumn("component_id", F.lit("x")).withColumn("_row", F.lit(1))
    kept = simhash.drop_near_duplicates(odd)
    groups = simhash.group_near_duplicates(documents, []).select("root").distinct().count()
    assert kept.columns == odd.columns and kept.count() == groups
    assert simhash.drop_near_duplicates(no_documents).collect() == []


def test_mix(spark, no_documents):
    rng = np.random.default_rng(1)
    rows = [(i, " w" * int(rng.integers(0, 60)), "en", source, 0)
            for source, n in (("a", 900), ("b", 300), (None, 500), ("c", 20)) for i in range(n)]
    docs = spark.createDataFrame(rows, no_documents.schema)
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sizes).collect()
    total, targets = sum(r.size for r in plan), {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    own = {r.source: r.source_size for r in plan}
    level = {s: targets[s] / w for s, w in (("a", 3), ("b", 1), ("c", 2), (None, 3))}
    for s in own:  # a source is full, or has its share of the common level
        assert targets[s] == pytest.approx(2 * own[s]) or level[s] == pytest.approx(max(level.values()))
        taken = sum(r.size * r.copies for r in plan if r.source == s)
        assert abs(taken - targets[s]) <= 60
    assert max(r.copies for r in plan) <= 2
    assert sorted(plan, key=str) == sorted(mixing.plan_mix(sizes).collect(), key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_documents(no_documents).collect() == []


def test_mix_of_odd_documents(documents):
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.mix_documents(documents).count() > 0
