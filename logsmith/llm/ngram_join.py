"""Group documents whose sets of word sequences are alike, by an exact similarity join.

A document's set holds its distinct sequences of five words. Two sets are linked when
their intersection has at least four fifths of their union.

1. Equal sets count once from here on.
2. A set can only be linked if four fifths of its elements occur in other sets as well.
   To learn this, runs of sets ask for their elements, each once per run, and get back
   how common it is. This leaves few sets but those with near copies.
3. Elements are ordered from rare to common. Linked sets share one of the first elements,
   of which a fifth of the set is enough. Sets that share one of these form a family.
4. The sets of a family are stored in a tree, common elements first, so that beginnings
   in common lie on one path. All sets walk down it together and carry how many elements
   they have seen. A branch ends when what is left cannot link any of them.

A family too large for one tree is cut into blocks. All blocks are joined with the first
one, which connects the copies of one text. Only sets that this leaves apart from the
family's largest group are joined with all blocks.

Elements are 48-bit hashes of their words and sets are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.llm.components import connected_components
from logsmith.llm.textbuf import LOWER, SPACE, codes_of, spans, strings, text_slices
from logsmith.session import checkpoint_root

WORDS = 5
PERCENT = 80
PART_ELEMENTS = 1 << 20  # elements of the sets that are handled together
BLOCK_SETS = 1024

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
BITS = 48


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> list[np.ndarray]:
    """The distinct sequences of ``size`` words of each text, as ascending hashes.

    A text with fewer words has one sequence, with none an empty set.
    """
    data = LOWER[data]
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    bounds = np.searchsorted(starts, offsets)
    codes, words = codes_of(strings(data, inside, ends - starts))
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), U, len(words))[codes]
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    cuts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(cuts[-1]) + np.repeat(bounds[:-1] - cuts[:-1], counts)
    last = np.repeat(bounds[1:], counts) - 1
    hashes = np.zeros(len(at), U)
    for i in range(size):
        hashes = np.where(at + i <= last, hashes * STEP + known[np.minimum(at + i, last)], hashes)
    hashes = _scrambled(hashes) >> U(64 - BITS)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def _packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BITS // 8]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // (BITS // 8), 8), np.uint8)
    out[:, :BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, BITS // 8)
    return out.view("<u8").ravel()


def _set_key(elements: np.ndarray) -> int:
    """A signed number by which equal sets are recognised; 0 is the empty set."""
    return int(_scrambled(elements + STEP).sum(dtype=U).view(np.int64))


def add_sets(documents: DataFrame, size: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                sets = word_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_key(s) for s in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "set_key"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key long")


def set_runs(documents: DataFrame, runs: int, size: int = WORDS) -> DataFrame:
    """``run``, ``set_key`` and ``elements``: each set at most once per partition of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                keys, packed = [], []
                for elements in word_sets(data, offsets, size):
                    key = _set_key(elements)
                    if len(elements) and key not in seen:
                        seen.add(key)
                        keys.append(key)
                        packed.append(_packed(elements))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())],
                                                 names=["set_key", "elements"])

    return (documents.select("text").mapInArrow(run, "set_key long, elements binary")
            .withColumn("run", F.pmod(F.xxhash64("set_key"), F.lit(runs))))


def _distinct_sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """A run's sets, each once, in order of their keys."""
    keys, first = np.unique(table.column("set_key").to_numpy(), return_index=True)
    elements = table.column("elements")
    return keys, [_unpacked(elements[int(i)].as_py()) for i in first]


def common_elements(sets: DataFrame, buckets: int) -> DataFrame:
    """For each run and bucket how common the run's elements are: ``run``, ``bucket``, ``levels``.

    There are at least ``buckets`` buckets, their number being a power of two.
    The level of an element is the number of binary digits of the number of sets with it,
    so 1 stands for elements of a single set. A run asks once for each of its elements.
    """
    bits = (buckets - 1).bit_length()

    def ask(table: pa.Table) -> pa.Table:
        elements, counts = np.unique(np.concatenate(_distinct_sets(table)[1]), return_counts=True)
        cuts = np.searchsorted(elements >> U(BITS - bits), np.arange((1 << bits) + 1, dtype=U))
        filled = np.flatnonzero(np.diff(cuts))
        run = table.column("run")[0].as_py()
        return pa.table({
            "run": np.full(len(filled), run), "bucket": filled,
            "elements": pa.array([_packed(elements[cuts[b]:cuts[b + 1]]) for b in filled], pa.binary()),
            "counts": pa.array([counts[cuts[b]:cuts[b + 1]].astype("<u4").tobytes() for b in filled], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpacked(e.as_py()) for e in table.column("elements")]
        counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in table.column("counts")])
        elements, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(place, counts, len(elements))
        levels = (np.log2(total).astype(np.uint8) + np.uint8(1))[place]
        cuts = np.cumsum([0] + [len(a) for a in asked])
        return pa.table({"run": table.column("run"), "bucket": table.column("bucket"),
                         "levels": pa.array([levels[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return (sets.groupBy("run").applyInArrow(ask, "run long, bucket long, elements binary, counts binary")
            .groupBy("bucket").applyInArrow(answer, "run long, bucket long, levels binary"))


def possible_sets(sets: DataFrame, levels: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Sets that may be linked: ``set_key``, ``n``, ``elements`` and the ``first`` ones to compare.

    Elements found in no other set count for the length but are left out.
    """
    def choose(table: pa.Table, found: pa.Table) -> pa.Table:
        keys, members = _distinct_sets(table)
        level = np.concatenate([np.frombuffer(x.as_py(), np.uint8)
                                for x in found.sort_by("bucket").column("levels")])
        elements = np.concatenate(members)
        level = level[np.unique(elements, return_inverse=True)[1]]
        out, at = [], 0
        for key, own in zip(keys.tolist(), members):
            how, at = level[at:at + len(own)], at + len(own)
            shared = how > 1
            n_shared = int(shared.sum())
            if 100 * n_shared >= percent * len(own):
                order = np.lexsort((own[shared], how[shared]))
                # Linked sets share one of the first n - ceil(percent * n / 100) + 1 elements.
                first = len(own) * (100 - percent) // 100 + 1 - (len(own) - n_shared)
                out.append((key, len(own), _packed(own[shared]),
                            own[shared][order][:first].astype(np.int64)))
        key, n, packed, first = zip(*out) if out else ((),) * 4
        return pa.table({"set_key": pa.array(key, pa.int64()), "n": pa.array(n, pa.int64()),
                         "elements": pa.array(packed, pa.binary()),
                         "first": pa.array(first, pa.list_(pa.int64()))})

    return sets.groupBy("run").cogroup(levels.groupBy("run")).applyInArrow(
        choose, "set_key long, n long, elements binary, first array<long>")


def linked_sets(lengths: np.ndarray, elements: list[np.ndarray], percent: int = PERCENT
                ) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar enough, or connected through others.

    ``lengths`` are those of whole sets; ``elements`` may leave out what no other set has.
    """
    sizes = np.array([len(e) for e in elements])
    _, place, counts = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ranks = rank[place]
    by_rank = np.lexsort((owner, ranks))
    owners = owner[by_rank]  # who has the first element, who the second, and so on
    begins = np.concatenate([[0], np.cumsum(np.sort(counts)[::-1])])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    members = [np.sort(ranks[a:b]) for a, b in zip(cuts, cuts[1:])]
    order = sorted(range(len(sizes)), key=lambda i: members[i].astype(">u4").tobytes())
    members = [members[i] for i in order]
    in_common = np.zeros(len(order) + 1, np.int64)  # of a set's path with the one before
    for i, (a, b) in enumerate(zip(members, members[1:]), 1):
        size = min(len(a), len(b))
        differ = a[:size] != b[:size]
        in_common[i] = differ.argmax() if differ.any() else size
    group, links = np.arange(len(sizes)), []
    stack = [(0, len(order), 0, np.zeros(len(sizes), np.int64))]
    while stack:
        low, high, depth, seen = stack.pop()
        to = int(in_common[low + 1:high].min()) if high - low > 1 else len(members[low])
        path = members[low][depth:to]
        if len(path):
            amount = begins[path + 1] - begins[path]
            step = np.arange(int(amount.sum())) + np.repeat(begins[path] - (np.cumsum(amount) - amount), amount)
            seen = seen + np.bincount(owners[step], minlength=len(sizes))
        leaves = np.array(order[low:high])
        # At best all that is left on the longest path below is shared as well.
        most = seen + int(max(sizes[leaves])) - to
        least = int(min(lengths[leaves]))
        if not ((100 + percent) * most >= percent * (lengths + least)).any():
            continue
        if high - low == 1:
            one = order[low]
            near = np.flatnonzero((100 + percent) * seen >= percent * (lengths + lengths[one]))
            apart = near[group[near] != group[one]]
            if len(apart):
                _, first = np.unique(group[apart], return_index=True)
                links += [(one, int(i)) for i in apart[first]]
                group[np.isin(group, group[apart])] = group[one]
            continue
        inner = np.flatnonzero(in_common[low + 1:high] == to) + low + 1
        stack += [(a, b, to, seen) for a, b in zip([low, *inner.tolist()], [*inner.tolist(), high])]
    return links


def joined(keyed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``(a, b)`` between the sets that share ``part`` and ``block``."""
    def join(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table.column("set_key").to_numpy(), return_index=True)
        elements = table.column("elements")
        links = linked_sets(table.column("n").to_numpy()[first],
                            [_unpacked(elements[int(i)].as_py()) for i in first], percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})

    return (keyed.select("part", "block", "set_key", "n", "elements").groupBy("part", "block")
            .applyInArrow(join, "a long, b long"))


def families(sets: DataFrame) -> DataFrame:
    """Add ``family``: sets that share one of their ``first`` elements are in the same one."""
    first = sets.select("set_key", F.explode("first").alias("element"))
    least = first.groupBy("element").agg(F.min("set_key").alias("b"))
    links = (first.join(least, "element").where("set_key <> b")
             .select(F.col("set_key").alias("a"), "b").distinct())
    roots = connected_components(links).withColumnsRenamed({"node": "set_key", "root": "family"})
    return sets.drop("first").join(roots, "set_key")


def similar_sets(sets: DataFrame, percent: int = PERCENT, block_sets: int = BLOCK_SETS,
                 block_elements: int = PART_ELEMENTS) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of all families."""
    sets = families(sets.checkpoint()).checkpoint()
    sizes = sets.groupBy("family").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("total"))
    sizes = sizes.withColumn("blocks", F.greatest(F.ceil(F.col("sets") / block_sets),
                                                  F.ceil(F.col("total") / block_elements))).checkpoint()
    small = sizes.where("blocks = 1")
    n_sets, total = small.agg(F.coalesce(F.sum("sets"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    parts = 1 + max(2 * n_sets // block_sets, 2 * total // block_elements)
    links = joined(sets.join(small, "family").withColumn("part", F.pmod(F.xxhash64("family"), F.lit(parts)))
                   .withColumn("block", F.lit(0).cast("long")), percent)
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return links
    dealt = (sets.join(large, "family").withColumn("part", F.col("family"))
             .withColumn("own", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks"))))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    with_first = dealt.withColumn("block", F.explode(F.when(F.col("own") == 0, every).otherwise(F.array("own"))))
    near = joined(with_first, percent).checkpoint()

    # Sets outside their family's largest group meet all others.
    roots = connected_components(near).withColumnRenamed("node", "set_key")
    grouped = dealt.select("family", "set_key").join(roots, "set_key", "left").select(
        "family", "set_key", F.coalesce("root", "set_key").alias("root"))
    counts = grouped.groupBy("family", "root").agg(F.count(F.lit(1)).alias("members"))
    largest = counts.groupBy("family").agg(F.max_by("root", F.struct("members", "root")).alias("main"))
    outside = grouped.join(largest, "family").where("root <> main").select("family", "set_key").checkpoint()
    groups = outside.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("groups"))
    asking = (dealt.join(outside.select("set_key"), "set_key").join(groups, "family")
              .withColumn("group", F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("groups")))
              .withColumn("own", F.explode(every)))
    asked = (dealt.join(groups, "family")
             .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))))
    columns = ["part", (F.col("own") * F.col("groups") + F.col("group")).alias("block"), "set_key", "n", "elements"]
    return links.unionAll(near).unionAll(joined(asking.select(*columns).unionAll(asked.select(*columns)), percent))


def group_similar(documents: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that links lead to, the document's own
    included (null only if all are null). A null text, or one without words, has no
    sequence and stays alone. Repeated rows and ids are documents like all others, and
    other columns of the table play no part.
    """
    checkpoint_root(documents.sparkSession)
    marked = add_sets(documents, size).checkpoint()
    total = marked.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = 1 + total // PART_ELEMENTS
    sets = set_runs(documents, parts, size)
    links = similar_sets(possible_sets(sets, common_elements(sets, parts), percent), percent)
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    keys = marked.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    rooted = keys.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = marked.where("n_shingles > 0").join(
        rooted.join(least, "root").select("set_key", "component_id"), "set_key")
    return grouped.select("doc_id", "n_shingles", "component_id").unionAll(
        marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
