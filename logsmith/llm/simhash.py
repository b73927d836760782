"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in a few bits are linked, and linked
documents form groups. Fingerprints that agree on two of four 16-bit blocks meet in
a bucket. There a table of their distances to fixed reference fingerprints (pivots)
rules out most pairs: two fingerprints within k bits cannot be more than k apart in
their distance to any pivot. The rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsmith.llm.components import connected_components
from logsmith.llm.textbuf import LOWER, SPACE, spans, text_slices
from logsmith.session import checkpoint_root

SHINGLE = 3
MAX_BITS = 2
SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(-2**63, 2**63 - 1, 16, dtype=np.int64)
# Larger buckets are not compared pair by pair but linked through shared neighbours.
BUCKET = 400


def simhashes(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """One fingerprint (as a signed number) per text; texts without words get 0."""
    data = LOWER[data]
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    lengths = ends - starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    spaced = np.full(int((lengths + 1).sum()), 32, np.uint8)
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)] = data[inside]
    finish, buffer, digest = begin + lengths, memoryview(spaced), xxhash.xxh64_intdigest
    bounds = np.searchsorted(starts, offsets)
    out = np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a == b:
            continue
        last = max(b - shingle + 1, a + 1)
        hashes = np.array([digest(buffer[s:e], SEED) for s, e in zip(
            begin[a:last].tolist(), finish[min(a + shingle, b) - 1:b].tolist())], np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at:at + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
                axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0]
    return out


def add_fingerprints(documents: DataFrame, columns: list[str],
                     shingle: int = SHINGLE) -> DataFrame:
    """``columns`` of every document and the ``fingerprint`` of its whole text."""
    columns = list(dict.fromkeys(columns))
    schema = StructType([documents.schema[c] for c in columns]
                        + StructType.fromDDL("fingerprint long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("_text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[rows] for c in columns]
                    + [pa.array(simhashes(data, offsets, shingle))], names=columns + ["fingerprint"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def linked_in_bucket(prints: np.ndarray, distances: np.ndarray, max_bits: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that are within reach of each other."""
    a, b = np.triu_indices(len(prints), 1)
    for pivot in distances.T:
        near = np.abs(pivot[a] - pivot[b]) <= max_bits
        a, b = a[near], b[near]
    near = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= max_bits
    a, b = a[near], b[near]
    label, before = np.arange(len(prints)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def _block_keys(value: Column, max_bits: int) -> Column:
    """Values of every pair of blocks; fingerprints within reach agree on one at least."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(signed)])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS,
                      bucket: int = BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Buckets of more than ``bucket`` fingerprints take another exact way: each of them
    lists every value half of ``max_bits`` away, and those with a value in common are
    linked. The rows of that grow with the fingerprints, not with their pairs.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    table = prints.select("fingerprint", F.array(*[
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(p)))).cast("short") for p in PIVOTS
    ]).alias("distances"))
    keyed = table.select("*", F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("members")
            ends = rows.offsets.to_numpy()
            members = rows.values
            values = members.field("fingerprint").to_numpy()
            distances = members.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
            for a, b in zip(ends, ends[1:]):
                x, y = linked_in_bucket(values[a:b], distances[a:b], max_bits)
                if len(x):
                    yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], names=["a", "b"])

    close = (keyed.join(sizes.where(F.col("n") <= bucket), "key").groupBy("key")
             .agg(F.collect_list(F.struct("fingerprint", "distances")).alias("members"))
             .select("members").mapInArrow(compare, "a long, b long"))
    flips = [0] + [int(np.array(sum(1 << i for i in bits), np.uint64).view(np.int64))
                   for r in range(1, max_bits // 2 + 1) for bits in combinations(range(64), r)]
    crowded = (keyed.join(sizes.where(F.col("n") > bucket), "key", "left_semi")
               .select("fingerprint").distinct()
               .select("fingerprint", F.explode(F.transform(
                   F.array(*[F.lit(f) for f in flips]),
                   lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("near")))
    shared = crowded.groupBy("near").agg(F.min("fingerprint").alias("b"),
                                         F.collect_set("fingerprint").alias("all"))
    return close.unionAll(shared.where(F.size("all") > 1)
                          .select(F.explode("all").alias("a"), "b").where("a <> b").distinct())


def group_near_duplicates(documents: DataFrame, columns: list[str], shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``columns`` of every document, its ``fingerprint`` and its group.

    ``component_id`` is the smallest ``doc_id`` of the group (null only if all are null)
    and ``root`` the group's smallest fingerprint. Null and empty texts share
    fingerprint 0 and therefore a group.
    """
    checkpoint_root(documents.sparkSession)
    marked = add_fingerprints(documents, ["doc_id", *columns], shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").drop("first_id"), "fingerprint")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, that with the smallest id, with its own columns.

    Rows are recognised by a hash of id and text; of equal rows one stays, and of
    different texts under one id that with the smaller hash.
    """
    own = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*own).alias("_own"), "doc_id", "text",
                            F.xxhash64("doc_id", "text").alias("_row"))
    kept = (group_near_duplicates(rows, ["_row"], shingle, max_bits).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
                 .alias("first")).select("first._row"))
    first = Window.partitionBy("_row").orderBy("_row")
    return (rows.select("_own", "_row").join(kept, "_row")
            .withColumn("_number", F.row_number().over(first)).where("_number = 1").select("_own.*"))
