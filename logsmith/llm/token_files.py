"""Token files from which single documents can be read.

A file holds one compressed frame per document, then an index with every document's
id, place and length, then a fixed-size footer. All frames share a zstandard
dictionary trained on id arrays, which makes short documents compress well. The
dictionary lies beside the files, and each footer names it by its hash.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.llm.textbuf import text_slices
from logsmith.llm.tokens import SLICE_BYTES, load_tokenizer

MAGIC = b"TOKFILE1"
FOOTER = "<8s32sQQ"  # magic, dictionary hash, index position, documents
INDEX = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("tokens", "<u8")])
NO_ID = np.iinfo(np.int64).min      # stands for a null doc_id

SAMPLE_DOCUMENTS = 500
SAMPLE_CHARACTERS = 4000
DICTIONARY_BYTES = 32 << 10


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def training_pieces(documents: DataFrame) -> DataFrame:
    """A piece of each of 500 documents, from any place of its text.

    The columns ``source`` and ``lang``, if there are any, take turns: each of their values
    gives its first document before another gives its second. Hashes choose documents and places.
    """
    kinds = [c for c in ("source", "lang") if c in documents.columns]
    name = F.xxhash64("doc_id")
    group = F.xxhash64(*[F.coalesce(c, F.lit("")) for c in kinds]) if kinds else F.lit(0).cast("long")
    turn = Window.partitionBy("group").orderBy("name", "doc_id")
    named = documents.where("doc_id is not null").select("doc_id", group.alias("group"), name.alias("name"))
    # About three times as many as wanted stay of each of the 1,000 largest groups. Any other
    # has less than a thousandth of all documents.
    one_in = F.greatest(F.lit(1), F.floor(F.col("n") / (3 * SAMPLE_DOCUMENTS)))
    thinned = (named.groupBy("group").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(1000)
               .select("group", one_in.alias("one_in")))
    chosen = (named.join(F.broadcast(thinned), "group", "left")
              .where(F.pmod(F.xxhash64("name"), F.coalesce("one_in", F.lit(1))) == 0)
              .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= SAMPLE_DOCUMENTS)
              .orderBy("turn", "name").limit(SAMPLE_DOCUMENTS).select("doc_id").distinct())
    places = F.greatest(F.length("text") - SAMPLE_CHARACTERS + 1, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), places).cast("int") + 1
    return (documents.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select(F.substr("text", start, F.lit(SAMPLE_CHARACTERS)).alias("text"))
            .limit(2 * SAMPLE_DOCUMENTS))


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A shared dictionary from pieces of documents of every source and language.

    Empty if there is too little text to train on; files are then compressed without one.
    """
    texts = training_pieces(documents).toArrow().column("text")
    samples = []
    for _, data, offsets in text_slices(texts, SLICE_BYTES):
        ids, begins = load_tokenizer(tokenizer).encode(data, offsets)
        samples += [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, begins[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return the list of files.

    ``path`` is a new folder that all executors reach. Each task writes one file under a
    name of its own, so a repeated task leaves an unlisted file, never a broken one. The
    list (``part``, ``file``, ``documents``, ``tokens``) is stored there as ``files``.
    Null texts are stored like empty ones: just the end token.
    """
    spark = documents.sparkSession
    store, folder = _open(path)
    store.create_dir(folder)
    dictionary = train_dictionary(documents, tokenizer)
    with store.open_output_stream(f"{folder}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, index, part = None, 0, [], None
        for batch in batches:
            if out is None and len(batch):
                store, folder = _open(path)
                name = f"tokens-{uuid.uuid4().hex}"
                out, part = store.open_output_stream(f"{folder}/{name}"), batch.column("part")[0]
                press = zstandard.ZstdCompressor(
                    level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
            for rows, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                ids, begins = load_tokenizer(tokenizer).encode(data, offsets)
                ids = ids.astype("<u4", copy=False)
                entries = np.zeros(len(begins) - 1, INDEX)
                entries["doc_id"] = batch.column("doc_id")[rows].fill_null(NO_ID).to_numpy()
                entries["tokens"] = np.diff(begins)
                for i, (a, b) in enumerate(zip(begins, begins[1:])):
                    entries["at"][i] = at
                    at += out.write(press.compress(ids[a:b]))
                index.append(entries)
        if out is not None:
            entries = np.concatenate(index)
            out.write(entries.tobytes())
            out.write(struct.pack(FOOTER, MAGIC, hashlib.sha256(dictionary).digest(), at, len(entries)))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part.as_py()], pa.int32()), "file": [name],
                "documents": [len(entries)], "tokens": [int(entries["tokens"].sum())]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id").select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(write, "part int, file string, documents long, tokens long")
     .write.parquet(f"{path}/files"))
    return spark.read.parquet(f"{path}/files")


class TokenFile:
    """One file, opened for reading single documents or all of them."""

    def __init__(self, path: str, name: str):
        store, folder = _open(path)
        self.file = store.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        magic, digest, self.end, count = struct.unpack(
            FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        with store.open_input_file(f"{folder}/dictionary") as source:
            dictionary = source.read()
        if magic != MAGIC or hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{name} is not a token file of this folder's dictionary")
        self.index = np.frombuffer(self.file.read_at(count * INDEX.itemsize, self.end), INDEX)
        self.unpress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, number: int) -> np.ndarray:
        """Token ids of the file's document with this number, read without its neighbours."""
        begin = int(self.index["at"][number])
        end = int(self.index["at"][number + 1]) if number + 1 < len(self.index) else self.end
        return np.frombuffer(self.unpress.decompress(self.file.read_at(end - begin, begin)), "<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids``.

    Ids come as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{path}/files").select(  # one row per file
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(path, row["file"])
                names, tokens = source.index["doc_id"], source.index["tokens"].astype(np.int64)
                starts = row["start"] + np.cumsum(tokens) - tokens
                for at in range(0, len(names), 1000):
                    part = slice(at, at + 1000)
                    ids = [source.ids(i).tobytes() for i in range(at, min(at + 1000, len(names)))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[part], mask=names[part] == NO_ID), pa.array(starts[part]),
                         pa.array(tokens[part]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    spread = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def ids_checksum(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the unsigned CRC-32 of each document's ids."""
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
