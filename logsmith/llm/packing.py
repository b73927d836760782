"""Pack documents into training sequences of a fixed length with as few sequences as possible.

Pieces are dealt to partitions, and each partition packs its own with best-fit
decreasing. Dual-feasible functions give a number of sequences that no packing can
go below. Partitions that need more than their bound, and the loosely filled rest of
all others, exchange their documents and are packed again.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsmith.llm.textbuf import text_slices
from logsmith.llm.tokens import SLICE_BYTES, load_tokenizer
from logsmith.session import checkpoint_root

CAPACITY = 2048
PARTITION_PIECES = 100_000
ROUNDS = 3

PIECES = "piece int, start long, length long, ids_crc32 long"


def split_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but for the first."""
    first = total % capacity
    return [first] * (first > 0) + [capacity] * (total // capacity)


def token_pieces(documents: DataFrame, tokenizer: str, columns: list[str],
                 capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens, closed by an end token, in pieces of at most ``capacity``.

    A null text counts as empty and gives one piece with just the end token. A piece is
    named by its number, start and length, with a checksum of its ids.
    """
    columns = list(dict.fromkeys(columns))
    schema = StructType([documents.schema[c] for c in columns] + StructType.fromDDL(PIECES).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("_text"), SLICE_BYTES):
                ids, begins = encoder.encode(data, offsets)
                ids, out = ids.astype("<u4", copy=False), []
                for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                    at = a
                    for piece, length in enumerate(split_lengths(b - a, capacity)):
                        out.append((row, piece, at - a, length, zlib.crc32(ids[at:at + length])))
                        at += length
                row, piece, start, length, crc = (np.array(x) for x in zip(*out))
                own = [batch.column(c)[rows].take(pa.array(row)) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    own + [pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                           pa.array(crc)], names=columns + ["piece", "start", "length", "ids_crc32"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    Dual-feasible functions replace lengths by weights that fit a bin whenever the
    lengths do, so total weight over capacity is a bound. For each threshold t the
    first family raises lengths above capacity - t to a full bin and drops those below
    t; for each k the second rounds (k + 1) * length / capacity down to whole k-ths.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    size = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * size)])
    number = np.concatenate([[0], np.cumsum(count)])
    t = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = total[capacity - t + 1] - total[t]
    best = int((large - (-middle // capacity)).max(initial=0))
    for k in range(1, 101):
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * weight).sum()) // (k * capacity)))
    return max(best, -(-int(total[-1]) // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every length: the longest first, each into the fullest bin that takes it."""
    bins = np.empty(len(lengths), np.int64)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = used = 0  # bit r of rooms is set while some bin has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[at] = chosen
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (its place there) to pieces with a ``length``.

    Lengths are from 1 to ``capacity``; a full piece is a sequence of its own. In every
    round but the last a partition settles the bins that no exchange can better: full
    ones, and those at least half full of a partition that meets its bound. The pieces of
    all other bins are dealt anew. A single partition has nobody to exchange with.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    columns = pieces.columns
    schema = StructType(pieces.schema.fields + StructType.fromDDL(
        "sequence_id long, offset long, _settled boolean").fields)
    single = (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id")
    packed = pieces.where(F.col("length") == capacity).select(
        *columns, single, F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)

    for turn in range(rounds):
        parts = -(-rest.count() // partition_pieces)
        if not parts:
            break
        last = parts == 1 or turn == rounds - 1

        def pack(key: tuple, table: pd.DataFrame, turn=turn, last=last) -> pd.DataFrame:
            lengths = table["length"].to_numpy(np.int64)
            bins = best_fit_decreasing(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)
            certified = len(fill) == fewest_bins(lengths, capacity)
            settled = (fill == capacity) | (certified & (2 * fill >= capacity)) | last
            order = np.argsort(bins, kind="stable")
            offset = np.empty(len(bins), np.int64)
            offset[order] = (np.cumsum(lengths[order]) - lengths[order]
                             - (np.cumsum(fill) - fill)[bins[order]])
            number = (turn << 58) + (int(key[0]) << 32) + bins
            return table.assign(sequence_id=number, offset=offset, _settled=settled[bins])

        result = (rest.withColumn("_part", F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(parts)))
                  .groupBy("_part").applyInPandas(
                      lambda key, table: pack(key, table.drop(columns="_part")), schema)
                  .checkpoint())
        packed = packed.unionAll(result.where("_settled").drop("_settled"))
        rest = result.where("not _settled").select(*columns)
    return packed


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes: its key, sequence and offset."""
    return pack_pieces(token_pieces(documents, tokenizer, ["doc_id"], capacity), capacity)
