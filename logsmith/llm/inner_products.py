"""Exact search for the largest inner products.

Vectors are handled in blocks from the longest to the shortest. The block of the
longest vectors gives every query a score to beat. Elsewhere a query skips a block
whose longest vector cannot reach that score, and skips a vector when a partial sum
over the first directions of a rotated space, plus the most that the rest can add by
the Cauchy-Schwarz inequality, stays below it. What is left is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from logsmith.session import checkpoint_root

SCALE = 256
BLOCK = 4096
QUERY_BLOCK = 1024
LEADING = 16


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null if one is null or not finite."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows end in zeros."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Directions of the vectors' singular value decomposition, strongest first.

    They are the eigenvectors of the sum of outer products, which has size * size
    numbers however many vectors there are.
    """
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("numbers")).astype(np.float64)
            total[:x.shape[1], :x.shape[1]] += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "value"])

    sums = (vectors.select("numbers").mapInArrow(gram, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas())
    return np.linalg.eigh(sums["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def _blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Rows of up to ``rows`` vectors: ids and numbers as bytes, and the greatest length."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                numbers = np.zeros((len(part), size), "<i8")
                found = _matrix(part.column("numbers"))
                numbers[:, :found.shape[1]] = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()]),
                     pa.array([numbers.tobytes()]),
                     pa.array([float(np.sqrt((numbers.astype(float) ** 2).sum(1).max()))])],
                    names=["ids", "numbers", "longest"])

    return vectors.select("vec_id", "numbers").mapInArrow(
        gather, "ids binary, numbers binary, longest double")


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
                  block: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors of a block that reach its ``floor``, without itself."""
    x, q = block @ turn, queries @ turn  # the rotated space keeps all inner products
    lead = min(LEADING, x.shape[1])
    rest = np.outer(np.linalg.norm(q[:, lead:], axis=1), np.linalg.norm(x[:, lead:], axis=1))
    most = q[:, :lead] @ x[:, :lead].T + rest
    slack = 1 + 1e-9 * np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1))
    out = []
    for i in range(len(q)):
        near = np.flatnonzero((most[i] + slack[i] >= floor[i]) & (ids != query_ids[i]))
        score = block[near] @ queries[i]
        top = np.lexsort((ids[near], -score))[:k]
        out.append((np.full(len(top), query_ids[i]), ids[near][top], score[top]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _unpack(ids: bytes, numbers: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(numbers, "<i8").reshape(-1, size)


def length_needed(queries: np.ndarray, floors: np.ndarray) -> float:
    """How long a vector must be for any of the queries to reach its floor with it."""
    # Scores are at most the product of both lengths; the slack covers rounding.
    lengths = np.linalg.norm(queries.astype(float), axis=1) * (1 + 1e-9)
    return float(np.where(floors <= 1, -np.inf, (floors - 1) / np.maximum(lengths, 1e-300)).min())


def _with_floors(queries: DataFrame, head: Row, turn: np.ndarray, k: int) -> DataFrame:
    """Query blocks with each query's ``k``-th best score among the longest vectors."""
    head_ids, head_numbers = _unpack(head["ids"], head["numbers"], len(turn))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, numbers = _unpack(row["ids"], row["numbers"], len(turn))
                scores = (numbers @ head_numbers.T).astype(np.float64)
                scores[ids[:, None] == head_ids] = -np.inf
                floors = np.full(len(ids), -np.inf)
                if len(head_ids) >= k:
                    floors = np.partition(scores, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"]]), pa.array([row["numbers"]]), pa.array([floors.tobytes()]),
                     pa.array([length_needed(numbers, floors)])],
                    names=["query_ids", "queries", "floors", "needed"])

    return queries.mapInArrow(score, "query_ids binary, queries binary, floors binary, needed double")


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best rows.

    ``vectors`` has ``vec_id`` and ``numbers`` (whole numbers whose products fit 64 bits).
    A row is no match for itself or another row with its id; ties go to the smaller id.
    Rows without numbers or id take no part. Queries are rows as well, and are compared
    with all others in blocks.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null and numbers is not null").select(
        "vec_id", "numbers", is_query.alias("is_query"),
        F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("length")
    ).checkpoint()
    size = vectors.agg(F.max(F.size("numbers"))).first()[0]
    if not size:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long")
    turn = rotation(vectors, size)
    order = F.col("length").desc()
    blocks = (_blocks(vectors.repartitionByRange(order).sortWithinPartitions(order), size, BLOCK)
              .checkpoint())
    head = blocks.orderBy(F.col("longest").desc()).first()  # one block of the longest vectors
    queries = _with_floors(_blocks(vectors.where("is_query"), size, QUERY_BLOCK), head, turn, k)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, numbers = _unpack(row["ids"], row["numbers"], size)
                query_ids, query = _unpack(row["query_ids"], row["queries"], size)
                floor = np.frombuffer(row["floors"], "<f8")
                reach = np.linalg.norm(query.astype(float), axis=1) * row["longest"]
                alive = reach * (1 + 1e-9) + 1 >= floor
                if alive.any():
                    found = best_in_block(query[alive], query_ids[alive], floor[alive], numbers, ids,
                                          turn, k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found],
                                                     names=["query_id", "vec_id", "score"])

    # Every lane holds some of the blocks and all query blocks. Pairs that are too short to
    # matter are left out by the join.
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    asked = queries.withColumn("query_lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    pairs = dealt.join(asked, (F.col("lane") == F.col("query_lane")) & (F.col("longest") >= F.col("needed")))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.drop("lane", "query_lane", "needed").mapInArrow(compare, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
