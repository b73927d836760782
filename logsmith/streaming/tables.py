"""Result tables of the streams: per-batch change folders and their current view.

Every so many batches the whole table is stored as a snapshot. Readers take the newest one
and the changes since, so reading does not get slower with the age of a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logsmith.incremental import store
from logsmith.sources.lines import LINE_SCHEMA

SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 50  # batches


def stream_line_table(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a line table as a stream (declared schema, nothing inferred).

    ``path`` is a folder that receives files, or a glob naming them.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema("batch_id bigint").parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _is_new(spark: SparkSession, checkpoint: str) -> bool:
    """Whether no stream has ever started with this checkpoint."""
    try:
        return spark.read.text(f"{checkpoint}/metadata").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return True


def start_upserting(rows: DataFrame, out_dir: str, checkpoint: str, keys: Sequence[str], schema: str,
                    change: Callable[[DataFrame, int], DataFrame] | None = None,
                    available_now: bool = False, processing_time: str | None = None,
                    snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Run a stream in update mode, writing changed rows of the result table per batch.

    ``change`` may turn a batch and its number into the rows to write. A new checkpoint
    counts its batches from 0, so the results of an older one would seem newer; starting it
    on their folder is refused.
    """
    spark = rows.sparkSession
    if _is_new(spark, checkpoint) and _has_rows(spark, out_dir):
        raise ValueError(f"{out_dir} holds results of a stream with another checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = change(batch, batch_id) if change else batch
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            store.commit(spark, f"{out_dir}/{SNAPSHOTS}", {"table": newest(spark, out_dir, keys, schema)})

    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_appending(rows: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Append rows to a Parquet folder through the file sink (exactly once per row)."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def newest(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
           before: int | None = None) -> DataFrame:
    """The newest row of each key with its ``batch_id``, over all batches or those ``before`` one.

    ``schema`` is the result's DDL (keys and values), also used when no batch has produced
    rows yet.
    """
    with_batch = StructType.fromDDL(f"{schema}, batch_id bigint")
    values = [n for n in with_batch.names if n not in (*keys, "batch_id")]
    stored = store.read_latest(spark, f"{out_dir}/{SNAPSHOTS}", "table", with_batch)
    covered = stored.agg(F.max("batch_id")).first()[0]
    if before is not None and covered is not None and covered >= before:
        # A batch that is written once more must not see its own result.
        stored, covered = stored.limit(0), None
    if not _has_rows(spark, out_dir):
        return stored
    changes = spark.read.schema(with_batch).parquet(out_dir)
    if covered is not None:
        changes = changes.where(F.col("batch_id") > covered)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    row = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_row")
    return changes.unionByName(stored).groupBy(*keys).agg(row).select(
        *keys, *[F.col(f"_row.{v}") for v in (*values, "batch_id")])


def current(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result table: the newest row of each key."""
    return newest(spark, out_dir, keys, schema).drop("batch_id")
