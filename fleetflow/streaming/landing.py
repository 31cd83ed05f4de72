"""Landing a stream of records so that each source position is stored once.

A record delivered again, in the same micro-batch or much later, is left out: the
positions landed so far are kept as ranges of consecutive offsets, a few numbers
for each stretch of a partition.  Records never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetflow.session import ensure_folder
from fleetflow.sinks.folders import write_once
from fleetflow.sinks.running import RunningTable

STRETCH_OFFSETS = 1 << 16

STRETCH = ["src_partition", "stretch"]


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (first, last) per stretch of offsets, with adjoining and overlapping ones made one."""
    before = Window.partitionBy(*STRETCH).orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    numbered = starts.withColumn("number", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*STRETCH, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def offset_ranges(records: DataFrame, stretch_offsets: int) -> DataFrame:
    """The source positions of ``records`` as ranges."""
    placed = records.select("src_partition", F.expr(f"src_offset div {int(stretch_offsets)}").alias("stretch"), "src_offset")
    run = F.col("src_offset") - F.row_number().over(Window.partitionBy(*STRETCH).orderBy("src_offset"))
    return (placed.withColumn("run", run).groupBy(*STRETCH, "run")
            .agg(F.min("src_offset").alias("first"), F.max("src_offset").alias("last")).drop("run"))


def without_landed(records: DataFrame, landed: DataFrame, stretch_offsets: int) -> DataFrame:
    """``records`` whose positions aren't in the ``landed`` ranges."""
    r, seen = records.alias("r"), landed.alias("seen")
    same = ((F.col("r.src_partition") == F.col("seen.src_partition")) & (F.expr(f"r.src_offset div {int(stretch_offsets)}") == F.col("seen.stretch"))
            & F.col("r.src_offset").between(F.col("seen.first"), F.col("seen.last")))
    return r.join(seen, same, "left_anti")


def start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a stream writer that drains its source, or runs every ``processing_time``."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def land(stream: DataFrame, folder: str, checkpoint: str, rewrite: Callable[[DataFrame], DataFrame] = lambda records: records,
         redelivered: bool = True, available_now: bool = True, processing_time: str | None = None,
         stretch_offsets: int = STRETCH_OFFSETS) -> StreamingQuery:
    """Store ``rewrite`` of each record of ``stream`` under ``folder``, one row per source position.

    ``redelivered`` says that the source may hand over a record more than once, with all
    columns alike.  Kafka never repeats a committed offset, so a stream from there can skip
    the removal.  ``rewrite`` must keep src_partition and src_offset.
    """
    landed = RunningTable(f"{checkpoint}/landed-offsets", merge_ranges)

    def store(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch-{batch_id:09d}"
        if redelivered:
            before = landed.read(batch.sparkSession, batch_id)
            batch = batch.distinct()
            batch = without_landed(batch, before, stretch_offsets) if before is not None else batch
        write_once(rewrite(batch), path)
        if redelivered:
            landed.append(offset_ranges(batch.sparkSession.read.parquet(path), stretch_offsets), batch_id)

    return start(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), available_now, processing_time)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that :func:`land` stored."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


def stream_landed(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """What :func:`land` stores, as a stream that may start before the first landing."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(ensure_folder(spark, folder))
