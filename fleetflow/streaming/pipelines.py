"""Structured Streaming pipelines.

The telemetry topic is consumed in two stages:

1. **landing** (:func:`land_frames`): drop redelivered records, parse every
   payload once and append the decoded frames to a table;
2. **consumers** stream from that table, each with its own checkpoint:
   status changes (:func:`track_statuses`), minute sums
   (:func:`sum_minutes`), rejects and readings (:func:`land_rejects`,
   :func:`land_readings`).

The text topic follows the same shape (:func:`land_lines`, :func:`count_words`).
Functions that start a query return the running :class:`StreamingQuery`; the
caller picks the trigger (``availableNow`` to drain what is there, or a
processing-time trigger to run continuously).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetflow.config import CHARGE_CODES, HIGHEST_CHARGE, MINUTE_MS, STATUS_CODES, TRACKED_CODES
from fleetflow.operators.frames import FRAME_COLS, _reject_array, decode, explode_readings
from fleetflow.operators.metrics import SERIES, tracked_readings
from fleetflow.operators.status import STATUS_COLS, accepted_statuses, changes_from_statuses
from fleetflow.operators.text import tokens_of
from fleetflow.plans.ordered import neighbor_in_order
from fleetflow.sinks.folders import write_batch
from fleetflow.sinks.messages import charge_alert_messages, status_messages, window_sum_messages, word_count_messages
from fleetflow.sinks.running import RunningTable
from fleetflow.streaming.landing import land, start, stream_landed

READING_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("metric_code", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("reading_ms", T.LongType()),
])

DECODED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("frame_error", T.StringType()),
    T.StructField("readings", T.ArrayType(READING_SCHEMA)),
])

LINE_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("text", T.StringType()),
])


# Telemetry -----------------------------------------------------------------


def land_frames(frames: DataFrame, decoded_dir: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, redelivered: bool = True) -> StreamingQuery:
    """Land the raw telemetry stream as de-duplicated, decoded frames.

    ``redelivered`` is as in :func:`fleetflow.streaming.landing.land`.
    """
    return land(frames, decoded_dir, checkpoint, lambda records: decode(records).select(*DECODED_SCHEMA.fieldNames()),
                redelivered, available_now, processing_time)


def stream_decoded(spark: SparkSession, decoded_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded frames landed by :func:`land_frames`, as a stream (may start before the first landing)."""
    return stream_landed(spark, decoded_dir, DECODED_SCHEMA, max_files_per_trigger)


def land_rejects(decoded: DataFrame, rejects_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append the quarantine rows of each landed frame to the rejects table."""
    rejects = decoded.select("src_partition", "src_offset",
                             F.inline(_reject_array(STATUS_CODES, TRACKED_CODES)))
    writer = rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(writer.option("path", rejects_dir), available_now, processing_time)


def land_readings(decoded: DataFrame, readings_dir: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Append one row per reading of each landed usable frame to the readings table."""
    rows = explode_readings(decoded).select(*FRAME_COLS, *READING_SCHEMA.fieldNames())
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(writer.option("path", readings_dir), available_now, processing_time)


#: Gets the messages of a micro-batch (message_key, message_value), each key's in order.
Publish = Callable[[DataFrame], None]


def write_messages(messages: DataFrame, folder: str, batch_id: int, order: Sequence[str], publish: Publish | None) -> None:
    """Store a micro-batch of messages in a topic folder, and hand what was stored to ``publish``."""
    write_batch(messages, folder, batch_id, key=["message_key"], order=order)
    if publish:
        stored = messages.sparkSession.read.parquet(f"{folder}/batch={batch_id}")
        publish(stored.repartition("message_key").sortWithinPartitions("message_key", *order))


def last_per_partition(statuses: DataFrame) -> DataFrame:
    """The last status that each vehicle sent through each partition, and the micro-batch it came in."""
    last = F.max_by(F.struct("src_offset", "status", "reading_ms", "batch_id"), "src_offset")
    return statuses.groupBy("vehicle_id", "src_partition").agg(last.alias("last")).select("vehicle_id", "src_partition", "last.*")


def last_statuses(folder: str) -> RunningTable:
    """The table of last statuses that :func:`track_statuses` keeps."""
    return RunningTable(folder, last_per_partition)


def changes_since(statuses: DataFrame, before: DataFrame | None) -> DataFrame:
    """Statuses that differ from their vehicle's previous one, which may be the last of the batches ``before``."""
    rows = statuses.select(*STATUS_COLS)
    if before is not None:
        latest = F.max_by("status", F.struct("batch_id", "src_partition", "src_offset"))
        known = before.groupBy("vehicle_id").agg(latest.alias("status"))
        rows = rows.unionByName(known.select(F.lit(-1).alias("src_partition"), F.lit(-1).cast("long").alias("src_offset"), "vehicle_id", "status",
                                             F.lit(None).cast("long").alias("reading_ms")))
    return changes_from_statuses(rows).where("src_partition >= 0")


def status_edges(statuses: DataFrame, before: DataFrame | None) -> DataFrame:
    """Where each vehicle's statuses begin, change and end in each partition of a micro-batch.

    Statuses from before those already read (files delivered out of order) are all edges.
    """
    place = ["vehicle_id", "src_partition"]
    near = neighbor_in_order(statuses.select(*STATUS_COLS), place, ["status"])
    edges = near.where(F.col("neighbor").isNull() | (F.col("neighbor.status") != F.col("status"))).select(*STATUS_COLS)
    edges = edges.unionByName(last_per_partition(statuses).select(*STATUS_COLS))
    if before is not None:
        high = before.select(*place, F.col("src_offset").alias("high"))
        edges = edges.unionByName(statuses.join(high, place).where("src_offset < high").select(*STATUS_COLS))
    return edges.distinct()


def track_statuses(decoded: DataFrame, topic_dir: str, edges_dir: str, last_dir: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None,
                   codes: Sequence[str] = STATUS_CODES, publish: Publish | None = None) -> StreamingQuery:
    """Publish each change of a vehicle's status once, and keep the last status of every vehicle.

    Records are taken in order of partition and offset inside a micro-batch, and compared
    with the last status of the batches before.  For a topic that is read in arrival order
    the messages are exactly the changes.  The edges of every batch are logged too: if
    stretches of the topic arrive out of order, a reader finds the changes by them.
    ``publish`` also gets each micro-batch of messages.
    """
    table = last_statuses(last_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        statuses = accepted_statuses(batch, codes).select(*STATUS_COLS, F.lit(batch_id).cast("long").alias("batch_id")).distinct().persist()
        try:
            before = table.read(batch.sparkSession, batch_id)
            messages = status_messages(changes_since(statuses, before), STATUS_COLS)
            write_messages(messages, topic_dir, batch_id, ["src_partition", "src_offset"], publish)
            write_batch(status_edges(statuses, before), edges_dir, batch_id, key=["vehicle_id"])
            table.append(last_per_partition(statuses), batch_id)
        finally:
            statuses.unpersist()

    return start(decoded.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), available_now, processing_time)


def last_levels(levels: DataFrame) -> DataFrame:
    """Whether each vehicle's charge was low or clear last."""
    place = ["batch_id", "src_partition", "src_offset", "pos"]
    return levels.groupBy("vehicle_id").agg(F.max_by(F.struct(*place, "is_low"), F.struct(*place)).alias("last")).select("vehicle_id", "last.*")


def alert_low_charge(decoded: DataFrame, topic_dir: str, last_dir: str, checkpoint: str, low: float, clear: float,
                     available_now: bool = True, processing_time: str | None = None, publish: Publish | None = None) -> StreamingQuery:
    """Publish one alert each time a vehicle's charge turns from clear (or unknown) to low.

    Charges between ``low`` and ``clear`` change nothing, so they are left out at once; an
    alert is then a low charge whose vehicle was not low just before.  The last level of
    every vehicle is kept between micro-batches.
    """
    table = RunningTable(last_dir, last_levels)
    place = ["src_partition", "src_offset", "pos"]

    def telling(r: Column) -> Column:
        return (r["metric_code"].isin(*CHARGE_CODES) & r["vehicle_id"].isNotNull() & r["value"].between(0.0, HIGHEST_CHARGE)
                & ((r["value"] < low) | (r["value"] >= clear)))

    def store(batch: DataFrame, batch_id: int) -> None:
        levels = explode_readings(batch, telling).select(*place, "vehicle_id", "record_ts", "value", (F.col("value") < low).alias("is_low")).distinct().persist()
        try:
            before = table.read(batch.sparkSession, batch_id)
            near = neighbor_in_order(levels, ["vehicle_id"], ["is_low"], tiebreak=["pos"])
            turned = near.where(F.col("is_low") & ~F.coalesce("neighbor.is_low", F.lit(False)))
            if before is not None:
                was_low = before.where("is_low").select("vehicle_id", F.lit(True).alias("was_low"))
                turned = turned.join(was_low, "vehicle_id", "left").where(F.col("neighbor").isNotNull() | F.col("was_low").isNull())
            write_messages(charge_alert_messages(turned), topic_dir, batch_id, place, publish)
            table.append(last_levels(levels.withColumn("batch_id", F.lit(batch_id).cast("long"))), batch_id)
        finally:
            levels.unpersist()

    return start(decoded.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), available_now, processing_time)


def minute_sums(decoded: DataFrame, width_ms: int = MINUTE_MS, lateness_ms: int | None = None,
                codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """Streaming minute sums per vehicle and code; with ``lateness_ms``, older records are dropped
    and closed windows leave the state."""
    rows = tracked_readings(decoded, codes).select(*SERIES, "value", "record_ts")
    if lateness_ms is not None:
        rows = rows.withWatermark("record_ts", f"{int(lateness_ms)} milliseconds")
    win = F.window("record_ts", f"{int(width_ms)} milliseconds")
    return (rows.groupBy(*SERIES, win.alias("w")).agg(F.sum("value").alias("total"))
            .select(*SERIES, F.unix_millis(F.col("w.start")).alias("window_start_ms"), "total"))


def sum_minutes(decoded: DataFrame, changelog_dir: str, checkpoint: str, width_ms: int = MINUTE_MS,
                lateness_ms: int | None = None, available_now: bool = True,
                processing_time: str | None = None, codes: Sequence[str] = TRACKED_CODES,
                publish: Publish | None = None) -> StreamingQuery:
    """Publish changed minute sums to the statistics changelog, keyed by windowed key."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_messages(window_sum_messages(batch), changelog_dir, batch_id, [], publish)

    sums = minute_sums(decoded, width_ms, lateness_ms, codes)
    writer = (sums.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return start(writer, available_now, processing_time)


# Text ----------------------------------------------------------------------


def land_lines(lines: DataFrame, lines_dir: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Land the text stream with redelivered records dropped."""
    return land(lines.select(*LINE_SCHEMA.fieldNames()), lines_dir, checkpoint, available_now=available_now, processing_time=processing_time)


def stream_lines(spark: SparkSession, lines_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines landed by :func:`land_lines`, as a stream."""
    return stream_landed(spark, lines_dir, LINE_SCHEMA, max_files_per_trigger)


def count_words(lines: DataFrame, changelog_dir: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, publish: Publish | None = None) -> StreamingQuery:
    """Running word counts, each changed count published as decimal text."""
    counts = tokens_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_messages(word_count_messages(batch), changelog_dir, batch_id, [], publish)

    writer = (counts.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return start(writer, available_now, processing_time)


def pass_through(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stateless stream to a folder (an intermediate topic) with exactly-once file commits."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(writer.option("path", out_dir), available_now, processing_time)
