"""Message formats of the published topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.codec import number_text, readings_message, status_message, windowed_key
from fleetflow.operators.frames import FRAME_COLS, decode, generate
from fleetflow.plans.ordered import HOUR_US, TIME_TIES, in_time_order, prefix_aggregate


def status_messages(changes: DataFrame, carry: Sequence[str] = ("src_partition", "src_offset")) -> DataFrame:
    """Status changes as messages keyed by vehicle: ``{"vehicleId","accStatus","timestamp"}``."""
    return changes.select(
        *carry, F.col("vehicle_id").alias("message_key"),
        status_message(F.col("vehicle_id"), F.col("status"), F.col("reading_ms")).alias("message_value"))


def window_sum_messages(sums: DataFrame) -> DataFrame:
    """Minute sums keyed by the binary windowed key, the sum as a JSON number."""
    return sums.select(
        "vehicle_id", "metric_code", "window_start_ms", "total",
        windowed_key(F.col("vehicle_id"), F.col("metric_code"), F.col("window_start_ms")).alias("message_key"),
        number_text(F.col("total")).alias("message_value"))


def word_count_messages(counts: DataFrame) -> DataFrame:
    """Word counts keyed by word, the count as decimal text."""
    return counts.select("word", "n", F.col("word").alias("message_key"),
                         F.col("n").cast("string").alias("message_value"))


def plain_keyed_messages(readings: DataFrame) -> DataFrame:
    """Tracked readings keyed by the text ``vehicle:code``, the value as decimal text."""
    return readings.select(
        "src_partition", "src_offset", "pos",
        F.concat(F.col("vehicle_id"), F.lit(":"), F.col("metric_code")).alias("message_key"),
        "value", number_text(F.col("value")).alias("message_value"))


def charge_alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts of a low charge keyed by vehicle: ``{"vehicleId","charge","recordTime"}``, the time in epoch milliseconds."""
    value = F.to_json(F.struct(F.col("vehicle_id").alias("vehicleId"), F.col("value").alias("charge"), F.unix_millis("record_ts").alias("recordTime")))
    return alerts.select("src_partition", "src_offset", "pos", "record_ts", "value", F.col("vehicle_id").alias("message_key"), value.alias("message_value"))


def vehicle_messages(frames: DataFrame, stretch_us: int = HOUR_US, tasks: int | None = None) -> DataFrame:
    """One message per frame and vehicle with the vehicle's own readings, numbered in time order by ``seq``.

    ``tasks`` share the messages, as in :func:`prefix_aggregate`.
    """
    ids = F.transform("readings", lambda r: r["vehicle_id"])
    vehicles = F.array_distinct(F.filter(ids, lambda v: v.isNotNull()))

    def message(vehicle: Column) -> Column:
        own = F.filter("readings", lambda r: r["vehicle_id"] == vehicle)
        return F.struct(vehicle.alias("vehicle_id"), F.size(own).cast("long").alias("n_readings"), readings_message(own).alias("message_value"))

    messages = generate(decode(frames), FRAME_COLS, F.transform(vehicles, message), marker="vehicle_id")
    numbered = prefix_aggregate(in_time_order(messages).withColumn("one", F.lit(1).cast("long")), ["vehicle_id"], "one", "seq",
                                tiebreak=TIME_TIES, chunk_offsets=stretch_us, drop_copies=True, tasks=tasks)
    return numbered.select(F.col("at_partition").alias("src_partition"), F.col("at_offset").alias("src_offset"), F.col("vehicle_id").alias("message_key"),
                           "record_ts", "seq", "n_readings", "message_value")
