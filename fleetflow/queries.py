"""Named queries over a folder of topic dumps.

Each function takes a session and a folder holding ``telemetry_frames``,
``text_lines``, ``status_store`` and ``stat_minute_log`` as
``<name>.parquet`` tables, and returns the query's DataFrame.  These are the
entry points a scheduler or notebook calls; the operators they wrap work on
any DataFrame of the same schema, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import approx as ap
from fleetflow.operators import frames as fr
from fleetflow.operators import metrics as me
from fleetflow.operators import positions as ps
from fleetflow.operators import quality as qu
from fleetflow.operators import status as st
from fleetflow.operators import store as so
from fleetflow.operators import text as tx
from fleetflow import publish
from fleetflow.config import DAY_MS
from fleetflow.plans import jobs as jb
from fleetflow.session import new_work_dir
from fleetflow.sinks import messages as ms
from fleetflow.sinks.folders import BATCH_COL, read_changelog, read_topic, write_batch
from fleetflow.sinks.tables import LatestStatusTable
from fleetflow.sources.topics import (
    read_frames, read_frames_raw, read_stat_log_raw, read_status_store, read_text, read_text_raw, stream_frames,
    stream_text, table_path,
)
from fleetflow.streaming.landing import land, read_landed


#: Session setting: the number of tasks to spread a telemetry dump over that is stored in too few row groups.
INPUT_PIECES = "spark.fleetflow.inputPieces"


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    pieces = spark.conf.get(INPUT_PIECES, None)
    return read_frames_raw(spark, table_path(tables_dir, "telemetry_frames"), int(pieces) if pieces else None)


def _landed(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table of this run, so that what reads them several times parses payloads once."""
    path = new_work_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_text_raw(spark, table_path(tables_dir, "text_lines"))


# Sources ------------------------------------------------------------------

def read_frames_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry records, typed, one row per partition offset."""
    return read_frames(spark, table_path(tables_dir, "telemetry_frames"))


def read_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines from the earliest record, one row per partition offset."""
    return read_text(spark, table_path(tables_dir, "text_lines"))


# Decoding -----------------------------------------------------------------

def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.decode_frames(_frames(spark, tables_dir))


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.frame_rejects(_frames(spark, tables_dir))


def first_reading_by_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.first_reading_by_codes(_frames(spark, tables_dir))


def first_reading_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.first_reading_by_code(_frames(spark, tables_dir))


def readings_by_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.readings_by_codes(_frames(spark, tables_dir))


# Status -------------------------------------------------------------------

def status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.status_filter(_frames(spark, tables_dir))


def status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.status_normalize(_frames(spark, tables_dir))


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.status_changes(_frames(spark, tables_dir))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.latest_status(_frames(spark, tables_dir))


def status_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.status_change_counts(_frames(spark, tables_dir))


def vehicle_status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.vehicle_status_intervals(_frames(spark, tables_dir))


def online_time_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.online_time_per_day(_frames(spark, tables_dir))


def fleet_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.fleet_status_summary(_frames(spark, tables_dir))


# Metrics ------------------------------------------------------------------

def metric_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.metric_readings(_frames(spark, tables_dir))


def metric_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.metric_window_sums(_frames(spark, tables_dir))


def metric_window_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.metric_window_updates(_frames(spark, tables_dir))


def soc_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.soc_window_sums(_frames(spark, tables_dir))


def series_hourly_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.series_hourly_sums(_frames(spark, tables_dir))


def series_daily_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.series_daily_sums(_frames(spark, tables_dir))


def window_sums_by_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.window_sums_by_reading_time(_frames(spark, tables_dir))


def latest_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.latest_charge(_frames(spark, tables_dir))


def latest_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.latest_mileage(_frames(spark, tables_dir))


def daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.daily_distance(_frames(spark, tables_dir))


def charge_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.sessions_of_charges(_landed(spark, me.charge_readings(_frames(spark, tables_dir)), "charge-readings"))


def active_vehicles_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.active_vehicles_per_minute(_frames(spark, tables_dir))


# Text ---------------------------------------------------------------------

def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokenize_words(_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_counts(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.top_words(_lines(spark, tables_dir))


# Input quality --------------------------------------------------------------

def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_status_store(spark, table_path(tables_dir, "status_store"))


def _stat_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stat_log_raw(spark, table_path(tables_dir, "stat_minute_log"))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.reject_counts(_frames(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.redelivered_records(_frames(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.offset_gaps(_frames(spark, tables_dir))


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.late_frames(_frames(spark, tables_dir))


def key_vehicle_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.key_vehicle_mismatch(_frames(spark, tables_dir))


def mixed_vehicle_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.mixed_vehicle_frames(_frames(spark, tables_dir))


def reading_counts_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.reading_counts_by_code(_frames(spark, tables_dir))


def vehicle_protocols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.vehicle_protocols(_frames(spark, tables_dir))


def fleet_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.fleet_reporting_gaps(_frames(spark, tables_dir))


def reading_clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qu.reading_clock_anomalies(_frames(spark, tables_dir))


# Stored state ---------------------------------------------------------------

def retired_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.retired_vehicles(_store(spark, tables_dir), _frames(spark, tables_dir))


def status_store_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.status_store_rejects(_store(spark, tables_dir))


def status_restart_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes published by a restart from the stored states (the store is written back)."""
    return jb.restart_status_from_store(spark, _store(spark, tables_dir), _frames(spark, tables_dir),
                                        new_work_dir(spark, "status-restart"))


def latest_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-status table seeded from the store, after upserting the newest reports."""
    table = LatestStatusTable(new_work_dir(spark, "latest-status"))
    table.upsert(so.readable_store(_store(spark, tables_dir)))
    table.upsert(st.latest_status(_frames(spark, tables_dir)))
    return table.read(spark)


def stat_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.stat_log_rejects(_stat_log(spark, tables_dir))


def stat_minute_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums table materialised from the changelog (its rejects are written beside it)."""
    return jb.materialize_stat_log(spark, _stat_log(spark, tables_dir), new_work_dir(spark, "stat-minute"))


def minute_sums_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged sums state after adding the new frames (changed windows are published)."""
    return jb.resume_minute_sums(spark, _stat_log(spark, tables_dir), _frames(spark, tables_dir),
                                 new_work_dir(spark, "sums-resume"))


# Approximate ----------------------------------------------------------------

def approx_active_vehicles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_active_vehicles_per_hour(_frames(spark, tables_dir))


def approx_series_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_series_per_day(_frames(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_distinct_words(_lines(spark, tables_dir))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_heavy_words(_lines(spark, tables_dir))


def approx_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_clock_skew(_frames(spark, tables_dir))


# Sinks ------------------------------------------------------------------------

def _publish_and_read(spark: SparkSession, df: DataFrame, label: str, key: list[str],
                      order: list[str] = ()) -> DataFrame:
    """Write ``df`` as one batch of a topic folder and return what the folder holds."""
    path = new_work_dir(spark, label)
    write_batch(df, path, 0, key=key, order=order)
    return read_topic(spark, path).drop(BATCH_COL)


def write_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = ms.status_messages(st.status_changes(_frames(spark, tables_dir)))
    return _publish_and_read(spark, msgs, "status-topic", ["message_key"], ["src_partition", "src_offset"])


def write_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = ms.window_sum_messages(me.metric_window_sums(_frames(spark, tables_dir)))
    out = _publish_and_read(spark, msgs, "stat-minute", ["message_key"])
    return out.select("message_key", "total", "message_value")


def write_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = ms.word_count_messages(tx.word_counts(_lines(spark, tables_dir)))
    return _publish_and_read(spark, msgs, "word-counts", ["message_key"]).select("message_key", "message_value")


def write_plain_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = ms.plain_keyed_messages(me.metric_readings(_frames(spark, tables_dir)))
    return _publish_and_read(spark, msgs, "plain-keyed", ["message_key"], ["src_partition", "src_offset", "pos"])


def tag_long_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged long texts, passed through an intermediate folder and read back."""
    return _publish_and_read(spark, tx.tag_long_texts(_lines(spark, tables_dir)), "tagged-text",
                             ["src_partition", "src_offset"])


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lengths, passed through an intermediate folder and read back."""
    return _publish_and_read(spark, tx.text_lengths(_lines(spark, tables_dir)), "text-length",
                             ["src_partition", "src_offset"])


def fleet_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest reports into a copy of the status table, then serve its whole content."""
    table = LatestStatusTable(new_work_dir(spark, "latest-status"))
    table.upsert(so.readable_store(_store(spark, tables_dir)))
    table.upsert(st.latest_status(_frames(spark, tables_dir)))
    return table.read(spark)


# Jobs and streams -------------------------------------------------------------

def _frame_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_frames(spark, tables_dir, file_glob="telemetry_frames.parquet")


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_text(spark, tables_dir, file_glob="text_lines.parquet")


def vehicle_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jb.vehicle_status_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "status-job"))
    return out.select(*st.STATUS_COLS)


def status_changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_status_job(spark, tables_dir)


def latest_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "status-stream")
    jb.vehicle_status_job(spark, _frame_stream(spark, tables_dir), root)
    return jb.latest_status_table(spark, jb.Layout(root))


def minute_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jb.minute_statistics_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "stats-job"))
    return out.select("vehicle_id", "metric_code", "window_start_ms", "total")


def metric_window_sums_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_statistics_job(spark, tables_dir)


def metric_window_sums_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute sums without records more than one day behind their partition's time."""
    return me.metric_window_sums_on_time(_frames(spark, tables_dir), DAY_MS)


def metric_window_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every running-sum update the statistics changelog received, per micro-batch.

    The landed frames are consumed one file per micro-batch, so windows fill
    over several batches and each change is published as it happens.
    """
    root = new_work_dir(spark, "stats-updates")
    jb.minute_statistics_job(spark, _frame_stream(spark, tables_dir), root, consumer_files_per_trigger=1)
    return jb.sum_updates(spark, jb.Layout(root))


def soc_window_sums_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jb.Layout(new_work_dir(spark, "soc-stream"))
    jb.land_telemetry(spark, _frame_stream(spark, tables_dir), layout)
    jb.start_first_charge_sums(spark, layout).awaitTermination()
    return read_changelog(spark, layout.table("soc_minute"), ["vehicle_id", "window_start_ms"])


def telemetry_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.telemetry_fanout_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "fanout"))


def frame_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.frame_ingest_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "ingest"))


def frames_dedupe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with redelivered copies left out as they arrive."""
    root = new_work_dir(spark, "dedupe-stream")
    land(_frame_stream(spark, tables_dir), f"{root}/frames", f"{root}/checkpoint").awaitTermination()
    return read_landed(spark, f"{root}/frames").select("key", "payload", "src_partition", "src_offset", "record_ts")


def custom_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example user pipeline on the shared stream: tracked readings with negative values."""
    return jb.custom_stream_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "custom"),
                                jb.negative_gauge_readings, name="negative_gauges")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.word_count_job(spark, _line_stream(spark, tables_dir), new_work_dir(spark, "word-count"))


def word_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_job(spark, tables_dir).select("word", "n")


def tag_long_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.text_through_topic(spark, _line_stream(spark, tables_dir), new_work_dir(spark, "tag-stream"),
                                 tx.tag_lines)


def text_length_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.text_through_topic(spark, _line_stream(spark, tables_dir), new_work_dir(spark, "length-stream"),
                                 tx.length_lines)


def broker_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the status, statistics and word-count jobs publish, each job started by its command."""
    root = new_work_dir(spark, "publish")
    publish.main(["status", "statistics", "--root", root, "--dumps", tables_dir])
    publish.main(["words", "--root", root, "--dumps", tables_dir])
    return publish.published_records(spark, root)


def vehicle_minute_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.vehicle_minute_table_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "vehicle-minutes"))


def vehicle_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry topic with one message per frame and vehicle."""
    topic = jb.vehicle_topic_job(_frames(spark, tables_dir), new_work_dir(spark, "vehicle-topic"))
    return topic.select("src_partition", "src_offset", F.col("message_key").alias("vehicle_id"), "record_ts", "seq", "n_readings", "message_value")


def low_charge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the charge job over the telemetry stream."""
    alerts = jb.charge_alert_job(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "charge-alerts"))
    return alerts.select("src_partition", "src_offset", "pos", F.col("message_key").alias("vehicle_id"), "record_ts", "value")


# Reports ----------------------------------------------------------------------


def route_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of all trips, which are also written as GeoJSON features, one a line."""
    rows, root = _landed(spark, ps.route_rows(_frames(spark, tables_dir)), "route-rows"), new_work_dir(spark, "routes")
    points = ps.points_on_trips(rows)
    points.write.parquet(f"{root}/points")
    points = spark.read.schema(points.schema).parquet(f"{root}/points")
    ps.route_features(points).write.text(f"{root}/features")
    return ps.trip_routes(points)


def impossible_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.impossible_moves(_frames(spark, tables_dir))
