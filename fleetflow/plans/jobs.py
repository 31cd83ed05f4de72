"""Whole jobs: sources, pipelines, sinks and restart points wired together.

Every job keeps its tables and checkpoints under one root folder on the
shared file system.  Running a job again with the same root resumes from its
checkpoints: records already processed are not repeated and none are lost.
With ``available_now=True`` a job drains what its source holds and returns
its outputs as DataFrames; with ``available_now=False`` it starts its queries
on a processing-time trigger and returns them running.

Telemetry jobs land the topic once (de-duplicated and decoded) and run each
consumer from the landed table with its own checkpoint, so one consumer
failing or stopping leaves the others' output intact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetflow.config import CHARGE_CODES, DAY_MS, MINUTE_MS
from fleetflow.session import ensure_folder
from fleetflow.operators import store as so
from fleetflow.operators.frames import DECODED_READINGS_CTE, READING_COLS, decode, explode_readings, first_matching
from fleetflow.operators.metrics import TRACKED_CTE, metric_window_sums, tracked_readings
from fleetflow.operators.reports import minute_signals, minute_values
from fleetflow.operators.status import STATUS_COLS, STATUS_ROWS_CTE, accepted_statuses, changes_from_statuses, latest_from_statuses
from fleetflow.plans.ordered import tasks_for
from fleetflow.sinks.folders import BATCH_COL, read_changelog, read_topic, write_batch
from fleetflow.sinks.messages import status_messages, vehicle_messages, window_sum_messages
from fleetflow.sinks.tables import committed_versions
from fleetflow.streaming import pipelines as pl
from fleetflow.streaming.landing import start

WINDOW_KEY = ["vehicle_id", "metric_code", "window_start_ms"]

#: Messages of whole frames that one task sorts; they are wider than other rows.
MESSAGES_PER_TASK = 150_000


@dataclass(frozen=True)
class Layout:
    """Folders of one job under ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _finish(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def _options(available_now: bool, processing_time: str | None) -> dict:
    return {"available_now": available_now, "processing_time": processing_time}


# Telemetry landing ---------------------------------------------------------


def land_telemetry(spark: SparkSession, frames: DataFrame, layout: Layout, available_now: bool = True,
                   processing_time: str | None = "10 seconds", redelivered: bool = True) -> list[StreamingQuery]:
    """De-duplicate and decode the telemetry stream into the landed-frames table.

    Pass ``redelivered=False`` for sources that never repeat a record (Kafka).
    """
    q = pl.land_frames(frames, layout.table("decoded_frames"), layout.checkpoint("land"),
                       redelivered=redelivered, **_options(available_now, processing_time))
    return _finish([q], available_now)


def decoded_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed frames as a stream; ``max_files_per_trigger`` bounds a consumer's micro-batch."""
    return pl.stream_decoded(spark, layout.table("decoded_frames"), max_files_per_trigger)


def start_rejects(spark: SparkSession, layout: Layout, available_now: bool = True,
                  processing_time: str | None = "10 seconds") -> StreamingQuery:
    return pl.land_rejects(decoded_stream(spark, layout), layout.table("rejects"),
                           layout.checkpoint("rejects"), **_options(available_now, processing_time))


def start_status(spark: SparkSession, layout: Layout, available_now: bool = True,
                 processing_time: str | None = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    return pl.track_statuses(decoded_stream(spark, layout, max_files_per_trigger), layout.table("status_topic"),
                             layout.table("status_edges"), layout.table("last_statuses"), layout.checkpoint("status"),
                             **_options(available_now, processing_time))


def start_sums(spark: SparkSession, layout: Layout, lateness_ms: int | None = None,
               available_now: bool = True, processing_time: str | None = "10 seconds",
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    return pl.sum_minutes(decoded_stream(spark, layout, max_files_per_trigger), layout.table("stat_minute"),
                          layout.checkpoint("sums"), lateness_ms=lateness_ms,
                          **_options(available_now, processing_time))


def start_first_charge_sums(spark: SparkSession, layout: Layout, available_now: bool = True,
                            processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Minute sums of each frame's first charge reading, published as a changelog."""
    first = first_matching(decoded_stream(spark, layout), CHARGE_CODES)
    usable = first.where(F.col("vehicle_id").isNotNull() & F.col("value").isNotNull())
    sums = (usable.groupBy("vehicle_id", F.window("record_ts", f"{MINUTE_MS} milliseconds").alias("w"))
            .agg(F.sum("value").alias("total"))
            .select("vehicle_id", F.unix_millis(F.col("w.start")).alias("window_start_ms"), "total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, layout.table("soc_minute"), batch_id, key=["vehicle_id", "window_start_ms"])

    writer = (sums.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", layout.checkpoint("soc")))
    return start(writer, available_now, processing_time)


def start_readings(spark: SparkSession, layout: Layout, available_now: bool = True,
                   processing_time: str | None = "10 seconds") -> StreamingQuery:
    return pl.land_readings(decoded_stream(spark, layout), layout.table("readings"),
                            layout.checkpoint("readings"), **_options(available_now, processing_time))


# Readers of job outputs ----------------------------------------------------


def published_changes(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per status change that the status job found, with its message.

    For a topic that was read in arrival order these are the published messages.
    Comparing them and the edges of each partition in order of source position also
    settles what stretches that arrived out of order have changed.
    """
    topic, edges = (read_topic(spark, layout.table(t)).select(*STATUS_COLS) for t in ("status_topic", "status_edges"))
    return status_messages(changes_from_statuses(topic.unionByName(edges)), STATUS_COLS)


def latest_status_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """Latest-status table maintained by the status job (readable while it runs).

    The report with the greatest source position, however the stream was cut into
    batches.  Reads the newest snapshot of the last statuses and the few batches after it.
    """
    return latest_from_statuses(pl.last_statuses(layout.table("last_statuses")).read(spark))


def published_sums(spark: SparkSession, layout: Layout) -> DataFrame:
    """Final state of the statistics changelog: last sum per series and window."""
    return read_changelog(spark, layout.table("stat_minute"), ["message_key"]).select(
        *WINDOW_KEY, "total", "message_key", "message_value")


def sum_updates(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every update the statistics changelog received, with its micro-batch."""
    return read_topic(spark, layout.table("stat_minute")).select(BATCH_COL, *WINDOW_KEY, "total")


def rejects_table(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.table("rejects"))


def readings_table(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.parquet(layout.table("readings"))


# Jobs ------------------------------------------------------------------------


def vehicle_status_job(spark: SparkSession, frames: DataFrame, root: str, available_now: bool = True,
                       processing_time: str | None = "10 seconds", redelivered: bool = True,
                       consumer_files_per_trigger: int | None = None):
    """Status job: land, quarantine, publish changes and keep the latest-status table.

    ``consumer_files_per_trigger`` bounds how much landed data one micro-batch
    of the status query takes when a backlog is drained at once.
    """
    layout = Layout(root)
    queries = land_telemetry(spark, frames, layout, available_now, processing_time, redelivered)
    queries += _finish([start_rejects(spark, layout, available_now, processing_time),
                        start_status(spark, layout, available_now, processing_time, consumer_files_per_trigger)],
                       available_now)
    if not available_now:
        return queries
    return published_changes(spark, layout)


def minute_statistics_job(spark: SparkSession, frames: DataFrame, root: str, lateness_ms: int | None = None,
                          available_now: bool = True, processing_time: str | None = "10 seconds",
                          consumer_files_per_trigger: int | None = None, redelivered: bool = True):
    """Statistics job: land, quarantine and publish running minute sums as a changelog.

    With ``lateness_ms``, records further behind the stream's event time than
    that are dropped and closed windows leave the state.  The event-time
    watermark moves between micro-batches; ``consumer_files_per_trigger``
    bounds how much landed data one micro-batch of the sums takes when a
    backlog is drained at once.
    """
    layout = Layout(root)
    queries = land_telemetry(spark, frames, layout, available_now, processing_time, redelivered)
    queries += _finish([start_rejects(spark, layout, available_now, processing_time),
                        start_sums(spark, layout, lateness_ms, available_now, processing_time,
                                   consumer_files_per_trigger)], available_now)
    if not available_now:
        return queries
    return published_sums(spark, layout)


Pipeline = Callable[[SparkSession, Layout, bool, str | None], StreamingQuery]


def status_pipeline(spark: SparkSession, layout: Layout, available_now: bool = True,
                    processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Built-in pipeline: status changes to the status topic, latest-status table."""
    return start_status(spark, layout, available_now, processing_time)


def sums_pipeline(spark: SparkSession, layout: Layout, available_now: bool = True,
                  processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Built-in pipeline: running minute sums to the statistics changelog."""
    return start_sums(spark, layout, None, available_now, processing_time)


def rejects_pipeline(spark: SparkSession, layout: Layout, available_now: bool = True,
                     processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Built-in pipeline: the quarantine table."""
    return start_rejects(spark, layout, available_now, processing_time)


DEFAULT_PIPELINES: dict[str, Pipeline] = {
    "rejects": rejects_pipeline, "status": status_pipeline, "sums": sums_pipeline,
}


def custom_pipeline(transform: Callable[[DataFrame], DataFrame], name: str) -> Pipeline:
    """A user pipeline: ``transform`` of the landed, decoded stream, appended to table ``name``.

    ``transform`` is any stateless ``DataFrame -> DataFrame`` function (it is
    applied with :meth:`DataFrame.transform`); the pipeline gets its own
    checkpoint, so it starts, stops and fails independently of the others.
    """
    def start(spark: SparkSession, layout: Layout, available_now: bool = True,
              processing_time: str | None = "10 seconds") -> StreamingQuery:
        rows = decoded_stream(spark, layout).transform(transform)
        return pl.pass_through(rows, layout.table(name), layout.checkpoint(name),
                               **_options(available_now, processing_time))
    return start


def aggregate_pipeline(dataflow: Callable[[DataFrame], DataFrame], name: str, key: list[str]) -> Pipeline:
    """A user pipeline that may group, window and aggregate the stream of readings.

    ``dataflow`` gets a row per reading, as :func:`fleetflow.operators.frames.decode_frames`
    returns them, each once.  Rows of its result that a micro-batch changes are appended to
    table ``name``; :func:`aggregate_table` gives the present one for each ``key``.
    """
    def start_aggregate(spark: SparkSession, layout: Layout, available_now: bool = True,
                        processing_time: str | None = "10 seconds") -> StreamingQuery:
        def store(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, layout.table(name), batch_id, key=key)

        readings = explode_readings(decoded_stream(spark, layout)).select("src_partition", "src_offset", "record_ts", *READING_COLS)
        writer = (dataflow(readings).writeStream.outputMode("update").foreachBatch(store)
                  .option("checkpointLocation", layout.checkpoint(name)))
        return start(writer, available_now, processing_time)
    return start_aggregate


def aggregate_table(spark: SparkSession, layout: Layout, name: str, key: list[str]) -> DataFrame:
    """The present result of an :func:`aggregate_pipeline`."""
    return read_changelog(spark, layout.table(name), key)


def run_pipelines(spark: SparkSession, frames: DataFrame, root: str,
                  pipelines: dict[str, Pipeline] | None = None, available_now: bool = True,
                  processing_time: str | None = "10 seconds", redelivered: bool = True) -> list[StreamingQuery]:
    """Land one telemetry stream once and feed every pipeline from it.

    Each pipeline is its own streaming query with its own sink and checkpoint
    under ``root``; by default the rejects, status and minute-sum pipelines.
    ``redelivered=False`` skips copy removal for sources that never repeat a
    record (Kafka).
    """
    layout = Layout(root)
    queries = land_telemetry(spark, frames, layout, available_now, processing_time, redelivered)
    started = [start(spark, layout, available_now, processing_time)
               for start in (DEFAULT_PIPELINES if pipelines is None else pipelines).values()]
    return queries + _finish(started, available_now)


def telemetry_fanout_job(spark: SparkSession, frames: DataFrame, root: str, available_now: bool = True,
                         processing_time: str | None = "10 seconds",
                         extra: dict[str, Pipeline] | None = None):
    """Status and statistics over one landed, decoded source; one checkpoint per pipeline."""
    layout = Layout(root)
    queries = run_pipelines(spark, frames, root, {**DEFAULT_PIPELINES, **(extra or {})},
                            available_now, processing_time)
    if not available_now:
        return queries
    status = published_changes(spark, layout).select(
        F.lit("status").alias("job"), *STATUS_COLS, F.lit(None).cast("string").alias("metric_code"),
        F.lit(None).cast("long").alias("window_start_ms"), F.lit(None).cast("double").alias("total"))
    sums = published_sums(spark, layout).select(
        F.lit("sums").alias("job"), F.lit(None).cast("int").alias("src_partition"),
        F.lit(None).cast("long").alias("src_offset"), "vehicle_id", F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("long").alias("reading_ms"), "metric_code", "window_start_ms", "total")
    return status.unionByName(sums)


def frame_ingest_job(spark: SparkSession, frames: DataFrame, root: str, available_now: bool = True,
                     processing_time: str | None = "10 seconds", redelivered: bool = True):
    """Land the topic as a readings table and a rejects table (idempotent on reruns)."""
    layout = Layout(root)
    queries = land_telemetry(spark, frames, layout, available_now, processing_time, redelivered)
    queries += _finish([start_readings(spark, layout, available_now, processing_time),
                        start_rejects(spark, layout, available_now, processing_time)], available_now)
    if not available_now:
        return queries
    return readings_table(spark, layout).select("src_partition", "src_offset", "record_ts", *READING_COLS)


def custom_stream_job(spark: SparkSession, frames: DataFrame, root: str,
                      transform: Callable[[DataFrame], DataFrame], name: str = "custom",
                      available_now: bool = True, processing_time: str | None = "10 seconds"):
    """Run a user's transformation of the landed stream beside the built-in pipelines."""
    queries = run_pipelines(spark, frames, root, {**DEFAULT_PIPELINES, name: custom_pipeline(transform, name)},
                            available_now, processing_time)
    if not available_now:
        return queries
    return spark.read.parquet(Layout(root).table(name))


def negative_gauge_readings(decoded: DataFrame) -> DataFrame:
    """Example user transformation: tracked charge/odometer readings below zero (sensor faults)."""
    return (tracked_readings(decoded).where(F.col("value") < 0)
            .select("src_partition", "src_offset", "record_ts", "pos", "vehicle_id", "metric_code", "value"))


def vehicle_minute_table_job(spark: SparkSession, frames: DataFrame, root: str, available_now: bool = True,
                             processing_time: str | None = "10 seconds"):
    """Keep a wide table of each vehicle's signals per minute from the telemetry stream.

    Every micro-batch adds what it knows of its minutes, late ones too, under the day they
    belong to; :func:`minute_table` merges them.  Input read again changes nothing, so
    copies need no removal.
    """
    layout = Layout(root)

    def store(batch: DataFrame, batch_id: int) -> None:
        signals = minute_signals(decode(batch)).withColumn("day", F.expr(f"minute_start_ms div {DAY_MS}"))
        signals.write.mode("overwrite").partitionBy("day").parquet(f"{layout.table('vehicle_minutes')}/batch={batch_id}")

    writer = frames.writeStream.foreachBatch(store).option("checkpointLocation", layout.checkpoint("vehicle_minutes"))
    queries = _finish([start(writer, available_now, processing_time)], available_now)
    return minute_table(spark, layout) if available_now else queries


def minute_table(spark: SparkSession, layout: Layout, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """The wide minute table, or only its days (since 1970-01-01, UTC) from ``first_day`` to ``last_day``."""
    signals = spark.read.option("basePath", layout.table("vehicle_minutes")).parquet(layout.table("vehicle_minutes"))
    signals = signals if first_day is None else signals.where(F.col("day") >= first_day)
    return minute_values(signals if last_day is None else signals.where(F.col("day") <= last_day))


def vehicle_topic_job(frames: DataFrame, root: str) -> DataFrame:
    """Rewrite telemetry frames as a topic with one message per frame and vehicle.

    All messages of a vehicle lie in one partition of the topic, in time order.  The
    topic is written whole, so another run on the same input adds no message.
    """
    topic = Layout(root).table("vehicle_topic")
    tasks = tasks_for(frames, MESSAGES_PER_TASK)
    write_batch(vehicle_messages(frames, tasks=tasks), topic, 0, key=["message_key"], order=["seq"], partitions=tasks)
    return read_topic(frames.sparkSession, topic).drop(BATCH_COL)


def charge_alert_job(spark: SparkSession, frames: DataFrame, root: str, low: float = 30.0, clear: float = 40.0, available_now: bool = True,
                     processing_time: str | None = "10 seconds", consumer_files_per_trigger: int | None = None):
    """Publish an alert when a vehicle's charge falls below ``low``, and no other before it was at least ``clear`` again."""
    layout = Layout(root)
    queries = land_telemetry(spark, frames, layout, available_now, processing_time)
    alerts = pl.alert_low_charge(decoded_stream(spark, layout, consumer_files_per_trigger), layout.table("charge_alerts"), layout.table("last_charges"),
                                 layout.checkpoint("charge_alerts"), low, clear, **_options(available_now, processing_time))
    queries += _finish([alerts], available_now)
    return read_topic(spark, layout.table("charge_alerts")).drop(BATCH_COL) if available_now else queries


# Text jobs -------------------------------------------------------------------


def word_count_job(spark: SparkSession, lines: DataFrame, root: str, available_now: bool = True,
                   processing_time: str | None = "10 seconds"):
    """Word count from the start of the text topic; each changed count published as text."""
    layout = Layout(root)
    q1 = pl.land_lines(lines, layout.table("lines"), layout.checkpoint("land"),
                       **_options(available_now, processing_time))
    queries = _finish([q1], available_now)
    q2 = pl.count_words(pl.stream_lines(spark, layout.table("lines")), layout.table("word_counts"),
                        layout.checkpoint("counts"), **_options(available_now, processing_time))
    queries += _finish([q2], available_now)
    if not available_now:
        return queries
    return read_changelog(spark, layout.table("word_counts"), ["message_key"]).select(
        F.col("word"), "n", F.col("message_value").alias("count_text"))


def text_through_topic(spark: SparkSession, lines: DataFrame, root: str,
                       rewrite: Callable[[DataFrame], DataFrame], available_now: bool = True,
                       processing_time: str | None = "10 seconds"):
    """Rewrite each landed text line, write it to an intermediate topic and read it back as a stream."""
    layout = Layout(root)
    queries = _finish([pl.land_lines(lines, layout.table("lines"), layout.checkpoint("land"),
                                     **_options(available_now, processing_time))], available_now)
    rewritten = rewrite(pl.stream_lines(spark, layout.table("lines")))
    queries += _finish([pl.pass_through(rewritten, layout.table("intermediate"), layout.checkpoint("rewrite"),
                                        **_options(available_now, processing_time))], available_now)
    back = spark.readStream.schema(rewritten.schema).parquet(ensure_folder(spark, layout.table("intermediate")))
    queries += _finish([pl.pass_through(back, layout.table("output"), layout.checkpoint("read_back"),
                                        **_options(available_now, processing_time))], available_now)
    if not available_now:
        return queries
    return spark.read.parquet(layout.table("output"))


# Jobs over stored state ------------------------------------------------------


def _next_version(spark: SparkSession, root: str) -> int:
    versions = committed_versions(spark, root)
    return versions[-1] + 1 if versions else 0


def _write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as a numbered version under ``root``, by default the next one; returns its path."""
    path = f"{root}/v={_next_version(df.sparkSession, root) if version is None else version}"
    df.write.mode("overwrite").parquet(path)
    return path


def restart_status_from_store(spark: SparkSession, store: DataFrame, frames: DataFrame, root: str,
                              run: int | None = None) -> DataFrame:
    """Restart the status job on ``frames`` from a previous run's store.

    Publishes the changes to the status topic, writes the new store (every
    reporting vehicle's last accepted status; other entries kept byte for
    byte) as a new version, and lists unreadable store entries.  Returns the
    published changes.

    ``run`` numbers the restarts in ``root``; by default it follows the last
    completed one.  A retry with the same number replaces what the first try
    wrote, other runs' changes stay.
    """
    layout = Layout(root)
    run = _next_version(spark, layout.table("status_store")) if run is None else run
    # The accepted statuses feed both the changes and the new store: land them
    # once as a table so the payloads are parsed once.
    accepted_statuses(decode(frames)).select(*STATUS_COLS).write.mode("overwrite").parquet(
        layout.table("accepted_statuses"))
    statuses = spark.read.parquet(layout.table("accepted_statuses"))
    changes = so.changes_after_store(store, statuses, tasks=tasks_for(statuses))
    write_batch(status_messages(changes, STATUS_COLS), layout.table("status_topic"), run, key=["message_key"], order=["src_partition", "src_offset"])
    _write_version(so.store_after(store, latest_from_statuses(statuses)), layout.table("status_store"), run)
    so.status_store_rejects(store).write.mode("overwrite").parquet(layout.table("status_store_rejects"))
    return read_topic(spark, layout.table("status_topic")).select(*STATUS_COLS)


def materialize_stat_log(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Upsert minute-sum changelog records into the sums table under ``root``.

    Each run merges the records into the newest version by key (latest log
    position wins, deletions kept as tombstones) and writes the next version;
    replaying records already applied writes the same rows.  Undecodable
    records go to the rejects table.  Returns the live sums.
    """
    layout = Layout(root)
    versions = committed_versions(spark, layout.table("minute_sums_state"))
    prior = (spark.read.parquet(f"{layout.table('minute_sums_state')}/v={versions[-1]}") if versions else None)
    path = _write_version(so.sums_state_upsert(log, prior), layout.table("minute_sums_state"))
    rejects = so.stat_log_rejects(log)
    done = committed_versions(spark, layout.table("stat_log_rejects"))
    if done:
        rejects = rejects.unionByName(
            spark.read.parquet(f"{layout.table('stat_log_rejects')}/v={done[-1]}")).distinct()
    _write_version(rejects, layout.table("stat_log_rejects"))
    return so.live_sums(spark.read.parquet(path))


def resume_minute_sums(spark: SparkSession, log: DataFrame, frames: DataFrame, root: str,
                       run: int | None = None) -> DataFrame:
    """Add new frames' minute sums to the sums an earlier run left.

    Starts from the state that the last run in ``root`` saved, the first time
    from the changelog ``log``.  Writes the merged sums as the new state and
    publishes the windows the new frames changed to the statistics changelog.
    Returns the merged state.  ``run`` is as in :func:`restart_status_from_store`.
    """
    layout = Layout(root)
    sums = layout.table("minute_sums")
    run = _next_version(spark, sums) if run is None else run
    saved = [v for v in committed_versions(spark, sums) if v < run]
    prior = spark.read.parquet(f"{sums}/v={saved[-1]}") if saved else so.stat_minute_materialize(log)
    new = spark.read.parquet(_write_version(metric_window_sums(frames), layout.table("new_sums"), run))
    path = _write_version(so.add_window_sums(prior, new), sums, run)
    merged = spark.read.parquet(path)
    changed = merged.join(new.select(*WINDOW_KEY), WINDOW_KEY, "left_semi")
    write_batch(window_sum_messages(changed), layout.table("stat_minute"), run, key=["message_key"])
    return merged


# Reference SQL (DuckDB) of the charge alerts: low charges whose vehicle was not low before.
CHARGE_ALERTS_SQL = "WITH " + DECODED_READINGS_CTE + """,
levels AS (
    SELECT *, lag(value < 30) OVER (PARTITION BY vehicle_id ORDER BY src_partition, src_offset, pos) AS was_low
    FROM readings WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC') AND vehicle_id IS NOT NULL AND value BETWEEN 0 AND 100 AND NOT (value >= 30 AND value < 40)
)
SELECT src_partition, src_offset, pos, vehicle_id, record_ts, value FROM levels WHERE value < 30 AND NOT coalesce(was_low, false)
"""

# Reference SQL (DuckDB) of the fan-out job: both jobs' rows side by side.
def _fanout_sql() -> str:
    return ("WITH " + DECODED_READINGS_CTE + "," + STATUS_ROWS_CTE + "," + TRACKED_CTE + """
SELECT 'status' AS job, src_partition, src_offset, vehicle_id, status, reading_ms,
       NULL::VARCHAR AS metric_code, NULL::BIGINT AS window_start_ms, NULL::DOUBLE AS total
FROM changes
UNION ALL
SELECT 'sums', NULL::INTEGER, NULL::BIGINT, vehicle_id, NULL::INTEGER, NULL::BIGINT, metric_code, window_start_ms,
       sum(value)
FROM tracked GROUP BY vehicle_id, metric_code, window_start_ms
""")


TELEMETRY_FANOUT_JOB_SQL = _fanout_sql()
