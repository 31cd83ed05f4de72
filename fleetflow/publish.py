"""Run the streaming jobs and publish their results as message records.

    spark-submit --packages <spark-sql-kafka> fleetflow/publish.py status statistics words \\
        --root hdfs:///fleet/publish --broker broker:9092 --forever
    python -m fleetflow.publish status --root /data/publish --dumps /data/dumps \\
        --status-codes STATE IGNITION --status-topic online_offline

Each job is a streaming query with its own restart point under ``root``; running the
command again goes on where it stopped.  Input comes from a broker's topics or, with
``--dumps``, from a folder of topic dumps.  Every record is first stored in a folder
``<root>/tables/topics/<topic>``, where a repeated micro-batch replaces itself, and then sent
to the broker if there is one.  A broker gets a micro-batch again that failed while it
was sent; nothing is lost.
"""

from __future__ import annotations

import argparse
import os
import sys
from dataclasses import dataclass

if __name__ == "__main__":  # run as a file by spark-submit: make the package importable from its checkout
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetflow.config import STATUS_CODES, TRACKED_CODES
from fleetflow.functions.codec import parse_number_text
from fleetflow.plans.jobs import Layout
from fleetflow.session import build_session
from fleetflow.sinks.folders import BATCH_COL, read_changelog, read_topic, write_kafka
from fleetflow.sources.topics import kafka_frames, kafka_text, stream_frames, stream_text
from fleetflow.streaming import pipelines as pl

JOBS = ("status", "statistics", "words")


@dataclass(frozen=True)
class Settings:
    """Names of the topics, and the metric codes that the jobs look for."""

    frames_topic: str = "vehicle_data"
    text_topic: str = "test"
    status_topic: str = "online_offline"
    sums_topic: str = "stat_minute"
    words_topic: str = "test_out"
    status_codes: tuple[str, ...] = STATUS_CODES      # vehicle state, ignition
    tracked_codes: tuple[str, ...] = TRACKED_CODES


def start_jobs(frames: DataFrame | None, lines: DataFrame | None, root: str, jobs: list[str], settings: Settings = Settings(),
               broker: str | None = None, available_now: bool = True, processing_time: str = "10 seconds",
               redelivered: bool = True) -> list[StreamingQuery]:
    """Start ``jobs`` over the telemetry stream ``frames`` and the text stream ``lines``.

    With ``available_now`` they take what there is and end; the queries are returned ended.
    """
    layout, timing = Layout(root), {"available_now": available_now, "processing_time": processing_time}
    spark = (lines if frames is None else frames).sparkSession

    def place(topic: str) -> tuple[str, pl.Publish | None]:
        return layout.table(f"topics/{topic}"), (lambda messages: write_kafka(messages, broker, topic)) if broker else None

    def started(query: StreamingQuery) -> StreamingQuery:
        if available_now:
            query.awaitTermination()
        return query

    queries = []
    if "status" in jobs or "statistics" in jobs:
        queries.append(started(pl.land_frames(frames, layout.table("frames"), layout.checkpoint("frames"), redelivered=redelivered, **timing)))
    if "status" in jobs:
        folder, publish = place(settings.status_topic)
        queries.append(started(pl.track_statuses(
            pl.stream_decoded(spark, layout.table("frames")), folder, layout.table("status_edges"), layout.table("last_statuses"),
            layout.checkpoint("status"), codes=settings.status_codes, publish=publish, **timing)))
    if "statistics" in jobs:
        folder, publish = place(settings.sums_topic)
        queries.append(started(pl.sum_minutes(pl.stream_decoded(spark, layout.table("frames")), folder, layout.checkpoint("statistics"),
                                              codes=settings.tracked_codes, publish=publish, **timing)))
    if "words" in jobs:
        folder, publish = place(settings.words_topic)
        queries.append(started(pl.land_lines(lines, layout.table("lines"), layout.checkpoint("lines"), **timing)))
        queries.append(started(pl.count_words(pl.stream_lines(spark, layout.table("lines")), folder, layout.checkpoint("words"), publish=publish, **timing)))
    return queries


def published_records(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """The records of the three topics: topic, message_key, message_value and total.

    All status records, and the last record of each key of the other two.  A minute sum
    is a number in ``total``, every other value a text.
    """
    def topic(name: str) -> str:
        return Layout(root).table(f"topics/{name}")

    def records(name: str, rows: DataFrame, number: bool = False) -> DataFrame:
        value = F.col("message_value")
        return rows.select(F.lit(name).alias("topic"), F.col("message_key").cast("binary"), (F.lit(None).cast("string") if number else value).alias("message_value"),
                           (parse_number_text(value) if number else F.lit(None).cast("double")).alias("total"))

    return (records(settings.status_topic, read_topic(spark, topic(settings.status_topic)).drop(BATCH_COL))
            .unionByName(records(settings.sums_topic, read_changelog(spark, topic(settings.sums_topic), ["message_key"]), number=True))
            .unionByName(records(settings.words_topic, read_changelog(spark, topic(settings.words_topic), ["message_key"]))))


def main(argv: list[str] | None = None) -> int:
    defaults = Settings()
    parser = argparse.ArgumentParser(prog="fleetflow.publish", description=__doc__.splitlines()[0])
    parser.add_argument("jobs", nargs="+", choices=JOBS)
    parser.add_argument("--root", required=True, help="folder for tables, topics and restart points, shared by all executors")
    parser.add_argument("--broker", help="host:port of a broker to read from and publish to")
    parser.add_argument("--dumps", help="read telemetry_frames*.parquet and text_lines*.parquet of this folder instead of the broker's topics")
    parser.add_argument("--forever", action="store_true", help="keep running instead of ending when everything is read")
    for name in ("frames_topic", "text_topic", "status_topic", "sums_topic", "words_topic"):
        parser.add_argument(f"--{name.replace('_', '-')}", default=getattr(defaults, name))
    parser.add_argument("--status-codes", nargs=2, default=defaults.status_codes, metavar=("STATE", "IGNITION"))
    parser.add_argument("--tracked-codes", nargs="+", default=defaults.tracked_codes, metavar="CODE")
    args = parser.parse_args(argv)
    if not (args.broker or args.dumps):
        parser.error("--broker or --dumps is required")

    spark = SparkSession.getActiveSession() or build_session(app_name="fleetflow-publish")
    settings = Settings(**{name: tuple(value) if isinstance(value, list) else value for name in Settings.__dataclass_fields__ for value in [getattr(args, name)]})
    if args.dumps:
        frames, lines = stream_frames(spark, args.dumps, file_glob="telemetry_frames*.parquet"), stream_text(spark, args.dumps, file_glob="text_lines*.parquet")
    else:
        frames, lines = kafka_frames(spark, args.broker, settings.frames_topic), kafka_text(spark, args.broker, settings.text_topic)
    queries = start_jobs(frames, lines, args.root, args.jobs, settings, args.broker, not args.forever, redelivered=bool(args.dumps))
    if args.forever:
        spark.streams.awaitAnyTermination()
        for query in queries:
            query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
