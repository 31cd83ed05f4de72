"""Streaming queries read tables that are stored as a folder of files; all records are made up."""

import os

import pyarrow.parquet as pq
import pytest
from records import frame, lines_df, reading, rows_of, write_frames

from fleetflow import queries as q
from fleetflow.sources.topics import stream_frames

QUERIES = [
    "broker_publish_job",
    "custom_stream_job",
    "frames_dedupe_stream",
    "frame_ingest_job",
    "latest_status_stream",
    "low_charge_alerts",
    "metric_window_sums_stream",
    "metric_window_updates_stream",
    "minute_statistics_job",
    "soc_window_sums_stream",
    "status_changes_stream",
    "tag_long_text_stream",
    "telemetry_fanout_job",
    "vehicle_minute_table_job",
    "text_length_stream",
    "vehicle_status_job",
    "word_count_job",
    "word_counts_stream",
]


def write_tables(spark, folder):
    for half in range(2):
        codes = {"GB_VEH_STATUS": 1.0 + half, "BMS_SOC": 20.0, "GB_VEH_TOTAL_MILEAGE": -5.0, "SPEED": 30.0}
        write_frames(spark, [frame(half, [reading("A", code, value, 1) for code, value in codes.items()])], f"{folder}/telemetry_frames.parquet")
    lines_df(spark, ["some longer text", "more text"]).repartition(2).write.parquet(f"{folder}/text_lines.parquet")


@pytest.mark.parametrize("name", QUERIES)
def test_query_reads_tables_stored_as_folders(spark, scratch, name):
    write_tables(spark, scratch)
    assert getattr(q, name)(spark, scratch).count() > 0


def test_a_pattern_finds_files_and_folders_alike(spark, scratch):
    write_tables(spark, scratch)
    os.makedirs(f"{scratch}/single")
    pq.write_table(pq.read_table(f"{scratch}/telemetry_frames.parquet"), f"{scratch}/single/telemetry_frames.parquet")
    for folder in (scratch, f"{scratch}/single"):
        for pattern in ("telemetry_frames.parquet", "telemetry_frames*.parquet"):
            found = f"{folder}/found-{len(pattern)}"
            stream = stream_frames(spark, folder, file_glob=pattern).writeStream.format("parquet").trigger(availableNow=True)
            stream.option("checkpointLocation", f"{found}-ck").start(found).awaitTermination()
            assert rows_of(spark.read.parquet(found), "src_offset") == [(0,), (1,)]
