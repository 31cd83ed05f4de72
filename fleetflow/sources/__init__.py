"""Readers for the message topics and state stores the jobs consume."""

from fleetflow.sources.topics import (
    frames_from_kafka_records, kafka_frames, kafka_text, read_frames, read_frames_raw, read_stat_log,
    read_stat_log_raw, read_status_store, read_text, read_text_raw, stream_frames, stream_text, table_path,
    text_from_kafka_records,
)

__all__ = [
    "frames_from_kafka_records", "kafka_frames", "kafka_text", "read_frames", "read_frames_raw", "read_stat_log",
    "read_stat_log_raw", "read_status_store", "read_text", "read_text_raw", "stream_frames", "stream_text",
    "table_path", "text_from_kafka_records",
]
