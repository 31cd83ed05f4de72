"""Readers apply declared schemas and map Kafka record columns."""

import datetime as dt

from records import rows_of

from fleetflow.config import FRAME_SCHEMA, TEXT_SCHEMA
from fleetflow.sources.topics import frames_from_kafka_records, read_frames, text_from_kafka_records

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_records_map_to_frames_and_lines(spark):
    ts = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # Made-up Kafka records: one plain, one without key, one with invalid UTF-8 text.
    recs = spark.createDataFrame([(b"V1", b'[{"vehicleId":"V1"}]', "t", 3, 10, ts, 0),
                                  (None, b"hello", "t", 0, 11, ts, 0),
                                  (None, b"\xff", "t", 0, 12, ts, 0)], KAFKA)
    frames = frames_from_kafka_records(recs)
    assert frames.schema == FRAME_SCHEMA
    lines = text_from_kafka_records(recs)
    assert lines.schema.fieldNames() == TEXT_SCHEMA.fieldNames()
    assert rows_of(lines, "src_offset", "text") == [(10, '[{"vehicleId":"V1"}]'), (11, "hello"), (12, None)]


def test_read_frames_drops_copies_only(spark, data_root):
    import pyarrow.parquet as pq

    path = f"{data_root}/odd/telemetry_frames.parquet"
    t = pq.read_table(path, columns=["src_partition", "src_offset"]).to_pylist()
    df = read_frames(spark, path)
    assert df.schema == FRAME_SCHEMA
    assert df.count() == len({(r["src_partition"], r["src_offset"]) for r in t})
