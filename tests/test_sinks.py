"""Published messages decode back to the rows they were made from."""

from pyspark.sql import functions as F

from records import rows_of
from fleetflow import queries as q
from fleetflow.functions.codec import decode_windowed_key, parse_number_text


def test_window_sum_messages_round_trip(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = q.write_window_sums(spark, tables)
    back = out.select(decode_windowed_key(F.col("message_key")).alias("k"),
                      parse_number_text(F.col("message_value")).alias("v"), "total")
    assert back.where("k IS NULL OR v IS NULL OR v <> total").count() == 0
    got = rows_of(back.select("k.vehicle_id", "k.metric_code", "k.window_start_ms", "v"))
    assert got == rows_of(q.metric_window_sums(spark, tables))


def test_plain_keyed_messages_round_trip(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = q.write_plain_keyed(spark, tables)
    readings = q.metric_readings(spark, tables)
    want = rows_of(readings.select("src_partition", "src_offset", "pos",
                                   F.concat("vehicle_id", F.lit(":"), "metric_code"), "value"))
    assert rows_of(out.select("src_partition", "src_offset", "pos", "message_key", "value")) == want
    assert out.where(F.col("message_value").cast("double") != F.col("value")).count() == 0


def test_status_messages(spark, data_root):
    import json

    tables = f"{data_root}/sf0.001"
    changes = {(r.src_partition, r.src_offset): r for r in q.status_changes(spark, tables).collect()}
    out = q.write_status_changes(spark, tables).collect()
    assert len(out) == len(changes)
    for m in out:
        c = changes[(m.src_partition, m.src_offset)]
        assert m.message_key == c.vehicle_id
        assert json.loads(m.message_value) == {"vehicleId": c.vehicle_id, "accStatus": c.status,
                                               "timestamp": c.reading_ms}
        assert list(json.loads(m.message_value)) == ["vehicleId", "accStatus", "timestamp"]
        assert " " not in m.message_value.replace(c.vehicle_id, "")


def test_custom_job_equals_direct_filter(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = rows_of(q.custom_stream_job(spark, tables))
    want = rows_of(q.metric_readings(spark, tables).where("value < 0"))
    assert got == want


def test_text_streams_equal_batch(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert rows_of(q.tag_long_text_stream(spark, tables)) == rows_of(q.tag_long_text(spark, tables))
    assert rows_of(q.text_length_stream(spark, tables)) == rows_of(q.text_length(spark, tables))
