"""Windowed keys and number texts decode exactly as written, and reject what they must."""

from pyspark.sql import functions as F

from fleetflow.functions.codec import decode_windowed_key, parse_number_text, parse_payload, windowed_key


def test_windowed_key_round_trip_and_rejects(spark):
    keys = spark.createDataFrame([("V:1", "BMS_SOC", 1709424000000), ("沪C·1", "GB_VEH_SOC", -60000)],
                                 "v string, c string, w long")
    back = keys.select(decode_windowed_key(windowed_key(F.col("v"), F.col("c"), F.col("w"))).alias("k")).collect()
    assert [tuple(r.k) for r in back] == [("V:1", "BMS_SOC", 1709424000000), ("沪C·1", "GB_VEH_SOC", -60000)]
    # Made-up broken keys: too short, text without ':', text that is not UTF-8.
    bad = spark.createDataFrame([(bytes(5),), (b"nocolon" + bytes(8),), (b"\xff:x" + bytes(8),)], "key binary")
    assert all(r.k is None for r in bad.select(decode_windowed_key(F.col("key")).alias("k")).collect())


def test_number_texts(spark):
    texts = spark.createDataFrame([(b"44.4",), (b"1.2345678E7",), (b"NaN",), (b"abc",), (b"",), (b"1.0.0",)],
                                  "value binary")
    got = [r.v for r in texts.select(parse_number_text(F.col("value")).alias("v")).collect()]
    assert got[:2] == [44.4, 12345678.0] and got[2] != got[2] and got[3:] == [None, None, None]


def test_a_payload_is_turned_into_text_once(spark):
    parsed = spark.createDataFrame([(b"[]",)], "payload binary").select(parse_payload(F.col("payload")))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("isValid") == 1
