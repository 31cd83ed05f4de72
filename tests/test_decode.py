"""Payload decoding and the rejects table on deliberately broken payloads (made up for the test)."""

from records import frame, frames_df, reading, rows_of

from fleetflow.operators import frames as fr

BAD = [
    frame(0, None, raw=b"oops"),
    frame(1, None, raw=b"null"),
    frame(2, None, raw=None),
    frame(3, None, raw=b"[null]"),
    frame(4, None, raw=b"[]"),
    frame(5, None, raw=b'{"vehicleId":"A","metricCode":"BMS_SOC","value":3.5,"timestamp":7}'),
    frame(6, None, raw=b'[{"vehicleId":"A","metricCode":"BMS_SOC","value":"3.5","timestamp":7}]'),
    frame(7, None, raw=b'[{"metricCode":"GB_VEH_STATUS","value":1.0}]'),
    frame(8, None, raw=b'[{"vehicleId":"A","value":1.0,"extra":{"n":[1]}}]'),
    frame(9, None, raw=b'\xef\xbb\xbf[{"vehicleId":"A","metricCode":"X","value":1e30}]'),
    frame(10, None, raw=b'[{"vehicleId":"\xff"}]'),
    frame(11, None, raw=b"[[]]"),
    frame(12, None, raw=b"42"),
    frame(13, None, raw=b'[{"vehicleId":"A","metricCode":"X"'),
    frame(14, None, raw=b""),
]


def test_decode_frames(spark):
    got = rows_of(fr.decode_frames(frames_df(spark, BAD)), "src_offset", "pos", "vehicle_id", "metric_code",
                  "value", "reading_ms")
    assert got == [(5, 0, "A", "BMS_SOC", 3.5, 7), (6, 0, "A", "BMS_SOC", None, 7),
                   (7, 0, None, "GB_VEH_STATUS", 1.0, None), (8, 0, "A", None, 1.0, None),
                   (9, 0, "A", "X", 1e30, None)]


def test_frame_rejects(spark):
    got = rows_of(fr.frame_rejects(frames_df(spark, BAD)), "src_offset", "pos", "reason")
    undecodable = [(o, None, "undecodable") for o in (0, 1, 2, 10, 11, 12, 13, 14)]
    assert sorted(got, key=str) == sorted(undecodable + [(3, None, "null_reading"), (6, 0, "null_value"),
                                                          (7, 0, "null_vehicle")], key=str)


def test_first_reading_by_position_not_code_order(spark):
    # Made-up frame: the ignition reading comes before the vehicle-state reading.
    rows = [frame(0, [reading("A", "X", 1.0), reading("A", "BUS_ACC_STATUS", 0.0), reading("A", "GB_VEH_STATUS", 1.0)])]
    got = rows_of(fr.first_reading_by_codes(frames_df(spark, rows), ["GB_VEH_STATUS", "BUS_ACC_STATUS"]),
                  "pos", "metric_code")
    assert got == [(1, "BUS_ACC_STATUS")]


def test_codes_match_exactly(spark):
    # Made-up frame with code variants in other case and with a leading space.
    rows = [frame(0, [reading("A", " BMS_SOC", 1.0), reading("A", "bms_soc", 2.0), reading("A", "BMS_SOC", 3.0),
                      reading("A", "BMS_SOC", 4.0)])]
    got = rows_of(fr.readings_by_codes(frames_df(spark, rows)), "pos", "value")
    assert got == [(2, 3.0), (3, 4.0)]


def test_payload_is_parsed_once(spark):
    from fleetflow.operators.metrics import metric_window_sums
    from fleetflow.operators.status import status_changes, status_normalize

    df = frames_df(spark, BAD)
    for plan_df in (fr.decode_frames(df), fr.frame_rejects(df), status_normalize(df), metric_window_sums(df)):
        plan = plan_df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1, plan
    # Change detection reads its ordering shuffle twice (rows and chunk edges); the second
    # read reuses the first exchange, so the scan and the parse still run once.
    changes = status_changes(frames_df(spark, [frame(o, [reading("A", "GB_VEH_STATUS", 1.0 + o % 2)])
                                               for o in range(20)]))
    changes.collect()
    assert "ReusedExchange" in changes._jdf.queryExecution().executedPlan().toString()


def test_a_payload_is_one_json_value(spark):
    one = b'{"vehicleId":"A","metricCode":"X","value":%b}'
    bad = [b"[" + one % b"1" + b"] x", b"[" + one % b"1" + b"],[" + one % b"1" + b"]", b"[{'vehicleId':'A'}]", b"[" + one % b"NaN" + b"]",
           one % b"1" + b"," + one % b"1", one % b"1" + b" x", b"[" + one % b"1" + b",]"]
    good = [b" \n[" + one % b"1" + b"] ", b"\t" + one % b"1", b"[" + one % b'"NaN"' + b"]", b"[" + one % b'"Infinity"' + b"]"]
    df = frames_df(spark, [frame(o, None, raw=raw) for o, raw in enumerate(bad + good)])
    assert rows_of(fr.decode_frames(df), "src_offset") == [(len(bad) + k,) for k in range(len(good))]
    assert rows_of(fr.decode_frames(df).where("value is null"), "src_offset") == [(len(bad) + 2,), (len(bad) + 3,)]


def test_reader_spreads_a_dump_on_request(spark, data_root):
    from fleetflow.sources.topics import read_frames_raw

    path = f"{data_root}/sf0.001/telemetry_frames.parquet"
    assert read_frames_raw(spark, path, pieces=5).rdd.getNumPartitions() == 5
    assert "Exchange" not in read_frames_raw(spark, path)._jdf.queryExecution().executedPlan().toString()


def test_text_after_the_payload_makes_it_undecodable(spark):
    """Payloads made up to look like the parser's own surroundings."""
    good = b'[{"vehicleId":"A","metricCode":"BMS_SOC","value":1.0}]'
    raws = [good, good + b",null]x", good + b",null", good + b',[{"vehicleId":"0"}]]x', good + b"]", good + b" "]
    frames = frames_df(spark, [frame(i, None, raw=raw) for i, raw in enumerate(raws)])
    assert sorted(r.src_offset for r in fr.decode_frames(frames).collect()) == [0, 5]


def test_status_reading_is_looked_up_once_a_frame(spark):
    # Made-up frame: both status readings lack their value, but only the first one is used.
    rows = [frame(0, [reading("A", "X", None), reading("A", "BUS_ACC_STATUS", None), reading(None, "BMS_SOC", None),
                      reading("A", "GB_VEH_STATUS", None), reading("A", "GB_VEH_SOC", 1.0)])]
    out = fr.frame_rejects(frames_df(spark, rows))
    assert rows_of(out, "pos", "reason") == [(1, "null_value"), (2, "null_vehicle")]
    # Looked up inside the test of each reading, it would take quadratic time.
    assert ".pos = filter(" not in out._jdf.queryExecution().optimizedPlan().toString()
