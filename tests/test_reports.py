"""Reports on frames made up for the tests."""

import json
import math

import pytest

from records import frame, frames_df, reading, rows_of, write_frames

from fleetflow.operators import positions as ps
from fleetflow.operators.frames import decode_frames
from fleetflow.plans import jobs as jb
from fleetflow.sources.topics import stream_frames

MINUTE, HOUR = 60_000, 3_600_000
ON, OFF = 1.0, 2.0


def state(vehicle, value):
    return reading(vehicle, "GB_VEH_STATUS", value)


def seconds(ts):
    return None if ts is None else int(ts.timestamp())


def test_late_and_repeated_input_revises_minutes(spark, scratch):
    src, root = f"{scratch}/source", f"{scratch}/minutes"
    first = [frame(0, [state("A", ON), reading("A", "SPEED", 10.0)], record_ms=1000), frame(1, [reading("A", "SPEED", 30.0)], record_ms=30_000)]
    write_frames(spark, first, src)
    jb.vehicle_minute_table_job(spark, stream_frames(spark, src), root)
    write_frames(spark, [*first, frame(2, [reading("A", "SPEED", 20.0), reading("A", "LATITUDE", 1e30)], record_ms=20_000),
                         frame(3, [reading("A", "BMS_SOC", 50.0), reading("A", "BMS_SOC", 49.0)], record_ms=25 * HOUR)], src)
    table = jb.vehicle_minute_table_job(spark, stream_frames(spark, src), root)
    assert [tuple(r) for r in table.orderBy("minute_start_ms").collect()] == [
        ("A", 0, 1, 30.0, None, None, 1e30, None), ("A", 25 * HOUR, None, None, 49.0, None, None, None)]
    assert jb.minute_table(spark, jb.Layout(root), first_day=1).count() == 1


def at(vehicle, latitude, longitude):
    return [reading(vehicle, "LATITUDE", latitude), reading(vehicle, "LONGITUDE", longitude)]


@pytest.mark.parametrize("stretch_us", [HOUR * 1000, 1_000_000])
def test_moves_and_routes(spark, stretch_us):
    degree = math.radians(1) * ps.EARTH_RADIUS_KM
    rows = [frame(0, at("A", 0.0, 0.0), record_ms=0),
            frame(1, [state("A", ON), *at("A", 0.0, 1.0), *at("B", 5.0, 5.0), *at("A", 9.0, 9.0)], record_ms=HOUR),     # 111 km in an hour
            frame(2, [reading("A", "LATITUDE", 91.0), *at("A", 0.0, 2.0)], record_ms=HOUR + MINUTE),                   # in a minute
            frame(3, [reading("A", "LATITUDE", 50.0), reading("B", "LONGITUDE", 5.0)], record_ms=HOUR + MINUTE),
            frame(4, [state("A", OFF), *at("A", 0.0, 2.001)], record_ms=HOUR + MINUTE),                                # within the slack
            frame(5, at("A", 0.0, 50.0), record_ms=100 * HOUR), frame(6, [state("A", ON), *at("A", 1.0, 50.0)], record_ms=200 * HOUR)]
    frames = frames_df(spark, rows + rows)
    (move,) = ps.impossible_moves(frames, stretch_us=stretch_us).collect()
    assert tuple(move)[:6] == (0, 2, "A", 0, 1, MINUTE) and move.km == pytest.approx(degree)
    points = ps.route_points(frames, stretch_us)
    routes = rows_of(ps.trip_routes(points))
    assert [r[:8] for r in routes] == [(0, 1, "A", 3, 0.0, 1.0, 0.0, 2.001), (0, 6, "A", 1, 1.0, 50.0, 1.0, 50.0)]
    assert [r[8] for r in routes] == pytest.approx([1.001 * degree, 0.0])
    shapes = {f["properties"]["src_offset"]: f["geometry"] for f in (json.loads(r.value) for r in ps.route_features(points).collect())}
    assert shapes == {1: {"type": "LineString", "coordinates": [[1.0, 0.0], [2.0, 0.0], [2.001, 0.0]]}, 6: {"type": "Point", "coordinates": [50.0, 1.0]}}


def test_vehicle_topic_gives_back_the_readings(spark, scratch):
    rows = [frame(0, [reading("A", "SPEED", 1.5, ts=7), reading("B", "x\"y", None), reading("A", None, -1e30), reading(None, "SPEED", 1.0)], record_ms=5000),
            frame(1, [reading("A", "SPEED", 2.0)], partition=1, record_ms=1000), frame(2, [reading("A", "SPEED", 3.0)], record_ms=5000)]
    frames = frames_df(spark, rows + rows)
    for _ in range(2):
        topic = jb.vehicle_topic_job(frames, scratch)
    assert rows_of(topic, "message_key", "seq", "src_partition", "src_offset", "n_readings") == [
        ("A", 1, 1, 1, 1), ("A", 2, 0, 0, 2), ("A", 3, 0, 2, 1), ("B", 1, 0, 0, 1)]
    values = ["src_offset", "vehicle_id", "metric_code", "value", "reading_ms"]
    again = decode_frames(topic.selectExpr("message_key AS key", "encode(message_value, 'UTF-8') AS payload", "hash(message_key) AS src_partition", "src_offset", "record_ts"))
    def as_text(df):
        return sorted(map(str, df.where("vehicle_id IS NOT NULL").select(*values).collect()))
    assert as_text(again) == as_text(decode_frames(frames))


def test_charge_alerts_once_per_discharge_over_several_runs(spark, scratch):
    charges = [35.0, 29.0, 10.0, 39.0, 20.0, 40.0, 101.0, 30.0, 29.9, 0.0, 55.0, 5.0]
    rows = [frame(k, [reading("A", "BMS_SOC" if k % 2 else "GB_VEH_SOC", c)], record_ms=k) for k, c in enumerate(charges)]
    rows.append(frame(12, [reading("A", "BMS_SOC", c) for c in (3.0, 50.0, 4.0)] + [reading("B", "BMS_SOC", 1.0)]))
    for part in (rows[:4], rows[2:9], rows[9:11], rows[8:]):
        write_frames(spark, part, f"{scratch}/source")
        alerts = jb.charge_alert_job(spark, stream_frames(spark, f"{scratch}/source"), f"{scratch}/job")
    assert rows_of(alerts, "src_offset", "pos", "message_key", "value") == [(1, 0, "A", 29.0), (8, 0, "A", 29.9), (11, 0, "A", 5.0), (12, 2, "A", 4.0), (12, 3, "B", 1.0)]
