"""A vehicle holding a third of all rows, split over many small chunks, gives brute-force results."""

import random

from records import frame, frames_df, reading, rows_of

from fleetflow.operators import metrics as me
from fleetflow.operators import status as st


def _frames(seed=7, n=600):
    # Made-up telemetry: vehicle HOT sends a third of the frames, over three partitions.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        vehicle = "HOT" if i % 3 == 0 else f"V{rnd.randrange(20)}"
        partition = rnd.randrange(3)
        code = rnd.choice(["GB_VEH_STATUS", "BUS_ACC_STATUS"])
        value = rnd.choice([1.0, 2.0, 3.0]) if code == "GB_VEH_STATUS" else rnd.choice([0.0, 1.0, 1.9, 7.0])
        rows.append(frame(i, [reading(vehicle, code, value, i), reading(vehicle, "BMS_SOC", float(i % 7), i)],
                          partition=partition, record_ms=(i % 5) * 60_000))
    return rows + rows[::17]                       # and some redelivered copies


def test_status_changes_match_brute_force(spark):
    rows = _frames()
    seen, last, want = set(), {}, []
    for key, payload, p, o, ts in sorted(rows, key=lambda r: (r[2], r[3])):
        if (p, o) in seen:
            continue
        seen.add((p, o))
        import json
        r = json.loads(payload)[0]
        if r["metricCode"] == "GB_VEH_STATUS" and r["value"] not in (1.0, 2.0):
            continue
        status = 1 if 1 <= r["value"] < 2 else 2
        if last.get(r["vehicleId"]) != status:
            want.append((p, o, r["vehicleId"], status, r["timestamp"]))
        last[r["vehicleId"]] = status
    df = frames_df(spark, rows)
    for chunk in (4, 16, 1 << 20):
        assert rows_of(st.status_changes(df, chunk_offsets=chunk)) == sorted(want)


def test_running_totals_match_brute_force(spark):
    rows = _frames()
    totals, want, seen = {}, [], set()
    for key, payload, p, o, ts in sorted(rows, key=lambda r: (r[2], r[3])):
        if (p, o) in seen:
            continue
        seen.add((p, o))
        import json
        r = json.loads(payload)[1]
        k = (r["vehicleId"], "BMS_SOC", int(ts.timestamp() * 1000) // 60_000 * 60_000)
        totals[k] = totals.get(k, 0.0) + r["value"]
        want.append((p, o, 1, *k, totals[k]))
    df = frames_df(spark, rows)
    for chunk in (4, 16, 1 << 20):
        assert rows_of(me.metric_window_updates(df, chunk_offsets=chunk)) == sorted(want)


def test_charge_sessions_do_not_depend_on_time_buckets(spark, data_root):
    from fleetflow.sources.topics import read_frames_raw

    df = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    want = rows_of(me.charge_sessions(df))
    assert want
    for bucket in (60_000_000, 600_000_000):
        assert rows_of(me.charge_sessions(df, bucket_us=bucket)) == want


def test_reporting_gaps_do_not_depend_on_time_buckets(spark, data_root):
    from fleetflow.operators.quality import fleet_reporting_gaps
    from fleetflow.sources.topics import read_frames_raw

    df = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    want = rows_of(fleet_reporting_gaps(df))
    assert want
    for bucket in (60_000, 600_000):
        assert rows_of(fleet_reporting_gaps(df, bucket_ms=bucket)) == want
