"""Laws that hold on any input, checked on the dirty tables."""

import pytest

from fleetflow import queries as q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_alternate_and_end_at_the_snapshot(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    by_vehicle = {}
    for r in q.status_changes(spark, tables).collect():
        by_vehicle.setdefault(r.vehicle_id, []).append(((r.src_partition, r.src_offset), r.status))
    latest = {r.vehicle_id: r.status for r in q.latest_status(spark, tables).collect()}
    assert set(by_vehicle) == set(latest)
    for v, changes in by_vehicle.items():
        statuses = [s for _, s in sorted(changes)]
        assert all(a != b for a, b in zip(statuses, statuses[1:]))
        assert statuses[-1] == latest[v]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_counts_laws(spark, data_root, scale):
    for r in q.status_change_counts(spark, f"{data_root}/{scale}").collect():
        assert r.n_online + r.n_offline == r.n_changes <= r.n_reports
        assert abs(r.n_online - r.n_offline) <= 1


def test_updates_end_at_the_sums(spark, data_root):
    tables = f"{data_root}/sf0.01"
    last = {}
    for r in q.metric_window_updates(spark, tables).collect():
        k = (r.vehicle_id, r.metric_code, r.window_start_ms)
        pos = (r.src_partition, r.src_offset, r.pos)
        if k not in last or pos > last[k][0]:
            last[k] = (pos, r.total)
    sums = {(r.vehicle_id, r.metric_code, r.window_start_ms): r.total for r in q.metric_window_sums(spark, tables).collect()}
    assert set(last) == set(sums)
    assert all(abs(last[k][1] - sums[k]) <= 1e-6 * max(1.0, abs(sums[k])) for k in sums)


def test_hourly_sums_roll_up_minutes(spark, data_root):
    tables = f"{data_root}/sf0.01"
    hours = {}
    for r in q.metric_window_sums(spark, tables).collect():
        k = (r.vehicle_id, r.metric_code, r.window_start_ms - r.window_start_ms % 3_600_000)
        hours[k] = hours.get(k, 0.0) + r.total
    got = {(r.vehicle_id, r.metric_code, r.hour_start_ms): r.total for r in q.series_hourly_sums(spark, tables).collect()}
    assert set(got) == set(hours)
    assert all(abs(got[k] - hours[k]) <= 1e-6 * max(1.0, abs(hours[k])) for k in got)


@pytest.mark.parametrize("name", ["decode_frames", "frame_rejects", "status_changes", "latest_status",
                                  "metric_window_sums", "metric_window_updates", "word_counts", "offset_gaps",
                                  "late_frames", "approx_heavy_words", "status_restart_from_store"])
def test_batch_plans_stay_in_the_jvm(spark, data_root, name):
    df = getattr(q, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
