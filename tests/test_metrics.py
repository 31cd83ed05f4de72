"""Minute sums, running totals and first-charge sums on hand-made frames."""

from records import frame, frames_df, reading, rows_of

from fleetflow.operators import metrics as me

# Made-up frames: record times straddle a minute boundary; one record is late.
F2 = [
    frame(0, [reading("A", "BMS_SOC", 80.0), reading("A", "BUS_TOTAL_MILEAGE", 1000.5), reading("A", "SPEED", 40.0)],
          record_ms=0),
    frame(1, [reading("A", "BMS_SOC", 79.0), reading("A", "BMS_SOC", 1.0)], record_ms=59999),
    frame(2, [reading("A", "BMS_SOC", 78.0)], record_ms=60000),
    frame(3, [reading("B", "GB_VEH_SOC", 50.0), reading("B", "BMS_SOC", 51.0), reading("B", "GB_VEH_TOTAL_MILEAGE", 200.0)],
          record_ms=61000),
    frame(4, [reading("A", "BMS_SOC", 5.0, 90000)], record_ms=30000),
]

SUMS = [("A", "BMS_SOC", 0, 165.0), ("A", "BMS_SOC", 60000, 78.0), ("A", "BUS_TOTAL_MILEAGE", 0, 1000.5),
        ("B", "BMS_SOC", 60000, 51.0), ("B", "GB_VEH_SOC", 60000, 50.0), ("B", "GB_VEH_TOTAL_MILEAGE", 60000, 200.0)]


def test_window_sums(spark):
    assert rows_of(me.metric_window_sums(frames_df(spark, F2))) == SUMS


def test_window_sums_ignore_copies(spark):
    assert rows_of(me.metric_window_sums(frames_df(spark, F2 + F2[:2]))) == SUMS


def test_running_totals_in_arrival_order(spark):
    for chunk in (1, 2, 1 << 20):
        got = me.metric_window_updates(frames_df(spark, F2 + [F2[1]]), chunk_offsets=chunk)
        first = [r for r in rows_of(got) if r[3] == "A" and r[4] == "BMS_SOC" and r[5] == 0]
        assert [r[6] for r in first] == [80.0, 159.0, 160.0, 165.0]


def test_first_charge_reading_sums(spark):
    got = rows_of(me.soc_window_sums(frames_df(spark, F2)))
    assert got == [("A", 0, 164.0), ("A", 60000, 78.0), ("B", 60000, 50.0)]


def test_sums_add_up_to_all_tracked_values(spark, data_root):
    from fleetflow.queries import metric_readings, metric_window_sums

    tables = f"{data_root}/sf0.001"
    total = sum(r.total for r in metric_window_sums(spark, tables).collect())
    values = sum(r.value for r in metric_readings(spark, tables).collect())
    assert abs(total - values) <= 1e-6 * max(1.0, abs(values))


def test_reading_time_windows_floor_negative_times(spark):
    rows = [frame(0, [reading("A", "BMS_SOC", 1.0, -1)]), frame(1, [reading("A", "BMS_SOC", 2.0, 59999)])]
    got = rows_of(me.window_sums_by_reading_time(frames_df(spark, rows)))
    assert got == [("A", "BMS_SOC", -60000, 1.0), ("A", "BMS_SOC", 0, 2.0)]
