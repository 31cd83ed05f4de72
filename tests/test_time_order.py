"""Per-day and per-session figures of a vehicle that reports late and through two partitions."""

import datetime as dt

import pytest
from records import frame, frames_df, reading, rows_of

from fleetflow.operators.metrics import charge_sessions, daily_distance
from fleetflow.operators.status import online_time_per_day
from fleetflow.plans.ordered import neighbor_in_order

HOUR = 3_600_000
DAY = dt.date(1970, 1, 2)


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up records: partition 1 holds the earlier ones, one record is late, vehicle clocks stand at zero.
    sent = [(1, 0, 24, 50.0, 1000.0, 1), (1, 1, 26, 60.0, 1020.0, 1), (0, 0, 28, 70.0, 1050.0, 1),
            (0, 1, 30, 65.0, 1090.0, 2), (0, 2, 27, 65.0, 0.0, 1), (0, 3, 46, 40.0, 1100.0, 1), (0, 4, 73, 39.0, 1300.0, 2)]
    return frames_df(spark, [
        frame(offset, [reading("A", "BUS_ACC_STATUS", status, 0), reading("A", "BMS_SOC", soc), reading("A", "BUS_TOTAL_MILEAGE", km)],
              partition=partition, record_ms=hour * HOUR)
        for partition, offset, hour, soc, km, status in sent])


def test_distance_is_never_negative(frames):
    assert rows_of(daily_distance(frames).select("day", "first_value", "last_value", "distance")) == [
        (DAY, 1000.0, 1100.0, 100.0), (dt.date(1970, 1, 4), 1300.0, 1300.0, 0.0)]


def test_sessions_follow_record_time(frames):
    got = charge_sessions(frames).selectExpr("start_partition", "start_offset", "start_value", "end_value", "n_rises",
                                             "unix_seconds(end_ts)")
    assert rows_of(got) == [(1, 0, 50.0, 70.0, 3, 28 * 3600)]


def test_online_time_is_split_at_midnight(frames):
    day = dt.timedelta(days=1)
    assert rows_of(online_time_per_day(frames)) == [
        ("A", DAY, 2, (6 + 2) * HOUR), ("A", DAY + day, 1, 24 * HOUR), ("A", DAY + 2 * day, 1, HOUR)]


def test_copies_are_dropped_without_holding_all_rows_in_a_hash_table(spark):
    rows = spark.createDataFrame([(0, 1, "A", 5.0), (0, 1, "A", 5.0), (0, 2, "A", 7.0)], "src_partition int, src_offset long, vehicle_id string, value double")
    near = neighbor_in_order(rows, ["vehicle_id"], ["value"], drop_copies=True)
    assert sorted((r.src_offset, r.neighbor and r.neighbor.value) for r in near.collect()) == [(1, None), (2, 5.0)]
    # The one aggregate finds the ends of each chunk.
    assert near._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
