"""Stored state: status table upserts, store write-back and the sums changelog."""

from records import frame, frames_df, reading, rows_of

from fleetflow.operators import store as so
from fleetflow.sinks.tables import LatestStatusTable


def _store(spark, entries):
    from fleetflow.config import STATUS_STORE_SCHEMA

    return spark.createDataFrame(entries, STATUS_STORE_SCHEMA)


# Made-up store entries: readable, fields in another order, truncated, and not JSON.
ENTRIES = [("A", b'{"vehicleId":"A","accStatus":2,"timestamp":10}'),
           ("B", b'{"timestamp":11,"accStatus":1,"vehicleId":"B"}'),
           ("C", b'{"vehicleId":"C","accStatus":2'),
           ("D", b"\x00\x13corrupt")]
NEW = [frame(0, [reading("A", "BUS_ACC_STATUS", 0.0, 20)]), frame(1, [reading("A", "BUS_ACC_STATUS", 1.0, 21)]),
       frame(2, [reading("C", "GB_VEH_STATUS", 2.0, 22)]), frame(3, [reading("B", "GB_VEH_STATUS", 1.0, 23)])]


def test_restart_from_store_emits_only_real_changes(spark):
    got = rows_of(so.status_changes_after_store(_store(spark, ENTRIES), frames_df(spark, NEW), chunk_offsets=2))
    assert got == [(0, 1, "A", 1, 21), (0, 2, "C", 2, 22)]
    assert rows_of(so.status_store_rejects(_store(spark, ENTRIES))) == [("C", 30), ("D", 9)]


def test_upsert_is_idempotent(spark, scratch):
    table = LatestStatusTable(f"{scratch}/latest")
    table.upsert(so.readable_store(_store(spark, ENTRIES)))
    from fleetflow.operators.status import latest_status
    table.upsert(latest_status(frames_df(spark, NEW)))
    first = rows_of(table.read(spark))
    table.upsert(latest_status(frames_df(spark, NEW)))
    assert rows_of(table.read(spark)) == first == [("A", 1, 21), ("B", 1, 23), ("C", 2, 22)]


def test_write_back_keeps_silent_vehicles(spark):
    out = dict(rows_of(so.write_back_store(_store(spark, ENTRIES), frames_df(spark, NEW[:2]))))
    assert out["A"] == b'{"vehicleId":"A","accStatus":1,"timestamp":21}'
    assert out["D"] == b"\x00\x13corrupt" and set(out) == {"A", "B", "C", "D"}


def test_changelog_roundtrip(spark):
    from pyspark.sql import functions as F

    from fleetflow.config import STAT_LOG_SCHEMA
    from fleetflow.functions.codec import windowed_key

    sums = spark.createDataFrame([("V·1", "BMS_SOC", 1709424000000, 12345678.0)],
                                 "vehicle_id string, metric_code string, window_start_ms long, total double")
    log = sums.select(windowed_key(F.col("vehicle_id"), F.col("metric_code"), F.col("window_start_ms")).alias("key"),
                      F.encode(F.col("total").cast("string"), "UTF-8").alias("value"),
                      F.lit(0).alias("src_partition"), F.lit(0).cast("long").alias("src_offset"),
                      F.current_timestamp().alias("record_ts"))
    log = spark.createDataFrame(log.collect(), STAT_LOG_SCHEMA)
    assert rows_of(so.stat_minute_materialize(log)) == rows_of(sums)


def test_changelog_upsert_keeps_tombstones_and_ignores_replays(spark, scratch):
    from pyspark.sql import functions as F

    from fleetflow.config import STAT_LOG_SCHEMA
    from fleetflow.functions.codec import windowed_key
    from fleetflow.plans.jobs import materialize_stat_log

    def log(records):
        # Made-up changelog records: (offset, vehicle, window start, value text or None for a deletion).
        df = spark.createDataFrame(records, "o long, v string, w long, val string")
        out = df.select(windowed_key(F.col("v"), F.lit("BMS_SOC"), F.col("w")).alias("key"),
                        F.encode(F.col("val"), "UTF-8").alias("value"), F.lit(0).alias("src_partition"),
                        F.col("o").alias("src_offset"), F.current_timestamp().alias("record_ts"))
        return spark.createDataFrame(out.collect(), STAT_LOG_SCHEMA)

    first = log([(0, "A", 0, "1.0"), (1, "B", 0, "5.0"), (2, "A", 0, "3.5")])
    later = log([(3, "B", 0, None), (4, "C", 60000, "2.0")])
    root = f"{scratch}/sums"
    assert rows_of(materialize_stat_log(spark, first, root)) == [("A", "BMS_SOC", 0, 3.5), ("B", "BMS_SOC", 0, 5.0)]
    want = [("A", "BMS_SOC", 0, 3.5), ("C", "BMS_SOC", 60000, 2.0)]
    assert rows_of(materialize_stat_log(spark, later, root)) == want
    assert rows_of(materialize_stat_log(spark, first, root)) == want        # replay: B stays deleted


def test_runs_in_one_folder_add_up_and_retries_do_not(spark, scratch):
    from fleetflow.config import STATUS_STORE_SCHEMA
    from fleetflow.plans import jobs
    from fleetflow.sinks.folders import read_topic

    def status(offset, value):
        return frames_df(spark, [frame(offset, [reading("A", "GB_VEH_STATUS", value, 1), reading("A", "BMS_SOC", 5.0, 1)])])

    store = spark.createDataFrame([], STATUS_STORE_SCHEMA)
    for run, value in ((0, 1.0), (1, 2.0), (1, 2.0)):
        jobs.restart_status_from_store(spark, store, status(run, value), scratch, run=run)
    assert rows_of(read_topic(spark, jobs.Layout(scratch).table("status_topic")), "src_offset", "status") == [(0, 1), (1, 2)]

    from fleetflow.config import STAT_LOG_SCHEMA

    log = spark.createDataFrame([], STAT_LOG_SCHEMA)
    for run in (0, 1, 1):
        merged = jobs.resume_minute_sums(spark, log, status(run, 1.0), scratch, run=run)
    assert rows_of(merged, "vehicle_id", "total") == [("A", 10.0)]
