"""Status acceptance, normalisation and change detection on hand-made frames."""

from records import frame, frames_df, reading, rows_of

from fleetflow.operators import status as st
from fleetflow.operators.frames import frame_rejects

GB, ACC = "GB_VEH_STATUS", "BUS_ACC_STATUS"

# Made-up frames of one partition walking through every acceptance rule.
F1 = [
    frame(0, [reading("A", GB, 1.0, 1000)]),
    frame(1, [reading("A", GB, 1.0, 2000)]),
    frame(2, [reading("A", GB, 3.0, 3000)]),
    frame(3, [reading("A", GB, 1.5, 4000)]),
    frame(4, [reading("A", GB, 2.0, 5000)]),
    frame(5, [reading("A", ACC, 0.0, 6000)]),
    frame(6, [reading("A", ACC, 1.9, 500)]),
    frame(7, [reading("A", GB, 3.0, 7000), reading("A", ACC, 0.0, 7000)]),
    frame(8, [reading("A", ACC, 1.0, 8000), reading("A", GB, 2.0, 8000)]),
    frame(9, [reading("B", ACC, 7.0, 9000)]),
    frame(10, [reading("B", "BMS_SOC", 80.0, 10000)]),
    frame(11, []),
    frame(12, [reading("C", ACC, 1.0, 12000), reading("B", ACC, 1.0, 12000)]),
]

CHANGES = [(0, 0, "A", 1, 1000), (0, 4, "A", 2, 5000), (0, 6, "A", 1, 500), (0, 9, "B", 2, 9000),
           (0, 12, "C", 1, 12000)]


def test_status_changes_follow_every_rule(spark):
    got = rows_of(st.status_changes(frames_df(spark, F1)))
    assert got == CHANGES


def test_latest_status_keeps_last_report_time(spark):
    got = rows_of(st.latest_status(frames_df(spark, F1)))
    assert got == [("A", 1, 8000), ("B", 2, 9000), ("C", 1, 12000)]


def test_redelivered_copies_change_nothing(spark):
    doubled = F1 + [F1[0], F1[4], F1[12]]
    assert rows_of(st.status_changes(frames_df(spark, doubled))) == CHANGES
    assert rows_of(st.status_normalize(frames_df(spark, doubled))) == rows_of(st.status_normalize(frames_df(spark, F1)))


def test_chunk_edges_do_not_change_results(spark):
    df = frames_df(spark, F1 + [F1[3]])
    for chunk in (1, 2, 3, 5, 100):
        assert rows_of(st.status_changes(df, chunk_offsets=chunk)) == CHANGES
        got = rows_of(st.vehicle_status_intervals(df, chunk_offsets=chunk))
        assert got == [(0, 0, "A", 1, 1000, 5000), (0, 4, "A", 2, 5000, 500), (0, 6, "A", 1, 500, None),
                       (0, 9, "B", 2, 9000, None), (0, 12, "C", 1, 12000, None)]


def test_arrival_order_is_partition_then_offset(spark):
    # Made-up frames: partition 0 sorts before partition 1 whatever the offsets.
    rows = [frame(50, [reading("A", GB, 2.0, 1)], partition=1), frame(900, [reading("A", GB, 1.0, 2)], partition=0)]
    got = rows_of(st.status_changes(frames_df(spark, rows), chunk_offsets=16))
    assert got == [(0, 900, "A", 1, 2), (1, 50, "A", 2, 1)]


def test_null_value_status_reading_is_rejected_not_offline(spark):
    rows = [frame(0, [reading("A", ACC, None, 1)]), frame(1, [reading(None, GB, 1.0, 2)]),
            frame(2, [reading("A", ACC, 1.0, 3)])]
    df = frames_df(spark, rows)
    assert rows_of(st.status_changes(df)) == [(0, 2, "A", 1, 3)]
    assert rows_of(frame_rejects(df)) == [(0, 0, 0, "null_value"), (0, 1, 0, "null_vehicle")]


def test_change_counts(spark):
    got = rows_of(st.status_change_counts(frames_df(spark, F1)))
    assert got == [("A", 6, 3, 2, 1), ("B", 1, 1, 0, 1), ("C", 1, 1, 1, 0)]
