"""Per-partition ordered reports give the same rows whatever the chunking."""

import pytest
from records import frame, frames_df, reading, rows_of

from fleetflow.operators import quality as qu


def test_offset_gaps_and_late_frames_across_chunks(spark, data_root):
    from fleetflow.sources.topics import read_frames_raw

    df = read_frames_raw(spark, f"{data_root}/sf0.01/telemetry_frames.parquet")
    gaps = rows_of(qu.offset_gaps(df))
    late = rows_of(qu.late_frames(df))
    assert gaps and late
    for chunk in (7, 64, 1000):
        assert rows_of(qu.offset_gaps(df, chunk_offsets=chunk)) == gaps
        assert rows_of(qu.late_frames(df, chunk_offsets=chunk)) == late


def test_late_frame_measures_against_prior_maximum(spark):
    day = 86_400_000
    # Made-up records of one partition; offset 3 is delivered twice.
    rows = [frame(0, [], record_ms=10 * day), frame(1, [], record_ms=12 * day),
            frame(2, [], record_ms=11 * day - 1), frame(3, [], record_ms=11 * day), frame(3, [], record_ms=11 * day)]
    got = rows_of(qu.late_frames(frames_df(spark, rows)), "src_offset", "behind_ms")
    assert got == [(2, day + 1)]


def test_mixed_and_mismatched_frames(spark):
    # Made-up frames: a gateway key bundling two vehicles, a key with a trailing space, no key.
    rows = [frame(0, [reading("A", "X", 1.0), reading("B", "X", 1.0), reading(None, "X", 1.0)], key="A"),
            frame(1, [reading("A", "X", 1.0)], key="A "),
            frame(2, [reading("A", "X", 1.0)], key="A"),
            frame(3, [reading("A", "X", 1.0)], key=None)]
    df = frames_df(spark, rows)
    assert rows_of(qu.mixed_vehicle_frames(df)) == [(0, 0, 2, 3)]
    assert rows_of(qu.key_vehicle_mismatch(df)) == [(0, 0, "A", 2), (0, 1, "A ", 1)]


@pytest.mark.parametrize("report, expected", [
    (qu.reading_counts_by_code, {("X", 4, 2, 2, 1), ("Y", 1, 1, 0, 0), (None, 1, 1, 1, 0)}),
    (qu.vehicle_protocols, {("A", 0, 0, 3), ("B", 0, 0, 2)}),
    (qu.reading_clock_anomalies, {("A", 3, 1, 1, 1), ("B", 1, 0, 0, 0)}),
])
def test_copies_are_dropped_before_readings_become_rows(spark, report, expected):
    # Made-up frames: the first one is delivered twice, another one has no readings.
    first = frame(0, [reading("A", "X", 1.0, 0), reading("A", "X", None, 1_700_000_000), reading("B", "X", 1.0), reading(None, "Y", 1.0, 0)],
                  record_ms=1_700_000_000_000)
    second = frame(1, [reading("B", "X", 1.0, 1_700_000_000_000), reading("A", None, 1.0, 1_800_000_000_000)], record_ms=1_700_000_000_000)
    out = report(frames_df(spark, [first, first, second, frame(2, [])]))
    assert {tuple(r) for r in out.collect()} == expected
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "Aggregate [src_partition" in plan.split("Generate")[1]
