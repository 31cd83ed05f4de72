"""Sketch-based estimates stay inside their error bounds against exact answers."""

from fleetflow import queries as q
from fleetflow.operators import metrics as me
from fleetflow.operators import text as tx
from fleetflow.sources.topics import read_frames_raw, read_text_raw


def test_distinct_estimates(spark, data_root):
    tables = f"{data_root}/sf0.01"
    frames = read_frames_raw(spark, f"{tables}/telemetry_frames.parquet")
    from pyspark.sql import functions as F

    exact = {r.h: r.n for r in me.metric_readings(frames)
             .selectExpr("unix_millis(record_ts) - pmod(unix_millis(record_ts), 3600000) AS h", "vehicle_id")
             .groupBy("h").agg(F.count_distinct("vehicle_id").alias("n")).collect()}
    est = {r.hour_start_ms: r.est_vehicles for r in q.approx_active_vehicles_per_hour(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    words = tx.word_counts(read_text_raw(spark, f"{tables}/text_lines.parquet")).count()
    (row,) = q.approx_distinct_words(spark, tables).collect()
    assert abs(row.est_words - words) <= 0.05 * words


def test_heavy_words(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = {r.word: r.n for r in tx.word_counts(read_text_raw(spark, f"{tables}/text_lines.parquet")).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_n for r in q.approx_heavy_words(spark, tables).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[w] >= 0.005 * n and abs(got[w] - counts[w]) <= 0.001 * n for w in got)


def test_clock_skew_ranks(spark, data_root):
    from fleetflow.operators.frames import decode
    from fleetflow.operators.status import accepted_statuses

    tables = f"{data_root}/sf0.001"
    frames = read_frames_raw(spark, f"{tables}/telemetry_frames.parquet")
    delays = {}
    for r in (accepted_statuses(decode(frames)).where("reading_ms IS NOT NULL")
              .selectExpr("vehicle_id", "src_partition", "src_offset",
                          "unix_millis(record_ts) - reading_ms AS d").distinct().collect()):
        delays.setdefault(r.vehicle_id, []).append(r.d)
    for r in q.approx_clock_skew(spark, tables).collect():
        ds = sorted(delays[r.vehicle_id])
        assert r.n == len(ds)
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = sum(d < v for d in ds)
            hi = sum(d <= v for d in ds)
            assert lo - 0.01 * r.n - 1 <= p * r.n <= hi + 0.01 * r.n + 1


def test_series_per_day(spark, data_root):
    from pyspark.sql import functions as F

    from fleetflow.functions.timefn import utc_day

    tables = f"{data_root}/sf0.01"
    rows = me.metric_readings(read_frames_raw(spark, f"{tables}/telemetry_frames.parquet"))
    exact = {str(r.day): r.n for r in rows.groupBy(utc_day(F.col("record_ts")).alias("day"))
             .agg(F.count_distinct("vehicle_id", "metric_code").alias("n")).collect()}
    est = {str(r.day): r.est_series for r in q.approx_series_per_day(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
