"""Streams equal batch results across micro-batches, restarts and late copies."""

import pyarrow.parquet as pq
from records import rows_of, write_frames

from fleetflow.operators import metrics as me
from fleetflow.operators import status as st
from fleetflow.operators import text as tx
from fleetflow.plans import jobs as jb
from fleetflow.sinks import running
from fleetflow.sinks.folders import read_topic
from fleetflow.sources.topics import read_frames_raw, stream_frames, stream_text


def _split(rows, parts):
    n = len(rows)
    return [rows[i * n // parts:(i + 1) * n // parts] for i in range(parts)]


def _frame_rows(data_root):
    t = pq.read_table(f"{data_root}/sf0.001/telemetry_frames.parquet").to_pylist()
    rows = [(r["key"], r["payload"], r["src_partition"], r["src_offset"], r["record_ts"]) for r in t]
    return sorted(rows, key=lambda r: (r[2], r[3]))


def test_status_and_sums_survive_restarts_and_late_copies(spark, data_root, scratch):
    rows = _frame_rows(data_root)
    files = _split(rows, 4)
    files[3] = files[3] + files[0][:25]          # copies delivered again much later
    src, root = f"{scratch}/source", f"{scratch}/job"
    for f in files[:2]:
        write_frames(spark, f, src)
    for job in (jb.vehicle_status_job, jb.minute_statistics_job):
        job(spark, stream_frames(spark, src, max_files_per_trigger=1), f"{root}-{job.__name__}")
    for f in files[2:]:
        write_frames(spark, f, src)
    changes = jb.vehicle_status_job(spark, stream_frames(spark, src, max_files_per_trigger=1),
                                    f"{root}-vehicle_status_job")
    sums = jb.minute_statistics_job(spark, stream_frames(spark, src, max_files_per_trigger=1),
                                    f"{root}-minute_statistics_job")

    batch = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    assert rows_of(changes.select(*st.STATUS_COLS)) == rows_of(st.status_changes(batch))
    want = {r[:3]: r[3] for r in rows_of(me.metric_window_sums(batch))}
    got = {r[:3]: r[3] for r in rows_of(sums.select("vehicle_id", "metric_code", "window_start_ms", "total"))}
    assert want.keys() == got.keys()
    assert all(abs(want[k] - got[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
    latest = jb.latest_status_table(spark, jb.Layout(f"{root}-vehicle_status_job"))
    assert rows_of(latest) == rows_of(st.latest_status(batch))


def test_changes_do_not_depend_on_runs_or_file_order(spark, data_root, scratch):
    by_partition = {}
    for row in _frame_rows(data_root):
        by_partition.setdefault(row[2], []).append(row)
    thirds = [sum(parts, []) for parts in zip(*(_split(rows, 3) for rows in by_partition.values()))]
    want = rows_of(st.status_changes(read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")))
    for name, order in (("ascending", (0, 1, 2)), ("mixed", (1, 2, 0)), ("descending", (2, 1, 0))):
        for i in order:                           # every run cuts all partitions partway
            write_frames(spark, thirds[i], f"{scratch}/{name}")
            got = jb.vehicle_status_job(spark, stream_frames(spark, f"{scratch}/{name}"), f"{scratch}/{name}-job")
        assert rows_of(got.select(*st.STATUS_COLS)) == want, name


def test_status_messages_keep_json_shape(spark, data_root, scratch):
    src = f"{scratch}/source"
    write_frames(spark, _frame_rows(data_root), src)
    out = jb.vehicle_status_job(spark, stream_frames(spark, src), f"{scratch}/job")
    r = out.orderBy("src_partition", "src_offset").first()
    assert r.message_key == r.vehicle_id
    assert r.message_value == '{"vehicleId":"%s","accStatus":%d,"timestamp":%s}' % (
        r.vehicle_id, r.status, "null" if r.reading_ms is None else r.reading_ms)


def test_stream_dedupe_passes_each_offset_once(spark, data_root, scratch):
    from fleetflow.streaming.landing import land, read_landed

    rows = _frame_rows(data_root)
    files = _split(rows, 3)
    files[2] = files[2] + files[0][:40] + files[1][-5:]
    src = f"{scratch}/source"
    for f in files:
        write_frames(spark, f, src)
    land(stream_frames(spark, src, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck", stretch_offsets=64).awaitTermination()
    got = read_landed(spark, f"{scratch}/out")
    assert got.count() == got.select("src_partition", "src_offset").distinct().count() == len(
        {(r[2], r[3]) for r in rows})


def test_word_count_job_restarts(spark, data_root, scratch):
    t = pq.read_table(f"{data_root}/sf0.001/text_lines.parquet")
    half = t.num_rows // 2
    src = f"{scratch}/text"
    import os
    os.makedirs(src)
    pq.write_table(t.slice(0, half), f"{src}/a.parquet")
    jb.word_count_job(spark, stream_text(spark, src), f"{scratch}/wc")
    pq.write_table(t.slice(half), f"{src}/b.parquet")
    pq.write_table(t.slice(0, 10), f"{src}/c.parquet")   # redelivered copies
    got = jb.word_count_job(spark, stream_text(spark, src), f"{scratch}/wc")
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    want = rows_of(tx.word_counts(lines))
    assert rows_of(got.select("word", "n")) == want
    assert all(r.count_text == str(r.n) for r in got.collect())


def test_one_day_lateness_drops_only_records_behind_the_watermark(spark, scratch):
    from records import frame, reading

    from fleetflow.plans.jobs import minute_statistics_job

    t = 1704067200000
    hour = 3_600_000
    src = f"{scratch}/source"
    # Made-up records, one per micro-batch: the fourth is two days behind the stream.
    for i, ms in enumerate([t, t + 48 * hour, t + 48 * hour + 1, t + 1, t + 25 * hour]):
        write_frames(spark, [frame(i, [reading("A", "BMS_SOC", 1.0)], record_ms=ms)], src)
    late = minute_statistics_job(spark, stream_frames(spark, src, max_files_per_trigger=1),
                                 f"{scratch}/late", lateness_ms=24 * hour, consumer_files_per_trigger=1)
    keep = minute_statistics_job(spark, stream_frames(spark, src, max_files_per_trigger=1), f"{scratch}/all")
    assert rows_of(late.select("window_start_ms", "total")) == [(t, 1.0), (t + 25 * hour, 1.0),
                                                                 (t + 48 * hour, 2.0)]
    assert rows_of(keep.select("window_start_ms", "total")) == [(t, 2.0), (t + 25 * hour, 1.0),
                                                                 (t + 48 * hour, 2.0)]


def test_ingest_rerun_with_overlapping_input_repeats_nothing(spark, data_root, scratch):
    rows = _frame_rows(data_root)
    src, root = f"{scratch}/source", f"{scratch}/ingest"
    write_frames(spark, rows[:900], src)
    jb.frame_ingest_job(spark, stream_frames(spark, src), root)
    write_frames(spark, rows[600:], src)                      # overlaps the first file
    readings = jb.frame_ingest_job(spark, stream_frames(spark, src), root)
    batch = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    from fleetflow.operators.frames import decode_frames, frame_rejects
    assert rows_of(readings) == rows_of(decode_frames(batch))
    rejects = jb.rejects_table(spark, jb.Layout(root)).select("src_partition", "src_offset", "pos", "reason")
    assert rows_of(rejects) == rows_of(frame_rejects(batch))


def test_latest_table_is_exact_for_interleaved_partitions(spark, data_root, scratch):
    rows = _frame_rows(data_root)
    by_offset = sorted(rows, key=lambda r: (r[3], r[2]))        # partitions interleaved
    src = f"{scratch}/source"
    for f in _split(by_offset, 5):
        write_frames(spark, f, src)
    root = f"{scratch}/status"
    jb.vehicle_status_job(spark, stream_frames(spark, src, max_files_per_trigger=1), root)
    batch = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    assert rows_of(jb.latest_status_table(spark, jb.Layout(root))) == rows_of(st.latest_status(batch))


def test_continuous_pipelines_run_side_by_side(spark, data_root, scratch):
    import time

    src, root = f"{scratch}/source", f"{scratch}/live"
    write_frames(spark, _frame_rows(data_root), src)
    running = jb.run_pipelines(spark, stream_frames(spark, src), root, available_now=False,
                               processing_time="1 second")
    try:
        deadline = time.time() + 120
        layout = jb.Layout(root)
        want = rows_of(st.status_changes(read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")))
        while time.time() < deadline:
            time.sleep(3)
            try:
                if rows_of(jb.published_changes(spark, layout).select(*st.STATUS_COLS)) == want:
                    break
            except Exception:
                continue
        assert rows_of(jb.published_changes(spark, layout).select(*st.STATUS_COLS)) == want
        assert all(q.isActive for q in running)
    finally:
        for q in running:
            q.stop()


def test_topic_holds_exactly_the_changes_after_several_runs(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 2)
    src, root = f"{scratch}/source", f"{scratch}/status"
    for part in _split(_frame_rows(data_root), 5):
        write_frames(spark, part + part[:3], src)
        jb.vehicle_status_job(spark, stream_frames(spark, src), root)
    batch = read_frames_raw(spark, f"{data_root}/sf0.001/telemetry_frames.parquet")
    layout = jb.Layout(root)
    assert rows_of(read_topic(spark, layout.table("status_topic")).select(*st.STATUS_COLS)) == rows_of(st.status_changes(batch))
    assert rows_of(jb.latest_status_table(spark, layout)) == rows_of(st.latest_status(batch))


def test_registered_stream_queries(spark, data_root):
    from fleetflow import queries as q
    from fleetflow.plans.jobs import TELEMETRY_FANOUT_JOB_SQL
    from fleetflow.testing import diff, duckdb_rows

    tables = f"{data_root}/sf0.001"
    assert diff(q.frames_dedupe_stream(spark, tables).collect(), q.read_frames_query(spark, tables).collect()) == ""
    last = {}
    for r in q.metric_window_updates_stream(spark, tables).collect():
        k = (r.vehicle_id, r.metric_code, r.window_start_ms)
        if k not in last or r.batch_id > last[k][0]:
            last[k] = (r.batch_id, r.total)
    sums = {(r.vehicle_id, r.metric_code, r.window_start_ms): r.total for r in q.metric_window_sums(spark, tables).collect()}
    assert set(last) == set(sums) and all(abs(last[k][1] - sums[k]) <= 1e-9 * max(1, abs(sums[k])) for k in sums)
    assert diff(q.telemetry_fanout_job(spark, tables).collect(), duckdb_rows(TELEMETRY_FANOUT_JOB_SQL, tables)) == ""
