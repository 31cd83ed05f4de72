"""Published records equal the batch results over several runs; all input is made up or cut from the test tables."""

from records import frame, reading, rows_of, write_frames

from fleetflow import publish
from fleetflow import queries as q

import pyarrow.parquet as pq


def test_records_equal_batch_results_after_several_runs(spark, data_root, scratch):
    tables, dumps, root = f"{data_root}/sf0.001", f"{scratch}/dumps", f"{scratch}/publish"
    columns = ["key", "payload", "src_partition", "src_offset", "record_ts"]
    rows = sorted(([r[c] for c in columns] for r in pq.read_table(f"{tables}/telemetry_frames.parquet").to_pylist()), key=lambda r: (r[2], r[3]))
    lines = pq.read_table(f"{tables}/text_lines.parquet")
    for k in range(2):
        write_frames(spark, rows[k * len(rows) // 2:(k + 1) * len(rows) // 2] + rows[:5], dumps)
        pq.write_table(lines.slice(0, 100) if k == 0 else lines, f"{dumps}/text_lines-{k}.parquet")
        assert publish.main([*publish.JOBS, "--root", root, "--dumps", dumps]) == 0

    records = publish.published_records(spark, root)
    assert records.columns == ["topic", "message_key", "message_value", "total"]
    got = {name: records.where(records.topic == name) for name in ("online_offline", "stat_minute", "test_out")}
    text = "decode(message_key, 'UTF-8') AS message_key", "message_value"
    assert rows_of(got["online_offline"].selectExpr(*text)) == rows_of(q.write_status_changes(spark, tables).select("message_key", "message_value"))
    assert rows_of(got["test_out"].selectExpr(*text)) == rows_of(q.write_word_counts(spark, tables))
    sums = {bytes(r.message_key): r.total for r in q.write_window_sums(spark, tables).collect()}
    found = {bytes(r.message_key): r.total for r in got["stat_minute"].collect()}
    assert sums.keys() == found.keys() and all(abs(sums[k] - found[k]) <= 1e-9 * max(1, abs(sums[k])) for k in sums)
    assert got["stat_minute"].where("message_value IS NOT NULL").count() == 0


def test_codes_and_topics_are_settings(spark, scratch):
    def run(name, state, ignition, *more):
        frames = [frame(0, [reading("A", state, 1.0, 5)]), frame(1, [reading("A", ignition, 0.0, 6)]), frame(2, [reading("A", state, 3.0, 7)]),
                  frame(3, [reading("A", "SOC", 40.0, 8)])]
        write_frames(spark, frames, f"{scratch}/{name}")
        publish.main(["status", "statistics", "--root", f"{scratch}/{name}-job", "--dumps", f"{scratch}/{name}", *more])
        return publish.Layout(f"{scratch}/{name}-job")

    usual = run("usual", "GB_VEH_STATUS", "BUS_ACC_STATUS")
    renamed = run("renamed", "STATE", "IGNITION", "--status-codes", "STATE", "IGNITION", "--tracked-codes", "SOC", "--status-topic", "changes")
    records = [rows_of(publish.read_topic(spark, layout.table(f"topics/{topic}")).select("message_key", "message_value"))
               for layout, topic in ((usual, "online_offline"), (renamed, "changes"))]
    assert records[0] == records[1] and len(records[0]) == 2
    assert [r.total for r in publish.read_topic(spark, renamed.table("topics/stat_minute")).collect()] == [40.0]
    assert publish.read_topic(spark, usual.table("topics/stat_minute")).count() == 0


def test_a_broker_gets_each_keys_messages_in_order(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr(publish, "write_kafka", lambda messages, broker, topic: sent.append((broker, topic, [r.message_value for r in messages.collect()])))
    write_frames(spark, [frame(i, [reading("A", "GB_VEH_STATUS", 1.0 + i % 2, i)]) for i in range(30)], f"{scratch}/dumps")
    publish.main(["status", "--root", f"{scratch}/job", "--dumps", f"{scratch}/dumps", "--broker", "host:9092"])
    [(broker, topic, values)] = sent
    assert (broker, topic) == ("host:9092", "online_offline")
    assert values == ['{"vehicleId":"A","accStatus":%d,"timestamp":%d}' % (1 + i % 2, i) for i in range(30)]
