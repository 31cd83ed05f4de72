"""Larger inputs are shared by more tasks, and no query parses its payloads twice."""

from records import frame, frames_df, reading

from pyspark.sql import functions as F

from fleetflow import queries as q
from fleetflow.operators import positions as ps
from fleetflow.plans import jobs, ordered


def _frames(spark, n=90):
    # Made-up telemetry of 30 vehicles that go online and offline in turn.
    return frames_df(spark, [frame(i, [reading(f"V{i % 30}", "BUS_ACC_STATUS", float(i // 30 % 2), i), reading(f"V{i % 30}", "BMS_SOC", 50.0, i)],
                                   record_ms=i * 1000) for i in range(n)])


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_few_rows_keep_the_number_of_tasks_of_the_session(spark):
    assert ordered.tasks_for(spark.range(100), 10) == 10
    assert ordered.tasks_for(spark.range(101), 10) == 11
    assert ordered.tasks_for(spark.range(40), 10) is None


def test_restart_shares_more_statuses_among_more_tasks(spark, monkeypatch, scratch):
    store = spark.createDataFrame([], "vehicle_id string, state binary")
    want = sorted(jobs.restart_status_from_store(spark, store, _frames(spark), f"{scratch}/few").collect())
    used, changes = [], jobs.so.changes_after_store
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(jobs.so, "changes_after_store", lambda *a, tasks=None: used.append(tasks) or changes(*a, tasks=tasks))
    assert sorted(jobs.restart_status_from_store(spark, store, _frames(spark), f"{scratch}/many").collect()) == want
    assert used == [9]


def test_topic_of_more_messages_has_more_partitions(spark, monkeypatch, scratch):
    monkeypatch.setattr(jobs, "MESSAGES_PER_TASK", 5)
    topic = jobs.vehicle_topic_job(_frames(spark), scratch).withColumn("file", F.input_file_name())
    assert topic.select("file").distinct().count() > 4
    assert topic.groupBy("message_key").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0


def test_routes_take_positions_and_statuses_from_one_scan(spark, data_root, capsys):
    rows = ps.route_rows(q._frames(spark, f"{data_root}/sf0.001"))
    assert _plan(rows, capsys).count("FileScan") == 1


def test_charge_sessions_read_parsed_charges(spark, data_root, capsys):
    assert "from_json" not in _plan(q.charge_sessions(spark, f"{data_root}/sf0.001"), capsys)
