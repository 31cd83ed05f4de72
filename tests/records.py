"""Input records and row helpers for the tests; all records are made up."""

import datetime as dt
import json
import os
import uuid


def reading(vehicle, code, value, ts=None):
    return {"vehicleId": vehicle, "metricCode": code, "value": value, "timestamp": ts}


def frame(offset, readings, partition=0, record_ms=0, key=None, raw=None):
    """One telemetry record; ``raw`` gives the payload bytes as they are."""
    payload = raw if raw is not None else json.dumps(readings).encode("utf-8")
    ts = dt.datetime.fromtimestamp(record_ms / 1000, tz=dt.timezone.utc)
    return (key, payload, partition, offset, ts)


def frames_df(spark, rows):
    from fleetflow.config import FRAME_SCHEMA

    return spark.createDataFrame(rows, FRAME_SCHEMA)


def lines_df(spark, texts, partition=0):
    from fleetflow.config import TEXT_SCHEMA

    ts = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, t, partition, i, ts) for i, t in enumerate(texts)], TEXT_SCHEMA)


def write_frames(spark, rows, folder, name="telemetry_frames"):
    """Write rows as one parquet file ``<folder>/<name>-<uuid>.parquet`` (one stream file)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table({
        "key": pa.array([r[0] for r in rows], pa.string()),
        "payload": pa.array([r[1] for r in rows], pa.binary()),
        "src_partition": pa.array([r[2] for r in rows], pa.int32()),
        "src_offset": pa.array([r[3] for r in rows], pa.int64()),
        "record_ts": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}-{uuid.uuid4().hex[:8]}.parquet")


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
