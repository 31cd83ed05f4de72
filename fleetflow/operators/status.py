"""Vehicle online/offline status: acceptance, normalisation, change detection.

A frame's *status reading* is its first reading (in list order) coded
``GB_VEH_STATUS`` or ``BUS_ACC_STATUS``; a later valid reading never replaces an
invalid first one.  The frame is accepted when that reading has a vehicle and
a value and is an ignition reading (any value) or a vehicle-state reading of
exactly 1 or 2.  Both protocols map to 1 (online) when ``1 <= value < 2`` and
to 2 (offline) otherwise, and share one per-vehicle history ordered by arrival
``(src_partition, src_offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.config import (
    DAY_MS, DEFAULT_CHUNK_OFFSETS, OFFLINE, ONLINE, STATUS_CODES,
)
from fleetflow.operators.frames import DECODED_READINGS_CTE, READING_COLS, decode, first_matching
from fleetflow.plans.ordered import HOUR_US, TIME_TIES, in_time_order, neighbor_in_order

STATUS_COLS = ["src_partition", "src_offset", "vehicle_id", "status", "reading_ms"]


def accepted(reading_code: Column, vehicle_id: Column, value: Column, codes: Sequence[str] = STATUS_CODES) -> Column:
    """Whether a frame's status reading is usable; ``codes`` are those of vehicle state and ignition."""
    vehicle_state, ignition = codes
    return (vehicle_id.isNotNull() & value.isNotNull()
            & ((reading_code == F.lit(ignition))
               | ((reading_code == F.lit(vehicle_state)) & value.isin(1.0, 2.0))))


def to_status(value: Column) -> Column:
    """1 (online) when ``1 <= value < 2``, else 2 (offline); NaN is offline."""
    return F.when((value >= 1.0) & (value < 2.0), F.lit(ONLINE)).otherwise(F.lit(OFFLINE)).cast("int")


def status_readings(decoded: DataFrame, codes: Sequence[str] = STATUS_CODES) -> DataFrame:
    """Accepted status readings of decoded frames, copies kept."""
    first = first_matching(decoded, codes)
    return first.where(accepted(F.col("metric_code"), F.col("vehicle_id"), F.col("value"), codes))


def accepted_statuses(decoded: DataFrame, codes: Sequence[str] = STATUS_CODES) -> DataFrame:
    """One row per accepted frame (copies kept): ``STATUS_COLS`` plus ``record_ts``."""
    return status_readings(decoded, codes).select(
        "src_partition", "src_offset", "vehicle_id", to_status(F.col("value")).alias("status"),
        "reading_ms", "record_ts")


def status_filter(frames: DataFrame) -> DataFrame:
    """Frames whose status reading is usable, with that reading."""
    return (status_readings(decode(frames))
            .select("src_partition", "src_offset", "record_ts", *READING_COLS).distinct())


def status_normalize(frames: DataFrame) -> DataFrame:
    """Accepted frames mapped to online/offline, keyed by the reading's vehicle."""
    return accepted_statuses(decode(frames)).select(*STATUS_COLS).distinct()


def flag_changes(statuses: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Every accepted status once, with ``changed``: first of its vehicle or different from the previous.

    ``statuses`` holds ``STATUS_COLS`` and may contain copies of a frame; they
    are dropped inside the ordering shuffle, at no extra cost.
    """
    n = neighbor_in_order(statuses.select(*STATUS_COLS), ["vehicle_id"], ["status"],
                          chunk_offsets=chunk_offsets, drop_copies=True)
    changed = F.col("neighbor").isNull() | (F.col("neighbor.status") != F.col("status"))
    return n.select(*STATUS_COLS, changed.alias("changed"))


def changes_from_statuses(statuses: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Statuses that are a vehicle's first or differ from its previous one."""
    return flag_changes(statuses, chunk_offsets).where("changed").select(*STATUS_COLS)


def status_changes(frames: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """One row each time a vehicle's accepted status is its first or changes, in arrival order."""
    return changes_from_statuses(accepted_statuses(decode(frames)), chunk_offsets)


def latest_from_statuses(statuses: DataFrame) -> DataFrame:
    """Last accepted status and report time per vehicle in arrival order.

    ``max_by`` is combined map-side, so a hot vehicle costs one partial row per
    task; copies do not change the result, so no de-duplication is needed.
    """
    last = F.max_by(F.struct("status", "reading_ms"), F.struct("src_partition", "src_offset"))
    return (statuses.groupBy("vehicle_id").agg(last.alias("_last"))
            .select("vehicle_id", "_last.status", "_last.reading_ms"))


def latest_status(frames: DataFrame) -> DataFrame:
    """Fleet-wide latest accepted status report of every vehicle."""
    return latest_from_statuses(accepted_statuses(decode(frames)))


def status_change_counts(frames: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Per vehicle: accepted reports, changes, and changes to online / offline."""
    flagged = flag_changes(accepted_statuses(decode(frames)), chunk_offsets)
    changed = F.col("changed")
    return flagged.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(changed, 1)).alias("n_changes"),
        F.count(F.when(changed & (F.col("status") == ONLINE), 1)).alias("n_online"),
        F.count(F.when(changed & (F.col("status") == OFFLINE), 1)).alias("n_offline"))


def vehicle_status_intervals(frames: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Each change with the reading time of the vehicle's next change (null for the last)."""
    changes = status_changes(frames, chunk_offsets)
    n = neighbor_in_order(changes, ["vehicle_id"], ["reading_ms"], previous=False,
                          chunk_offsets=chunk_offsets)
    return n.select("src_partition", "src_offset", "vehicle_id", "status",
                    F.col("reading_ms").alias("start_ms"), F.col("neighbor.reading_ms").alias("end_ms"))


def online_time_per_day(frames: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Per vehicle and UTC day: online periods that touch the day and their time on it.

    Statuses are taken in order of record time (ties: arrival); vehicle clocks,
    which may be wrong, play no part.  An online period runs from a change to
    online until the vehicle's next change and is split at midnight, so no day
    has more than 24 hours.  A vehicle's last, still open period adds no time.
    """
    rows = in_time_order(accepted_statuses(decode(frames)).select(
        "src_partition", "src_offset", "vehicle_id", "status", "record_ts"))
    order = {"tiebreak": TIME_TIES, "chunk_offsets": bucket_us}
    before = neighbor_in_order(rows, ["vehicle_id"], ["status"], drop_copies=True, **order)
    changes = before.where(F.col("neighbor").isNull() | (F.col("neighbor.status") != F.col("status"))).select(*rows.columns)
    periods = neighbor_in_order(changes, ["vehicle_id"], ["src_offset"], previous=False, **order).where(
        F.col("status") == ONLINE).select(
        "vehicle_id", F.col("src_offset").alias("start"), F.coalesce("neighbor.src_offset", "src_offset").alias("end"))
    day_us = DAY_MS * 1000
    days = periods.withColumn("d", F.explode(F.expr(
        f"sequence(floor(start / {day_us}), floor(greatest(start, end - 1) / {day_us}))")))
    online_us = F.least("end", (F.col("d") + 1) * day_us) - F.greatest("start", F.col("d") * day_us)
    return days.groupBy("vehicle_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_online_periods"), F.floor(F.sum(online_us) / 1000).cast("long").alias("online_ms"))


def fleet_status_summary(frames: DataFrame) -> DataFrame:
    """Number of vehicles currently online and offline."""
    return latest_status(frames).groupBy("status").agg(F.count(F.lit(1)).alias("n_vehicles"))


# Reference SQL (DuckDB) -----------------------------------------------------

def _with(body: str, *more: str) -> str:
    return "WITH " + DECODED_READINGS_CTE + "".join("," + m for m in more) + "\n" + body


# Accepted status per frame, arrival-ordered per vehicle.
STATUS_ROWS_CTE = """
status_rows AS (
    SELECT r.src_partition, r.src_offset, r.record_ts, r.pos, r.vehicle_id, r.metric_code, r.value, r.reading_ms
    FROM readings r JOIN status_pick s USING (src_partition, src_offset)
    WHERE r.pos = s.status_pos AND r.vehicle_id IS NOT NULL AND r.value IS NOT NULL
      AND (r.metric_code = 'BUS_ACC_STATUS' OR (r.metric_code = 'GB_VEH_STATUS' AND r.value IN (1.0, 2.0)))
),
normalized AS (
    SELECT src_partition, src_offset, vehicle_id,
           CASE WHEN value >= 1 AND value < 2 AND NOT isnan(value) THEN 1 ELSE 2 END::INTEGER AS status,
           reading_ms, record_ts
    FROM status_rows
),
flagged AS (
    SELECT *, lag(status) OVER (PARTITION BY vehicle_id ORDER BY src_partition, src_offset) AS prev_status,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY src_partition, src_offset) AS rn
    FROM normalized
),
changes AS (
    SELECT src_partition, src_offset, vehicle_id, status, reading_ms FROM flagged
    WHERE rn = 1 OR status <> prev_status
)
"""

STATUS_FILTER_SQL = _with("""
SELECT src_partition, src_offset, record_ts, pos, vehicle_id, metric_code, value, reading_ms FROM status_rows
""", STATUS_ROWS_CTE)

STATUS_NORMALIZE_SQL = _with("""
SELECT src_partition, src_offset, vehicle_id, status, reading_ms FROM normalized
""", STATUS_ROWS_CTE)

STATUS_CHANGES_SQL = _with("SELECT * FROM changes", STATUS_ROWS_CTE)

LATEST_STATUS_SQL = _with("""
SELECT vehicle_id, arg_max(status, (src_partition, src_offset)) AS status,
       arg_max(reading_ms, (src_partition, src_offset)) AS reading_ms
FROM normalized GROUP BY vehicle_id
""", STATUS_ROWS_CTE)

STATUS_CHANGE_COUNTS_SQL = _with("""
SELECT n.vehicle_id, n.n_reports, coalesce(c.n_changes, 0) AS n_changes,
       coalesce(c.n_online, 0) AS n_online, coalesce(c.n_offline, 0) AS n_offline
FROM (SELECT vehicle_id, count(*) AS n_reports FROM normalized GROUP BY vehicle_id) n
LEFT JOIN (SELECT vehicle_id, count(*) AS n_changes, count(*) FILTER (WHERE status = 1) AS n_online,
                  count(*) FILTER (WHERE status = 2) AS n_offline
           FROM changes GROUP BY vehicle_id) c USING (vehicle_id)
""", STATUS_ROWS_CTE)

VEHICLE_STATUS_INTERVALS_SQL = _with("""
SELECT src_partition, src_offset, vehicle_id, status, reading_ms AS start_ms,
       lead(reading_ms) OVER (PARTITION BY vehicle_id ORDER BY src_partition, src_offset) AS end_ms
FROM changes
""", STATUS_ROWS_CTE)

FLEET_STATUS_SUMMARY_SQL = _with("""
SELECT status, count(*) AS n_vehicles FROM (
    SELECT vehicle_id, arg_max(status, (src_partition, src_offset)) AS status FROM normalized GROUP BY vehicle_id
) GROUP BY status
""", STATUS_ROWS_CTE)

# Message value: {"vehicleId":...,"accStatus":...,"timestamp":...} with no spaces.
WRITE_STATUS_CHANGES_SQL = _with("""
SELECT src_partition, src_offset, vehicle_id AS message_key,
       '{"vehicleId":' || to_json(vehicle_id)::VARCHAR || ',"accStatus":' || status::VARCHAR
       || ',"timestamp":' || coalesce(reading_ms::VARCHAR, 'null') || '}' AS message_value
FROM changes
""", STATUS_ROWS_CTE)

ONLINE_TIME_PER_DAY_SQL = _with(""",
in_time AS (
    SELECT vehicle_id, status, epoch_us(record_ts) AS at_us, src_partition, src_offset,
           lag(status) OVER (PARTITION BY vehicle_id ORDER BY record_ts, src_partition, src_offset) AS before
    FROM normalized WHERE record_ts IS NOT NULL
),
periods AS (
    SELECT vehicle_id, status, at_us AS start_us,
           coalesce(lead(at_us) OVER (PARTITION BY vehicle_id ORDER BY at_us, src_partition, src_offset), at_us) AS end_us
    FROM in_time WHERE before IS NULL OR before <> status
),
days AS (
    SELECT *, unnest(range(start_us // 86400000000, greatest(start_us, end_us - 1) // 86400000000 + 1)) AS d
    FROM periods WHERE status = 1
)
SELECT vehicle_id, DATE '1970-01-01' + d::INTEGER AS day, count(*) AS n_online_periods,
       (sum(least(end_us, (d + 1) * 86400000000) - greatest(start_us, d * 86400000000)) // 1000)::BIGINT AS online_ms
FROM days GROUP BY ALL
""", STATUS_ROWS_CTE)
