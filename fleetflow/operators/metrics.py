"""Charge and odometer readings: per-minute sums and related roll-ups.

Tracked readings carry one of the four tracked codes (matched exactly) and a
non-null vehicle and value; every reading counts, repeats within a frame
included.  Windows are epoch-aligned and half-open on the frame's record time;
the statistic is a plain sum (the gauges are summed, never averaged).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.config import (
    CHARGE_CODES, DEFAULT_CHUNK_OFFSETS, HIGHEST_CHARGE, HIGHEST_MILEAGE, HOUR_MS, MILEAGE_CODES, MINUTE_MS, TRACKED_CODES,
)
from fleetflow.functions.timefn import epoch_ms, floor_ms, utc_day
from fleetflow.operators.frames import (
    DECODED_READINGS_CTE, FRAME_KEY, READING_KEY, decode, explode_readings, first_matching,
)
from fleetflow.operators.quality import late_frames
from fleetflow.plans.ordered import HOUR_US, TIME_TIES, in_time_order, neighbor_in_order, prefix_aggregate

SERIES = ["vehicle_id", "metric_code"]


def tracked_readings(decoded: DataFrame, codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """Usable tracked readings as rows, copies kept."""
    codes = list(codes)
    return explode_readings(decoded, lambda r: r["metric_code"].isin(codes)
                            & r["vehicle_id"].isNotNull() & r["value"].isNotNull())


def metric_readings(frames: DataFrame, codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """One row per usable tracked reading, vehicle and code kept apart."""
    return (tracked_readings(decode(frames), codes)
            .select("src_partition", "src_offset", "record_ts", "pos", "vehicle_id", "metric_code", "value")
            .distinct())


def _bucketed(frames: DataFrame, width_ms: int, out: str, codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    rows = tracked_readings(decode(frames), codes)
    return rows.select(*READING_KEY, *SERIES, "value",
                       floor_ms(epoch_ms(F.col("record_ts")), width_ms).alias(out))


def metric_window_sums(frames: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Sum per vehicle, code and tumbling window of record time.

    Copies (identical rows) are dropped on the narrow reading rows; the sum is
    then combined map-side before its shuffle.
    """
    rows = _bucketed(frames, width_ms, "window_start_ms").distinct()
    return rows.groupBy(*SERIES, "window_start_ms").agg(F.sum("value").alias("total"))


def metric_window_updates(frames: DataFrame, width_ms: int = MINUTE_MS,
                          chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """After each tracked reading, the running total of its series and window so far."""
    rows = _bucketed(frames, width_ms, "window_start_ms")
    out = prefix_aggregate(rows, [*SERIES, "window_start_ms"], "value", "total", how="sum",
                           tiebreak=["pos"], chunk_offsets=chunk_offsets, drop_copies=True)
    return out.select(*READING_KEY, *SERIES, "window_start_ms", "total")


def metric_window_sums_on_time(frames: DataFrame, lateness_ms: int, width_ms: int = MINUTE_MS,
                               chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Minute sums without records more than ``lateness_ms`` behind their partition's time.

    A partition's time at a record is the greatest record time it delivered
    before it (as :func:`fleetflow.operators.quality.late_frames` measures);
    this is the replay of a stream that drops late records, with each topic
    partition read in offset order.  The late records are few, so they are
    removed with an anti-join the optimizer may broadcast once it has seen
    their size.
    """
    late = late_frames(frames, lateness_ms, chunk_offsets).select(*FRAME_KEY)
    rows = _bucketed(frames, width_ms, "window_start_ms").distinct().join(late, FRAME_KEY, "left_anti")
    return rows.groupBy(*SERIES, "window_start_ms").agg(F.sum("value").alias("total"))


def soc_window_sums(frames: DataFrame, width_ms: int = MINUTE_MS,
                    codes: Sequence[str] = CHARGE_CODES) -> DataFrame:
    """Sum of each frame's first charge reading per vehicle and window, both charge codes merged."""
    first = first_matching(decode(frames), codes)
    usable = (first.where(F.col("vehicle_id").isNotNull() & F.col("value").isNotNull())
              .select(*FRAME_KEY, "vehicle_id", "value",
                      floor_ms(epoch_ms(F.col("record_ts")), width_ms).alias("window_start_ms"))
              .distinct())
    return usable.groupBy("vehicle_id", "window_start_ms").agg(F.sum("value").alias("total"))


def series_hourly_sums(frames: DataFrame) -> DataFrame:
    """Hourly sums per vehicle and code (UTC, epoch-aligned)."""
    rows = _bucketed(frames, HOUR_MS, "hour_start_ms").distinct()
    return rows.groupBy(*SERIES, "hour_start_ms").agg(F.sum("value").alias("total"))


def series_daily_sums(frames: DataFrame) -> DataFrame:
    """Daily sums and reading counts per vehicle and code by UTC day of record time."""
    rows = (tracked_readings(decode(frames))
            .select(*READING_KEY, *SERIES, "value", utc_day(F.col("record_ts")).alias("day"))
            .distinct())
    return rows.groupBy(*SERIES, "day").agg(F.sum("value").alias("total"),
                                            F.count(F.lit(1)).alias("n_readings"))


def window_sums_by_reading_time(frames: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Minute sums windowed on each reading's own timestamp, taken as given."""
    rows = (tracked_readings(decode(frames))
            .where(F.col("reading_ms").isNotNull())
            .select(*READING_KEY, *SERIES, "value",
                    floor_ms(F.col("reading_ms"), width_ms).alias("window_start_ms"))
            .distinct())
    return rows.groupBy(*SERIES, "window_start_ms").agg(F.sum("value").alias("total"))


def _latest_reading(frames: DataFrame, codes: Sequence[str]) -> DataFrame:
    rows = tracked_readings(decode(frames), codes)
    last = F.max_by(F.struct("metric_code", "value", "record_ts", "reading_ms"),
                    F.struct(*READING_KEY))
    return (rows.groupBy("vehicle_id").agg(last.alias("_last"))
            .select("vehicle_id", "_last.metric_code", "_last.value", "_last.record_ts", "_last.reading_ms"))


def latest_charge(frames: DataFrame) -> DataFrame:
    """Each vehicle's most recent state-of-charge reading in arrival order."""
    return _latest_reading(frames, CHARGE_CODES)


def latest_mileage(frames: DataFrame) -> DataFrame:
    """Each vehicle's most recent odometer reading in arrival order."""
    return _latest_reading(frames, MILEAGE_CODES)


def daily_distance(frames: DataFrame, codes: Sequence[str] = MILEAGE_CODES) -> DataFrame:
    """Per vehicle, odometer code and UTC day of record time: lowest and highest odometer
    reading and the distance between them.

    An odometer only counts up, so these are the day's first and last reading
    in whatever order records arrive.  Readings that no odometer shows (zero,
    negative, above ``HIGHEST_MILEAGE``, NaN) are left out.  ``min`` and ``max`` are combined
    map-side and ignore copies, so no de-duplication shuffle is needed.
    """
    rows = tracked_readings(decode(frames), codes).where((F.col("value") > 0) & (F.col("value") <= HIGHEST_MILEAGE))
    return (rows.groupBy(*SERIES, utc_day(F.col("record_ts")).alias("day"))
            .agg(F.min("value").alias("first_value"), F.max("value").alias("last_value"))
            .withColumn("distance", F.col("last_value") - F.col("first_value")))


def charge_readings(frames: DataFrame, codes: Sequence[str] = CHARGE_CODES) -> DataFrame:
    """Readings that are a state of charge, from 0 to ``HIGHEST_CHARGE`` (copies kept)."""
    charges = tracked_readings(decode(frames), codes).where(F.col("value").between(0.0, HIGHEST_CHARGE))
    return charges.select(*READING_KEY, *SERIES, "value", "record_ts")


def charge_sessions(frames: DataFrame, codes: Sequence[str] = CHARGE_CODES, bucket_us: int = HOUR_US) -> DataFrame:
    """:func:`sessions_of_charges` of the charge readings in ``frames``."""
    return sessions_of_charges(charge_readings(frames, codes), bucket_us)


def sessions_of_charges(charges: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Charging sessions: runs of rising state of charge per vehicle and charge code.

    ``charges`` are those of :func:`charge_readings`; they are read several times, so they
    should come from a table.
    Readings of one vehicle and code are taken in order of record time (ties:
    arrival), so late records and several partitions don't break a session; a
    reading *rises* when its value exceeds the previous one.  A session is a run
    of consecutive rising readings together with the reading just before it (the
    low point): it reports where and when it started and ended, the values there,
    the charge gained and the number of rises.  The run is found with a running
    count of non-rising readings (in buckets of time, so a vehicle's whole
    history never meets in one task), and start and end are picked with
    ``min_by`` / ``max_by``, combined map-side.
    """
    ties = [*TIME_TIES, "pos"]
    rows = in_time_order(charges)
    n = neighbor_in_order(rows, SERIES, ["value"], tiebreak=ties, chunk_offsets=bucket_us, drop_copies=True)
    rising = F.col("neighbor").isNotNull() & (F.col("value") > F.col("neighbor.value"))
    flagged = n.select(*rows.columns, rising.alias("rising"),
                       F.when(rising, 0).otherwise(1).alias("_starts"))
    runs = prefix_aggregate(flagged, SERIES, "_starts", "run", how="sum", tiebreak=ties, chunk_offsets=bucket_us)
    at = F.struct("src_offset", *ties)
    point = F.struct(*TIME_TIES, "record_ts", "value")
    sessions = (runs.groupBy(*SERIES, "run")
                .agg(F.min_by(point, at).alias("s"), F.max_by(point, at).alias("e"),
                     F.count(F.when(F.col("rising"), 1)).alias("n_rises"))
                .where(F.col("n_rises") > 0))
    return sessions.select(
        *SERIES,
        F.col("s.at_partition").alias("start_partition"), F.col("s.at_offset").alias("start_offset"),
        F.col("s.record_ts").alias("start_ts"), F.col("e.record_ts").alias("end_ts"),
        F.col("s.value").alias("start_value"), F.col("e.value").alias("end_value"),
        (F.col("e.value") - F.col("s.value")).alias("gain"), "n_rises")


def active_vehicles_per_minute(frames: DataFrame) -> DataFrame:
    """Distinct vehicles with tracked readings per minute of record time."""
    rows = _bucketed(frames, MINUTE_MS, "window_start_ms")
    return (rows.select("window_start_ms", "vehicle_id").distinct()
            .groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("n_vehicles")))


# Reference SQL (DuckDB) -----------------------------------------------------

def _with(body: str) -> str:
    return "WITH " + DECODED_READINGS_CTE + "," + TRACKED_CTE + "\n" + body


# Usable tracked readings with their minute, hour and day of record time.
TRACKED_CTE = """
tracked AS (
    SELECT *, epoch_ms(record_ts) AS rec_ms,
           epoch_ms(record_ts) - (epoch_ms(record_ts) % 60000) AS window_start_ms,
           epoch_ms(record_ts) - (epoch_ms(record_ts) % 3600000) AS hour_start_ms
    FROM readings
    WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC', 'BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE')
      AND vehicle_id IS NOT NULL AND value IS NOT NULL
)
"""

METRIC_READINGS_SQL = _with("""
SELECT src_partition, src_offset, record_ts, pos, vehicle_id, metric_code, value FROM tracked
""")

METRIC_WINDOW_SUMS_SQL = _with("""
SELECT vehicle_id, metric_code, window_start_ms, sum(value) AS total FROM tracked GROUP BY ALL
""")

METRIC_WINDOW_UPDATES_SQL = _with("""
SELECT src_partition, src_offset, pos, vehicle_id, metric_code, window_start_ms,
       sum(value) OVER (PARTITION BY vehicle_id, metric_code, window_start_ms
                        ORDER BY src_partition, src_offset, pos
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM tracked
""")

SOC_WINDOW_SUMS_SQL = _with("""
SELECT r.vehicle_id, epoch_ms(r.record_ts) - (epoch_ms(r.record_ts) % 60000) AS window_start_ms,
       sum(r.value) AS total
FROM readings r
JOIN (SELECT src_partition, src_offset, min(pos) AS p FROM readings
      WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC') GROUP BY ALL) f
  ON r.src_partition = f.src_partition AND r.src_offset = f.src_offset AND r.pos = f.p
WHERE r.vehicle_id IS NOT NULL AND r.value IS NOT NULL
GROUP BY ALL
""")

SERIES_HOURLY_SUMS_SQL = _with("""
SELECT vehicle_id, metric_code, hour_start_ms, sum(value) AS total FROM tracked GROUP BY ALL
""")

SERIES_DAILY_SUMS_SQL = _with("""
SELECT vehicle_id, metric_code, (record_ts AT TIME ZONE 'UTC')::DATE AS day,
       sum(value) AS total, count(*) AS n_readings
FROM tracked GROUP BY ALL
""")

WINDOW_SUMS_BY_READING_TIME_SQL = _with("""
SELECT vehicle_id, metric_code, reading_ms - ((reading_ms % 60000 + 60000) % 60000) AS window_start_ms,
       sum(value) AS total
FROM tracked WHERE reading_ms IS NOT NULL GROUP BY ALL
""")

LATEST_CHARGE_SQL = _with("""
SELECT vehicle_id, arg_max(metric_code, (src_partition, src_offset, pos)) AS metric_code,
       arg_max(value, (src_partition, src_offset, pos)) AS value,
       arg_max(record_ts, (src_partition, src_offset, pos)) AS record_ts,
       arg_max(reading_ms, (src_partition, src_offset, pos)) AS reading_ms
FROM tracked WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC') GROUP BY vehicle_id
""")

LATEST_MILEAGE_SQL = _with("""
SELECT vehicle_id, arg_max(metric_code, (src_partition, src_offset, pos)) AS metric_code,
       arg_max(value, (src_partition, src_offset, pos)) AS value,
       arg_max(record_ts, (src_partition, src_offset, pos)) AS record_ts,
       arg_max(reading_ms, (src_partition, src_offset, pos)) AS reading_ms
FROM tracked WHERE metric_code IN ('BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE') GROUP BY vehicle_id
""")

ACTIVE_VEHICLES_PER_MINUTE_SQL = _with("""
SELECT window_start_ms, count(DISTINCT vehicle_id) AS n_vehicles FROM tracked GROUP BY ALL
""")

METRIC_WINDOW_SUMS_LATE_SQL = _with(""", late AS (
    SELECT src_partition, src_offset FROM (
        SELECT *, max(epoch_ms(record_ts)) OVER (PARTITION BY src_partition ORDER BY src_offset
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM (SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, record_ts
              FROM telemetry_frames))
    WHERE epoch_ms(record_ts) < prior_max - 86400000
)
SELECT vehicle_id, metric_code, window_start_ms, sum(value) AS total
FROM tracked ANTI JOIN late USING (src_partition, src_offset) GROUP BY ALL
""")

DAILY_DISTANCE_SQL = _with("""
SELECT vehicle_id, metric_code, (record_ts AT TIME ZONE 'UTC')::DATE AS day,
       min(value) AS first_value, max(value) AS last_value, max(value) - min(value) AS distance
FROM tracked
WHERE metric_code IN ('BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE') AND value > 0 AND value <= 999999.9
GROUP BY ALL
""")

CHARGE_SESSIONS_SQL = _with(""",
ordered AS (
    SELECT *, lag(value) OVER w AS prev FROM tracked
    WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC') AND record_ts IS NOT NULL AND value BETWEEN 0 AND 100
    WINDOW w AS (PARTITION BY vehicle_id, metric_code ORDER BY record_ts, src_partition, src_offset, pos)
),
flagged AS (
    SELECT *, (prev IS NOT NULL AND value > prev) AS rising,
           sum(CASE WHEN prev IS NOT NULL AND value > prev THEN 0 ELSE 1 END)
               OVER (PARTITION BY vehicle_id, metric_code ORDER BY record_ts, src_partition, src_offset, pos) AS run
    FROM ordered
)
SELECT vehicle_id, metric_code,
       arg_min(src_partition, (record_ts, src_partition, src_offset, pos)) AS start_partition,
       arg_min(src_offset, (record_ts, src_partition, src_offset, pos)) AS start_offset,
       arg_min(record_ts, (record_ts, src_partition, src_offset, pos)) AS start_ts,
       arg_max(record_ts, (record_ts, src_partition, src_offset, pos)) AS end_ts,
       arg_min(value, (record_ts, src_partition, src_offset, pos)) AS start_value,
       arg_max(value, (record_ts, src_partition, src_offset, pos)) AS end_value,
       arg_max(value, (record_ts, src_partition, src_offset, pos))
           - arg_min(value, (record_ts, src_partition, src_offset, pos)) AS gain,
       count(*) FILTER (WHERE rising) AS n_rises
FROM flagged GROUP BY vehicle_id, metric_code, run HAVING count(*) FILTER (WHERE rising) > 0
""")
