"""Input-quality reports on the telemetry topic.

Redelivery, offset gaps, late records, key/vehicle disagreement and code
profiles.  Per-partition ordered work (gaps, lateness) goes through the
chunked helpers of :mod:`fleetflow.plans.ordered`, since one topic partition
holds a large share of all records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.config import DAY_MS, DEFAULT_CHUNK_OFFSETS, IGNITION_CODE, VEHICLE_STATE_CODE
from fleetflow.functions.timefn import epoch_ms
from fleetflow.operators.frames import (
    DECODED_READINGS_CTE, FRAME_COLS, FRAME_KEY, FRAME_REJECTS_SQL, decode, explode_readings,
    frame_rejects, generate,
)
from fleetflow.plans.ordered import neighbor_in_order, prefix_aggregate, previous_in_time


def per_frame(decoded: DataFrame, **facts: Column) -> DataFrame:
    """One row per usable frame with ``facts`` computed from its readings (copies kept).

    The row is produced by a generator, so filters on the facts run after it
    and never re-run the payload parser.
    """
    row = F.struct(*[F.col(c) for c in (*FRAME_COLS, "key")], *[v.alias(k) for k, v in facts.items()])
    return generate(decoded, [], F.when(F.col("readings").isNotNull(), F.array(row)), marker="src_partition")


def _vehicles(readings: Column) -> Column:
    ids = F.transform(readings, lambda r: r["vehicle_id"])
    return F.array_distinct(F.filter(ids, lambda v: v.isNotNull()))


def _frames_once(frames: DataFrame, narrow: Callable[[Column], Column]) -> DataFrame:
    """Each frame's key and time, and its readings as ``narrow`` gives them.

    Copies are dropped here, while a frame is still one row, not one per reading.
    """
    return decode(frames).select(*FRAME_COLS, F.transform("readings", narrow).alias("readings")).distinct()


def reject_counts(frames: DataFrame) -> DataFrame:
    """Quarantined frames and readings per partition and reason."""
    return frame_rejects(frames).groupBy("src_partition", "reason").agg(F.count(F.lit(1)).alias("n_rejects"))


def redelivered_records(frames: DataFrame) -> DataFrame:
    """Partition offsets delivered more than once, with the number of copies."""
    return (frames.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def offset_gaps(frames: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Runs of offsets missing between consecutive delivered records of each partition."""
    offsets = frames.select(*FRAME_KEY)
    n = neighbor_in_order(offsets, ["src_partition"], ["src_offset"], chunk_offsets=chunk_offsets,
                          drop_copies=True)
    prev = F.col("neighbor.src_offset")
    return (n.where(F.col("neighbor").isNotNull() & (F.col("src_offset") > prev + 1))
            .select("src_partition", (prev + 1).alias("first_missing"),
                    (F.col("src_offset") - 1).alias("last_missing"),
                    (F.col("src_offset") - prev - 1).alias("n_missing")))


def late_frames(frames: DataFrame, lateness_ms: int = DAY_MS,
                chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Records whose record time is more than ``lateness_ms`` behind what their partition already delivered."""
    rows = frames.select(*FRAME_KEY, "record_ts", epoch_ms(F.col("record_ts")).alias("_ms"))
    out = prefix_aggregate(rows, ["src_partition"], "_ms", "_prior_max", how="max", inclusive=False,
                           chunk_offsets=chunk_offsets, drop_copies=True)
    prior = F.col("_prior_max")
    return (out.where(prior.isNotNull() & (F.col("_ms") < prior - F.lit(lateness_ms)))
            .select(*FRAME_KEY, "record_ts", (prior - F.col("_ms")).alias("behind_ms")))


def key_vehicle_mismatch(frames: DataFrame) -> DataFrame:
    """Frames whose record key differs from a vehicle named inside the payload."""
    r = F.col("readings")
    facts = per_frame(decode(frames),
                      n_vehicles=F.size(_vehicles(r)).cast("long"),
                      mismatch=F.exists(r, lambda x: x["vehicle_id"].isNotNull() & (x["vehicle_id"] != F.col("key"))))
    return (facts.where(F.col("key").isNotNull() & F.col("mismatch"))
            .select(*FRAME_KEY, "key", "n_vehicles").distinct())


def mixed_vehicle_frames(frames: DataFrame) -> DataFrame:
    """Frames bundling readings of at least two vehicles."""
    r = F.col("readings")
    facts = per_frame(decode(frames), n_vehicles=F.size(_vehicles(r)).cast("long"),
                      n_readings=F.size(r).cast("long"))
    return (facts.where(F.col("n_vehicles") >= 2)
            .select(*FRAME_KEY, "n_vehicles", "n_readings").distinct())


def reading_counts_by_code(frames: DataFrame) -> DataFrame:
    """Per exact metric code (null included): readings, frames, vehicles, null values.

    Beside its readings, a frame gives one row per code it contains, so that plain
    sums by code and vehicle count frames too; only those sums are shuffled again.
    """
    once = _frames_once(frames, lambda r: F.struct(r["metric_code"], r["vehicle_id"], r["value"].isNull().alias("is_null"), F.lit(False).alias("is_frame")))
    codes = F.array_distinct(F.transform("readings", lambda r: r["metric_code"]))
    # A frame's own row has no vehicle, so it adds no vehicle to its code.
    contained = F.transform(codes, lambda c: F.struct(
        c.alias("metric_code"), F.lit(None).cast("string").alias("vehicle_id"), F.lit(False).alias("is_null"), F.lit(True).alias("is_frame")))
    rows = generate(once, [], F.concat("readings", contained), marker="is_frame")
    per_vehicle = rows.groupBy("metric_code", "vehicle_id").agg(
        F.count_if(~F.col("is_frame")).alias("_n"), F.count_if("is_frame").alias("_frames"), F.count_if("is_null").alias("_nulls"))
    return per_vehicle.groupBy("metric_code").agg(
        F.sum("_n").alias("n_readings"), F.sum("_frames").alias("n_frames"), F.count("vehicle_id").alias("n_vehicles"),
        F.sum("_nulls").alias("n_null_value"))


def vehicle_protocols(frames: DataFrame) -> DataFrame:
    """Per vehicle: vehicle-state readings, ignition readings and all readings."""
    once = _frames_once(frames, lambda r: F.struct(r["vehicle_id"], r["metric_code"]))
    rows = generate(once, [], F.col("readings"), marker="vehicle_id")
    code = F.col("metric_code")
    return rows.groupBy("vehicle_id").agg(
        F.count(F.when(code == VEHICLE_STATE_CODE, 1)).alias("n_gb"),
        F.count(F.when(code == IGNITION_CODE, 1)).alias("n_acc"),
        F.count(F.lit(1)).alias("n_readings"))


def fleet_reporting_gaps(frames: DataFrame, gap_ms: int = 600_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per vehicle, silences longer than ``gap_ms`` between consecutive records in record time.

    A record counts for every vehicle named in its usable payload.  Records
    of a vehicle are ordered by record time (ties by arrival); one row per gap:
    the record times around it and its length.  Tells silent vehicles (no
    data at all) from vehicles that report being offline.
    """
    per_vehicle = (explode_readings(decode(frames), lambda r: r["vehicle_id"].isNotNull())
                   .select("vehicle_id", *FRAME_KEY, epoch_ms(F.col("record_ts")).alias("record_ms"))
                   .distinct())
    n = previous_in_time(per_vehicle, ["vehicle_id"], "record_ms", bucket_ms=bucket_ms, tiebreak=FRAME_KEY)
    gap = F.col("record_ms") - F.col("previous_ms")
    return (n.where(F.col("previous_ms").isNotNull() & (gap > F.lit(int(gap_ms))))
            .select("vehicle_id", F.timestamp_millis(F.col("previous_ms")).alias("silent_from"),
                    F.timestamp_millis(F.col("record_ms")).alias("silent_until"), gap.alias("gap_ms")))


# Reading timestamps below this many ms (early 1973) are taken to be seconds.
SECONDS_LIKE_BELOW_MS = 100_000_000_000


def reading_clock_anomalies(frames: DataFrame, ahead_ms: int = DAY_MS) -> DataFrame:
    """Per vehicle: readings with a reading time, and how many of those are zero,
    look like seconds, or lie more than ``ahead_ms`` after their frame's record time.

    Spots devices whose clocks need fixing before reading-time windows are trusted.
    """
    once = _frames_once(frames, lambda r: F.struct(r["vehicle_id"], r["reading_ms"]))
    timed = F.filter("readings", lambda r: r["vehicle_id"].isNotNull() & r["reading_ms"].isNotNull())
    rows = generate(once, ["record_ts"], timed, marker="vehicle_id").withColumn("_rec", epoch_ms(F.col("record_ts")))
    ms = F.col("reading_ms")
    return rows.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.count(F.when(ms == 0, 1)).alias("n_zero"),
        F.count(F.when((ms != 0) & (F.abs(ms) < SECONDS_LIKE_BELOW_MS), 1)).alias("n_seconds_like"),
        F.count(F.when(ms > F.col("_rec") + F.lit(ahead_ms), 1)).alias("n_ahead"))


# Reference SQL (DuckDB) -----------------------------------------------------

def _with(body: str) -> str:
    return "WITH " + DECODED_READINGS_CTE + "\n" + body


REDELIVERED_RECORDS_SQL = """
SELECT src_partition, src_offset, count(*) AS copies FROM telemetry_frames
GROUP BY ALL HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
SELECT src_partition, prev + 1 AS first_missing, src_offset - 1 AS last_missing,
       src_offset - prev - 1 AS n_missing
FROM (SELECT src_partition, src_offset,
             lag(src_offset) OVER (PARTITION BY src_partition ORDER BY src_offset) AS prev
      FROM (SELECT DISTINCT src_partition, src_offset FROM telemetry_frames))
WHERE prev IS NOT NULL AND src_offset > prev + 1
"""

LATE_FRAMES_SQL = """
SELECT src_partition, src_offset, record_ts, prior_max - epoch_ms(record_ts) AS behind_ms
FROM (SELECT *, max(epoch_ms(record_ts)) OVER (PARTITION BY src_partition ORDER BY src_offset
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, record_ts
            FROM telemetry_frames))
WHERE epoch_ms(record_ts) < prior_max - 86400000
"""

KEY_VEHICLE_MISMATCH_SQL = _with("""
SELECT f.src_partition, f.src_offset, f.key, count(DISTINCT r.vehicle_id) AS n_vehicles
FROM frame_status f JOIN readings r USING (src_partition, src_offset)
WHERE f.frame_error IS NULL AND f.key IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (WHERE r.vehicle_id IS NOT NULL AND r.vehicle_id <> f.key) > 0
""")

MIXED_VEHICLE_FRAMES_SQL = _with("""
SELECT src_partition, src_offset, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_readings
FROM readings GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 2
""")

READING_COUNTS_BY_CODE_SQL = _with("""
SELECT metric_code, count(*) AS n_readings, count(DISTINCT (src_partition, src_offset)) AS n_frames,
       count(DISTINCT vehicle_id) AS n_vehicles, count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM readings GROUP BY metric_code
""")

VEHICLE_PROTOCOLS_SQL = _with("""
SELECT vehicle_id, count(*) FILTER (WHERE metric_code = 'GB_VEH_STATUS') AS n_gb,
       count(*) FILTER (WHERE metric_code = 'BUS_ACC_STATUS') AS n_acc, count(*) AS n_readings
FROM readings WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
""")

REJECT_COUNTS_SQL = ("SELECT src_partition, reason, count(*) AS n_rejects FROM (" + FRAME_REJECTS_SQL
                     + ") GROUP BY ALL")

READING_CLOCK_ANOMALIES_SQL = _with("""
SELECT vehicle_id, count(*) AS n_timed, count(*) FILTER (WHERE reading_ms = 0) AS n_zero,
       count(*) FILTER (WHERE reading_ms <> 0 AND abs(reading_ms) < 100000000000) AS n_seconds_like,
       count(*) FILTER (WHERE reading_ms > epoch_ms(record_ts) + 86400000) AS n_ahead
FROM readings WHERE vehicle_id IS NOT NULL AND reading_ms IS NOT NULL GROUP BY vehicle_id
""")

FLEET_REPORTING_GAPS_SQL = _with("""
SELECT vehicle_id, make_timestamp(prev * 1000) AS silent_from, make_timestamp(rec_ms * 1000) AS silent_until,
       rec_ms - prev AS gap_ms
FROM (SELECT vehicle_id, rec_ms,
             lag(rec_ms) OVER (PARTITION BY vehicle_id ORDER BY rec_ms, src_partition, src_offset) AS prev
      FROM (SELECT DISTINCT vehicle_id, src_partition, src_offset, epoch_ms(record_ts) AS rec_ms
            FROM readings WHERE vehicle_id IS NOT NULL))
WHERE prev IS NOT NULL AND rec_ms - prev > 600000
""")
