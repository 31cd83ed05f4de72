"""Persisted state of earlier runs: the status store and the minute-sum changelog.

The status store maps a vehicle id to its last accepted status as JSON
``{"vehicleId", "accStatus", "timestamp"}``; an entry is readable when it is a
UTF-8 JSON object with an integer ``accStatus``.  The minute-sum changelog
holds running sums keyed by the binary windowed key (UTF-8 ``vehicle:code``
then the window start as 8 big-endian bytes); the latest update of a key wins
and a null value deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.config import DEFAULT_CHUNK_OFFSETS
from fleetflow.functions.codec import decode_windowed_key, parse_number_text, parse_state, status_message
from fleetflow.operators.frames import DECODED_READINGS_CTE, FRAME_KEY, decode
from fleetflow.operators.metrics import TRACKED_CTE, metric_window_sums
from fleetflow.operators.status import STATUS_COLS, STATUS_ROWS_CTE, accepted_statuses, latest_from_statuses
from fleetflow.plans.ordered import neighbor_in_order

WINDOW_KEY = ["vehicle_id", "metric_code", "window_start_ms"]

# Status store ---------------------------------------------------------------


def readable_store(store: DataFrame) -> DataFrame:
    """Readable entries as ``vehicle_id, status, reading_ms``."""
    parsed = store.select("vehicle_id", parse_state(F.col("state")).alias("_s"))
    return parsed.where(F.col("_s").isNotNull()).select(
        "vehicle_id", F.col("_s.accStatus").alias("status"), F.col("_s.timestamp").alias("reading_ms"))


def status_store_rejects(store: DataFrame) -> DataFrame:
    """Entries that cannot be read back, with the size of their state in bytes."""
    parsed = store.select("vehicle_id", F.octet_length("state").cast("int").alias("state_bytes"),
                          parse_state(F.col("state")).alias("_s"))
    return parsed.where(F.col("_s").isNull()).select("vehicle_id", "state_bytes")


def status_changes_after_store(store: DataFrame, frames: DataFrame,
                               chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Status changes of new frames, starting from the states a previous run stored."""
    return changes_after_store(store, accepted_statuses(decode(frames)), chunk_offsets)


def changes_after_store(store: DataFrame, statuses: DataFrame,
                        chunk_offsets: int = DEFAULT_CHUNK_OFFSETS, tasks: int | None = None) -> DataFrame:
    """Changes of accepted ``statuses`` (``STATUS_COLS``, copies allowed) after the stored states.

    A vehicle's first new status is compared with its readable stored status;
    vehicles without a readable entry start fresh.  Only first statuses (one
    per vehicle) meet the store, so the join is as small as the fleet.  ``tasks``
    share the statuses, as in :func:`neighbor_in_order`.
    """
    statuses = statuses.select(*STATUS_COLS)
    n = neighbor_in_order(statuses, ["vehicle_id"], ["status"], chunk_offsets=chunk_offsets,
                          drop_copies=True, tasks=tasks)
    later = n.where(F.col("neighbor").isNotNull() & (F.col("neighbor.status") != F.col("status")))
    prior = readable_store(store).select("vehicle_id", F.col("status").alias("_stored"))
    first = (n.where(F.col("neighbor").isNull()).join(prior, "vehicle_id", "left")
             .where(F.col("_stored").isNull() | (F.col("_stored") != F.col("status"))))
    return later.select(*STATUS_COLS).unionByName(first.select(*STATUS_COLS))


def merge_latest_status(store_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest-status table after an upsert: reported vehicles from ``latest``, others kept.

    Both inputs are ``vehicle_id, status, reading_ms``.  One grouped shuffle,
    no join: each vehicle keeps the row of the higher-priority side.
    """
    both = (latest.select("vehicle_id", "status", "reading_ms", F.lit(1).alias("_prio"))
            .unionByName(store_rows.select("vehicle_id", "status", "reading_ms", F.lit(0).alias("_prio"))))
    return (both.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("status", "reading_ms"), "_prio").alias("_r"))
            .select("vehicle_id", "_r.status", "_r.reading_ms"))


def latest_status_upsert(store: DataFrame, frames: DataFrame) -> DataFrame:
    """Persisted latest-status table merged with the newest reports."""
    latest = latest_from_statuses(accepted_statuses(decode(frames)))
    return merge_latest_status(readable_store(store), latest)


def store_entries(latest: DataFrame) -> DataFrame:
    """Latest-status rows in the store's own format: vehicle id and JSON state bytes."""
    return latest.select("vehicle_id", F.encode(status_message(F.col("vehicle_id"), F.col("status"),
                                                               F.col("reading_ms")), "UTF-8").alias("state"))


def write_back_store(store: DataFrame, frames: DataFrame) -> DataFrame:
    """New store content: reporting vehicles' last status; other entries kept byte for byte."""
    return store_after(store, latest_from_statuses(accepted_statuses(decode(frames))))


def store_after(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Store content after ``latest`` (``vehicle_id, status, reading_ms``) is written into it."""
    fresh = store_entries(latest)
    kept = store.join(latest.select("vehicle_id"), "vehicle_id", "left_anti")
    return fresh.unionByName(kept.select("vehicle_id", "state"))


def retired_vehicles(store: DataFrame, frames: DataFrame) -> DataFrame:
    """Readable store entries of vehicles that send no accepted status in ``frames``.

    An anti-join of two per-vehicle tables (store entries and reporting
    vehicles), both sized by the fleet, not by the telemetry.
    """
    reporting = accepted_statuses(decode(frames)).select("vehicle_id").distinct()
    return readable_store(store).join(reporting, "vehicle_id", "left_anti")


# Minute-sum changelog -------------------------------------------------------


def decode_stat_log(log: DataFrame) -> DataFrame:
    """Changelog records with decoded key (null if undecodable) and parsed value."""
    return log.select(*FRAME_KEY, "record_ts", decode_windowed_key(F.col("key")).alias("series"),
                      F.col("value").isNull().alias("deleted"),
                      parse_number_text(F.col("value")).alias("total"))


def stat_log_rejects(log: DataFrame) -> DataFrame:
    """Records whose key or non-null value cannot be decoded."""
    d = decode_stat_log(log)
    reason = (F.when(F.col("series").isNull(), F.lit("bad_key"))
              .when(~F.col("deleted") & F.col("total").isNull(), F.lit("bad_value")))
    return d.select(*FRAME_KEY, reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


SUMS_STATE_COLS = [*WINDOW_KEY, "total", "deleted", "src_partition", "src_offset"]


def sums_state_upsert(log: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Sums-table state after applying changelog records: one row per key with its winning update.

    Rows are ``SUMS_STATE_COLS``; a deletion stays as a tombstone (``deleted``)
    with its log position, so replaying older records can never bring a
    deleted key back and replaying the same log changes nothing.  ``prior`` is
    an earlier state to upsert into.  ``max_by`` over log position is
    combined map-side and ignores copies.
    """
    d = decode_stat_log(log).where(F.col("series").isNotNull()).select(
        F.col("series.vehicle_id").alias("vehicle_id"), F.col("series.metric_code").alias("metric_code"),
        F.col("series.window_start_ms").alias("window_start_ms"), "total", "deleted", *FRAME_KEY)
    if prior is not None:
        d = d.unionByName(prior.select(*SUMS_STATE_COLS))
    last = F.max_by(F.struct("total", "deleted", *FRAME_KEY), F.struct(*FRAME_KEY))
    return d.groupBy(*WINDOW_KEY).agg(last.alias("_last")).select(*WINDOW_KEY, "_last.*")


def live_sums(state: DataFrame) -> DataFrame:
    """The sums a state holds: tombstones removed."""
    return state.where(~F.col("deleted")).select(*WINDOW_KEY, "total")


def stat_minute_materialize(log: DataFrame) -> DataFrame:
    """Current sum of every series and window: latest update per key, deletions removed."""
    return live_sums(sums_state_upsert(log))


def add_window_sums(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Prior totals plus new sums per series and window (0 where absent; NaN stays NaN)."""
    both = prior.select(*WINDOW_KEY, "total").unionByName(new.select(*WINDOW_KEY, "total"))
    return both.groupBy(*WINDOW_KEY).agg(F.sum("total").alias("total"))


def minute_sums_resume(log: DataFrame, frames: DataFrame) -> DataFrame:
    """Resume the minute sums from the changelog an earlier run left."""
    return add_window_sums(stat_minute_materialize(log), metric_window_sums(frames))


# Reference SQL (DuckDB) -----------------------------------------------------

_STORE_CTE = r"""
store AS (
    SELECT vehicle_id, state, try(decode(state)) AS txt FROM status_store
),
store_parsed AS (
    SELECT vehicle_id, state,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     AND json_type(txt, '$.accStatus') IN ('BIGINT', 'UBIGINT')
                THEN (txt ->> '$.accStatus')::INTEGER END AS status,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     AND json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(txt ->> '$.timestamp' AS BIGINT) END AS reading_ms
    FROM store
)
"""

STATUS_STORE_REJECTS_SQL = "WITH " + _STORE_CTE + """
SELECT vehicle_id, octet_length(state)::INTEGER AS state_bytes FROM store_parsed WHERE status IS NULL
"""

_LOG_CTE = r"""
log AS (
    SELECT DISTINCT ON (src_partition, src_offset) * FROM stat_minute_log
),
log_text AS (
    SELECT *, octet_length(key) AS n,
           CASE WHEN octet_length(key) >= 9 THEN try(decode(key[1:octet_length(key) - 8])) END AS series_text
    FROM log
),
log_decoded AS (
    SELECT src_partition, src_offset, value,
           CASE WHEN contains(series_text, ':') THEN series_text END AS st,
           CASE WHEN contains(series_text, ':') THEN
                ('0x' || hex(key[n - 7:n]))::UBIGINT::BIGINT END AS window_start_raw
    FROM log_text
)
"""

STAT_LOG_REJECTS_SQL = "WITH " + _LOG_CTE + r"""
SELECT src_partition, src_offset,
       CASE WHEN st IS NULL THEN 'bad_key' ELSE 'bad_value' END AS reason
FROM log_decoded
WHERE st IS NULL
   OR (value IS NOT NULL AND NOT regexp_full_match(decode(value), '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)'))
"""

_MATERIALIZED_CTE = """
log_latest AS (
    SELECT st, window_start_raw, arg_max({'v': value}, (src_partition, src_offset)).v AS v
    FROM log_decoded WHERE st IS NOT NULL GROUP BY ALL
),
materialized AS (
    SELECT st[1:length(st) - length(string_split(st, ':')[-1]) - 1] AS vehicle_id,
           string_split(st, ':')[-1] AS metric_code, window_start_raw AS window_start_ms,
           try_cast(decode(v) AS DOUBLE) AS total
    FROM log_latest WHERE v IS NOT NULL
)
"""

STAT_MINUTE_MATERIALIZE_SQL = "WITH " + _LOG_CTE + "," + _MATERIALIZED_CTE + "SELECT * FROM materialized"


def _status_sql(body: str) -> str:
    return "WITH " + DECODED_READINGS_CTE + "," + STATUS_ROWS_CTE + "," + _STORE_CTE + body


STATUS_RESTART_FROM_STORE_SQL = _status_sql("""
SELECT f.src_partition, f.src_offset, f.vehicle_id, f.status, f.reading_ms
FROM flagged f LEFT JOIN (SELECT * FROM store_parsed WHERE status IS NOT NULL) s ON f.vehicle_id = s.vehicle_id
WHERE (f.rn = 1 AND (s.status IS NULL OR s.status <> f.status)) OR (f.rn > 1 AND f.status <> f.prev_status)
""")

LATEST_STATUS_UPSERT_SQL = _status_sql(""",
latest AS (
    SELECT vehicle_id, arg_max({'s': status, 'r': reading_ms}, (src_partition, src_offset)) AS last
    FROM normalized GROUP BY vehicle_id
)
SELECT vehicle_id, last.s AS status, last.r AS reading_ms FROM latest
UNION ALL
SELECT vehicle_id, status, reading_ms FROM store_parsed
WHERE status IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM latest)
""")

FLEET_STATUS_LOOKUP_SQL = LATEST_STATUS_UPSERT_SQL


def _resume_sql() -> str:
    return ("WITH " + DECODED_READINGS_CTE + "," + TRACKED_CTE + "," + _LOG_CTE + "," + _MATERIALIZED_CTE + """
SELECT vehicle_id, metric_code, window_start_ms, sum(total) AS total FROM (
    SELECT vehicle_id, metric_code, window_start_ms, total FROM materialized
    UNION ALL
    SELECT vehicle_id, metric_code, window_start_ms, value AS total FROM tracked
) GROUP BY ALL
""")


MINUTE_SUMS_RESUME_SQL = _resume_sql()

RETIRED_VEHICLES_SQL = _status_sql("""
SELECT vehicle_id, status, reading_ms FROM store_parsed
WHERE status IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM normalized)
""")
