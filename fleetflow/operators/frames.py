"""Frame decoding: payload JSON to typed readings, plus the rejects table.

Every operator here accepts telemetry frames as delivered (redelivered copies
included) and drops copies itself, as late as possible: after the payload has
been decoded and narrowed to the few columns the result needs, so the
de-duplication shuffle carries small typed rows instead of whole payloads.

The payload is parsed once per frame.  Everything derived from the parsed
list is computed in one projection and turned into rows by an *outer*
generator whose empty rows are dropped afterwards: filters then sit above the
generator and cannot be pushed back onto the JSON parser to re-run it (the
optimizer infers such a filter for a plain ``inline``).

Redelivered copies agree in every column, so dropping them is a ``distinct``
over the narrow result: a hash aggregate that reuses the partitioning by
record when the reader spread the input that way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.config import STATUS_CODES, TRACKED_CODES
from fleetflow.functions.codec import (
    NULL_VALUE, NULL_VEHICLE, bind, frame_error, parse_payload, readings_array,
)

FRAME_COLS = ("src_partition", "src_offset", "record_ts")
READING_COLS = ("pos", "vehicle_id", "metric_code", "value", "reading_ms")
FRAME_KEY = ["src_partition", "src_offset"]
READING_KEY = ["src_partition", "src_offset", "pos"]


def decode(frames: DataFrame) -> DataFrame:
    """One row per delivered frame: key, position, ``frame_error`` and ``readings``.

    ``readings`` is ``array<struct<pos, vehicle_id, metric_code, value,
    reading_ms>>``, null when the frame is unusable; ``frame_error`` then says
    why (``undecodable`` or ``null_reading``).
    """
    parsed = frames.select("key", *FRAME_COLS, parse_payload(F.col("payload")).alias("_parsed"))
    p = F.col("_parsed")
    return parsed.select("key", *FRAME_COLS, frame_error(p).alias("frame_error"),
                         readings_array(p).alias("readings"))


def generate(decoded: DataFrame, keep_cols: Sequence[str], rows: Column, marker: str = "pos") -> DataFrame:
    """Rows of the struct array ``rows`` beside ``keep_cols``; frames with none give no row.

    ``marker`` is a field never null in a generated row.
    """
    return decoded.select(*keep_cols, F.inline_outer(rows)).where(F.col(marker).isNotNull())


def explode_readings(decoded: DataFrame, keep: Callable[[Column], Column] | None = None,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Readings of usable frames as rows (copies kept), optionally only those passing ``keep``.

    ``keep`` is applied inside the array before rows are generated, so frames
    with hundreds of readings only emit the few a job needs.
    """
    arr = F.col("readings") if keep is None else F.filter("readings", keep)
    return generate(decoded, [*FRAME_COLS, *extra], arr)


def first_matching(decoded: DataFrame, codes: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Per usable frame, the first reading in list order whose code is in ``codes`` (copies kept)."""
    codes = list(codes)
    first = F.slice(F.filter("readings", lambda r: r["metric_code"].isin(codes)), 1, 1)
    return generate(decoded, [*FRAME_COLS, *extra], first)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Every reading of every usable frame, one row per ``(src_partition, src_offset, pos)``."""
    return explode_readings(decode(frames)).select(*FRAME_COLS, *READING_COLS).distinct()


def first_reading_by_codes(frames: DataFrame, codes: Sequence[str] = STATUS_CODES) -> DataFrame:
    """Per frame, the first reading whose code is in ``codes``; the order of ``codes`` gives no priority."""
    return first_matching(decode(frames), codes).select("src_partition", "src_offset", *READING_COLS).distinct()


def first_reading_by_code(frames: DataFrame, code: str = "BMS_SOC") -> DataFrame:
    """Per frame, the first reading with exactly ``code``."""
    return first_reading_by_codes(frames, [code])


def readings_by_codes(frames: DataFrame, codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """All readings whose code is in ``codes``, repeats within a frame included."""
    codes = list(codes)
    return (explode_readings(decode(frames), lambda r: r["metric_code"].isin(codes))
            .select("src_partition", "src_offset", *READING_COLS).distinct())


def _reject_array(status_codes: Sequence[str], tracked_codes: Sequence[str]) -> Column:
    """Per frame, ``array<struct<pos, reason>>`` of its rejects."""
    status_codes, tracked_codes = list(status_codes), list(tracked_codes)
    # Few readings lack anything, so only among those is the status reading looked up.
    lacking = F.filter("readings", lambda r: (r["vehicle_id"].isNull() | r["value"].isNull())
                       & r["metric_code"].isin(*status_codes, *tracked_codes))
    status = F.get(F.filter("readings", lambda r: r["metric_code"].isin(status_codes)), 0)["pos"]
    used = F.when(F.size(lacking) > 0, bind(status, lambda pos: F.filter(
        lacking, lambda r: r["metric_code"].isin(tracked_codes) | (r["pos"] == pos))))
    bad = F.transform(
        used,
        lambda r: F.struct(r["pos"].alias("pos"),
                           F.when(r["vehicle_id"].isNull(), F.lit(NULL_VEHICLE))
                            .otherwise(F.lit(NULL_VALUE)).alias("reason")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.col("frame_error").alias("reason")))
    # Rejects are the frames' own rows, so ``reason`` (never null in a reject) marks generated rows.
    return F.when(F.col("frame_error").isNotNull(), whole).otherwise(bad)


def frame_rejects(frames: DataFrame, status_codes: Sequence[str] = STATUS_CODES,
                  tracked_codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """Quarantine: unusable frames (pos null) and used readings lacking vehicle or value.

    Used readings are a frame's status reading (its first reading with a
    status code) and every reading with a tracked code; other readings are
    never rejected.
    """
    return (generate(decode(frames), ["src_partition", "src_offset"],
                     _reject_array(status_codes, tracked_codes), marker="reason")
            .select("src_partition", "src_offset", "pos", "reason").distinct())


# Reference SQL (DuckDB) -----------------------------------------------------
# The same results stated over flat rows with DuckDB's JSON functions, as an
# independent check of the Spark plans.  Tables are visible under their names.

# CTEs: unique frames, their parse outcome, and one row per reading of usable frames.
DECODED_READINGS_CTE = r"""
frames AS (
    SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, record_ts, key, payload
    FROM telemetry_frames
),
frame_text AS (
    SELECT src_partition, src_offset, record_ts, key,
           try(decode(CASE WHEN octet_length(payload) >= 3 AND payload[1:3] = '\xEF\xBB\xBF'::BLOB
                           THEN payload[4:] ELSE payload END)) AS txt
    FROM frames
),
frame_elems AS (
    SELECT src_partition, src_offset, record_ts, key,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN
                CASE json_type(txt) WHEN 'ARRAY' THEN from_json(txt, '["json"]')
                                    WHEN 'OBJECT' THEN [txt::JSON] END END AS els
    FROM frame_text
),
frame_status AS (
    SELECT *,
           CASE WHEN els IS NULL THEN 'undecodable'
                WHEN list_bool_or(list_transform(els, lambda e: e IS NOT NULL AND json_type(e) <> 'OBJECT'))
                     THEN 'undecodable'
                WHEN list_bool_or(list_transform(els, lambda e: e IS NULL)) THEN 'null_reading'
           END AS frame_error
    FROM frame_elems
),
readings AS (
    SELECT src_partition, src_offset, record_ts, key, (u.i - 1)::INTEGER AS pos,
           u.e ->> '$.vehicleId' AS vehicle_id,
           u.e ->> '$.metricCode' AS metric_code,
           CASE WHEN json_type(u.e, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN (u.e ->> '$.value')::DOUBLE END AS value,
           CASE WHEN json_type(u.e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(u.e ->> '$.timestamp' AS BIGINT) END AS reading_ms
    FROM frame_status, unnest(els) WITH ORDINALITY AS u(e, i)
    WHERE frame_error IS NULL
),
status_pick AS (
    SELECT src_partition, src_offset, min(pos) AS status_pos
    FROM readings WHERE metric_code IN ('GB_VEH_STATUS', 'BUS_ACC_STATUS')
    GROUP BY src_partition, src_offset
)
"""

DECODE_FRAMES_SQL = "WITH " + DECODED_READINGS_CTE + """
SELECT src_partition, src_offset, record_ts, pos, vehicle_id, metric_code, value, reading_ms FROM readings
"""

FRAME_REJECTS_SQL = "WITH " + DECODED_READINGS_CTE + """
SELECT src_partition, src_offset, NULL::INTEGER AS pos, frame_error AS reason
FROM frame_status WHERE frame_error IS NOT NULL
UNION ALL
SELECT r.src_partition, r.src_offset, r.pos,
       CASE WHEN r.vehicle_id IS NULL THEN 'null_vehicle' ELSE 'null_value' END
FROM readings r LEFT JOIN status_pick s USING (src_partition, src_offset)
WHERE (r.metric_code IN ('BMS_SOC', 'GB_VEH_SOC', 'BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE')
       OR r.pos = s.status_pos)
  AND (r.vehicle_id IS NULL OR r.value IS NULL)
"""

FIRST_READING_BY_CODES_SQL = "WITH " + DECODED_READINGS_CTE + """
SELECT src_partition, src_offset, pos, vehicle_id, metric_code, value, reading_ms
FROM readings r JOIN status_pick s USING (src_partition, src_offset)
WHERE r.pos = s.status_pos
"""

FIRST_READING_BY_CODE_SQL = "WITH " + DECODED_READINGS_CTE + """,
pick AS (SELECT src_partition, src_offset, min(pos) AS p FROM readings WHERE metric_code = 'BMS_SOC'
         GROUP BY ALL)
SELECT src_partition, src_offset, pos, vehicle_id, metric_code, value, reading_ms
FROM readings r JOIN pick s USING (src_partition, src_offset)
WHERE r.pos = s.p
"""

READINGS_BY_CODES_SQL = "WITH " + DECODED_READINGS_CTE + """
SELECT src_partition, src_offset, pos, vehicle_id, metric_code, value, reading_ms
FROM readings
WHERE metric_code IN ('BMS_SOC', 'GB_VEH_SOC', 'BUS_TOTAL_MILEAGE', 'GB_VEH_TOTAL_MILEAGE')
"""

READ_FRAMES_SQL = """
SELECT DISTINCT ON (src_partition, src_offset) key, payload, src_partition, src_offset, record_ts
FROM telemetry_frames
"""
