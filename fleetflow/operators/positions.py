"""Where vehicles are: positions per frame, moves that are too fast to be true, and the routes of trips.

A vehicle's positions are ordered by record time, then partition and offset, in
stretches of time, so no vehicle's history lies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.config import HOUR_MS, STATUS_CODES
from fleetflow.functions.timefn import epoch_ms
from fleetflow.operators.frames import DECODED_READINGS_CTE, FRAME_COLS, FRAME_KEY, decode, generate
from fleetflow.operators.reports import TRIP_PLACES_CTE, place_in_trips
from fleetflow.operators.status import STATUS_ROWS_CTE, accepted, to_status
from fleetflow.plans.ordered import HOUR_US, TIME_TIES, in_time_order, neighbor_in_order

EARTH_RADIUS_KM = 6371.0088
POSITION = ["latitude", "longitude"]


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs of latitude and longitude in degrees."""
    def half_chord(name: str) -> Column:
        return F.pow(F.sin(F.radians(b[name] - a[name]) / 2), F.lit(2))

    square = half_chord("latitude") + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half_chord("longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(square > 1, 1.0).otherwise(square)))


def _with_positions(decoded: DataFrame, *more: Column) -> DataFrame:
    """Each frame's key and time, ``more``, and in ``found`` its vehicles with a latitude and longitude."""
    def gauge(code: str, limit: float) -> Column:
        return F.filter("readings", lambda r: (r["metric_code"] == code) & r["vehicle_id"].isNotNull() & r["value"].between(-limit, limit))

    def first(name: str, vehicle: Column) -> Column:
        return F.get(F.filter(name, lambda r: r["vehicle_id"] == vehicle), 0)["value"].alias(name)

    gauges = decoded.select(*FRAME_COLS, *more, gauge("LATITUDE", 90.0).alias("latitude"), gauge("LONGITUDE", 180.0).alias("longitude"))
    vehicles = F.array_distinct(F.transform("latitude", lambda r: r["vehicle_id"]))
    found = F.transform(vehicles, lambda v: F.struct(v.alias("vehicle_id"), *(first(name, v) for name in POSITION)))
    return gauges.select(*gauges.columns, F.filter(found, lambda p: p["longitude"].isNotNull()).alias("found"))


def positions(decoded: DataFrame) -> DataFrame:
    """The first possible latitude and longitude of each vehicle in each frame (copies kept).

    A vehicle that lacks one of them in a frame has no position there.
    """
    return generate(_with_positions(decoded), FRAME_COLS, F.col("found"), marker="vehicle_id")


def impossible_moves(frames: DataFrame, top_speed: float = 200.0, slack_km: float = 1.0, stretch_us: int = HOUR_US) -> DataFrame:
    """Positions further from the vehicle's previous one than ``top_speed`` (km/h) allows, and than ``slack_km``.

    They show vehicle ids in use twice, or faulty positions.  Each position is compared
    with the one just before it, whether that was listed or not.
    """
    placed = in_time_order(positions(decode(frames)))
    near = neighbor_in_order(placed, ["vehicle_id"], ["record_ts", *TIME_TIES, *POSITION], tiebreak=TIME_TIES, chunk_offsets=stretch_us, drop_copies=True)
    moves = near.where(F.col("neighbor").isNotNull()).select(
        F.col("at_partition").alias("src_partition"), F.col("at_offset").alias("src_offset"), "vehicle_id",
        F.col("neighbor.at_partition").alias("prev_partition"), F.col("neighbor.at_offset").alias("prev_offset"),
        (epoch_ms(F.col("record_ts")) - epoch_ms(F.col("neighbor.record_ts"))).alias("gap_ms"),
        distance_km(F.col("neighbor"), F.struct(*POSITION)).alias("km"))
    return moves.where((F.col("km") > slack_km) & (F.col("km") > top_speed * F.col("gap_ms") / HOUR_MS))


def route_rows(frames: DataFrame) -> DataFrame:
    """What :func:`points_on_trips` needs of ``frames``: positions and accepted statuses, from one pass over the payloads."""
    first = F.slice(F.filter("readings", lambda r: r["metric_code"].isin(*STATUS_CODES)), 1, 1)
    usable = F.filter(first, lambda r: accepted(r["metric_code"], r["vehicle_id"], r["value"]))

    def row(vehicle: Column, status: Column, *position: Column) -> Column:
        return F.struct(vehicle.alias("vehicle_id"), status.cast("int").alias("status"),
                        *(c.cast("double").alias(name) for c, name in zip(position, POSITION)))

    found = F.transform("found", lambda p: row(p["vehicle_id"], F.lit(None), *(p[c] for c in POSITION)))
    statuses = F.transform("statuses", lambda r: row(r["vehicle_id"], to_status(r["value"]), F.lit(None), F.lit(None)))
    both = _with_positions(decode(frames), usable.alias("statuses"))
    return generate(both, FRAME_COLS, F.concat(found, statuses), marker="vehicle_id").withColumn("pos", F.lit(0))


def route_points(frames: DataFrame, stretch_us: int = HOUR_US) -> DataFrame:
    """:func:`points_on_trips` of the positions and statuses in ``frames``."""
    return points_on_trips(route_rows(frames), stretch_us)


def points_on_trips(rows: DataFrame, stretch_us: int = HOUR_US) -> DataFrame:
    """Each position on a trip, with the trip's first frame and the position before on the same trip.

    Trips are those of :func:`fleetflow.operators.reports.trip_report`; a trip's first and
    last frame belong to it.  ``rows`` (see :func:`route_rows`) are read several times, so
    they should come from a table.
    """
    _, placed = place_in_trips(rows, stretch_us)
    trip = ["trip_partition", "trip_offset"]
    points = placed.select("src_partition", "src_offset", *TIME_TIES, "vehicle_id", *POSITION,
                           *(F.col(f"latest.{c}").alias(name) for c, name in zip(TIME_TIES, trip)))
    return neighbor_in_order(points, [*trip, "vehicle_id"], POSITION, tiebreak=TIME_TIES, chunk_offsets=stretch_us).select(
        *(F.col(name).alias(c) for name, c in zip(trip, FRAME_KEY)), "vehicle_id", F.struct("src_offset", *TIME_TIES).alias("place"),
        *POSITION, F.col("neighbor").alias("previous"))


def trip_routes(points: DataFrame) -> DataFrame:
    """One row per trip with a position: number of positions, both ends and length, from :func:`points_on_trips`."""
    ends = {"start": F.min_by(F.struct(*POSITION), "place"), "end": F.max_by(F.struct(*POSITION), "place")}
    step = F.coalesce(distance_km(F.col("previous"), F.struct(*POSITION)), F.lit(0.0))
    routes = points.groupBy(*FRAME_KEY, "vehicle_id").agg(F.count("*").alias("n_points"), F.sum(step).alias("length_km"),
                                                          *(end.alias(name) for name, end in ends.items()))
    return routes.select(*FRAME_KEY, "vehicle_id", "n_points", *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ends for c in POSITION), "length_km")


def route_features(points: DataFrame) -> DataFrame:
    """Each trip as a GeoJSON feature (column ``value``) with its positions in order.

    A feature is one line of text, so a trip's positions meet in one row; all else about
    routes is computed without that.  A trip of one position is a point.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", *POSITION))), lambda p: F.array(p["longitude"], p["latitude"]))
    trips = points.groupBy(*FRAME_KEY, "vehicle_id").agg(ordered.alias("line"))

    def feature(kind: str, coordinates: Column) -> Column:
        return F.to_json(F.struct(F.lit("Feature").alias("type"), F.struct(*FRAME_KEY, "vehicle_id").alias("properties"),
                                  F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")).alias("geometry")))

    return trips.select(F.when(F.size("line") == 1, feature("Point", F.get("line", 0))).otherwise(feature("LineString", F.col("line"))).alias("value"))


# Reference SQL (DuckDB) -----------------------------------------------------

POSITIONS_CTE = """
positions AS (
    SELECT src_partition, src_offset, record_ts, vehicle_id,
           arg_min(value, pos) FILTER (WHERE metric_code = 'LATITUDE' AND value BETWEEN -90 AND 90) AS latitude,
           arg_min(value, pos) FILTER (WHERE metric_code = 'LONGITUDE' AND value BETWEEN -180 AND 180) AS longitude
    FROM readings WHERE vehicle_id IS NOT NULL GROUP BY ALL HAVING latitude IS NOT NULL AND longitude IS NOT NULL
)"""

_DISTANCE = """2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(latitude - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2))))"""

IMPOSSIBLE_MOVES_SQL = "WITH " + DECODED_READINGS_CTE + "," + POSITIONS_CTE + f""",
moves AS (
    SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0, lag(src_partition) OVER w AS prev_partition,
           lag(src_offset) OVER w AS prev_offset, epoch_ms(record_ts) - epoch_ms(lag(record_ts) OVER w) AS gap_ms
    FROM positions WINDOW w AS (PARTITION BY vehicle_id ORDER BY record_ts, src_partition, src_offset)
)
SELECT src_partition, src_offset, vehicle_id, prev_partition, prev_offset, gap_ms, {_DISTANCE} AS km
FROM moves WHERE km > 1 AND km > 200 * gap_ms / 3600000
"""

TRIP_ROUTES_SQL = "WITH " + DECODED_READINGS_CTE + "," + STATUS_ROWS_CTE + TRIP_PLACES_CTE + "," + POSITIONS_CTE + f""",
points AS (
    SELECT t.src_partition, t.src_offset, t.vehicle_id, p.latitude, p.longitude, (p.record_ts, p.src_partition, p.src_offset) AS place,
           lag(p.latitude) OVER w AS lat0, lag(p.longitude) OVER w AS lon0
    FROM trips t JOIN positions p ON p.vehicle_id = t.vehicle_id AND (p.record_ts, p.src_partition, p.src_offset) >= (t.record_ts, t.src_partition, t.src_offset)
         AND (t.finish IS NULL OR (p.record_ts, p.src_partition, p.src_offset) <= t.finish)
    WHERE t.status = 1
    WINDOW w AS (PARTITION BY t.src_partition, t.src_offset ORDER BY p.record_ts, p.src_partition, p.src_offset)
)
SELECT src_partition, src_offset, vehicle_id, count(*) AS n_points, arg_min(latitude, place) AS start_latitude, arg_min(longitude, place) AS start_longitude,
       arg_max(latitude, place) AS end_latitude, arg_max(longitude, place) AS end_longitude, coalesce(sum({_DISTANCE}) FILTER (WHERE lat0 IS NOT NULL), 0) AS length_km
FROM points GROUP BY ALL
"""
