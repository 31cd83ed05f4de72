"""Payload and key codecs as Spark column expressions.

A telemetry payload is UTF-8 JSON, optionally behind a byte-order mark: a list
of reading objects, or one bare object standing for a one-element list.
Anything else -- null, empty, malformed or invalid UTF-8 -- is undecodable, and
a null list element makes the whole frame unusable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.config import READING_JSON_SCHEMA, STATE_JSON_SCHEMA

_BOM = bytearray(b"\xef\xbb\xbf")

UNDECODABLE = "undecodable"
NULL_READING = "null_reading"
NULL_VEHICLE = "null_vehicle"
NULL_VALUE = "null_value"

READING_FIELDS = ("pos", "vehicle_id", "metric_code", "value", "reading_ms")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    The value starts a fold over nothing, as that hands it on as it is; ``transform``
    would copy all that ``use`` returns, at every level of nested calls.
    """
    return F.aggregate(F.array(), value, lambda kept, _: kept, use)


def utf8_text(data: Column) -> Column:
    """Bytes as text with a leading byte-order mark removed; null if not valid UTF-8."""
    body = F.when(F.substring(data, 1, 3) == F.lit(_BOM), F.substring(data, 4, 2147483647)).otherwise(data)
    return bind(body.cast("string"), lambda text: F.when(F.is_valid_utf8(text), text))


#: Single quotes and bare NaN or Infinity are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_whole(text: Column, schema: T.DataType) -> Column:
    """The one JSON value that makes up ``text``, or null.

    ``schema`` is that of objects with a ``vehicleId``, or of lists of them.  The parser
    stops at the end of the first value.  Inside a list that ends with an object of its
    own, anything before or after the value shows as a wrong number of elements or a
    syntax error.  That object holds a hash of ``text``, so no text can end the list itself.
    """
    in_list = isinstance(schema, T.ArrayType)
    before_mark, after_mark = (',[{"vehicleId":"', '"}]]') if in_list else (',{"vehicleId":"', '"}]')

    def parse(text: Column, mark: Column) -> Column:
        listed = F.from_json(F.concat(F.lit("["), text, F.lit(before_mark), mark, F.lit(after_mark)), T.ArrayType(schema), STRICT)

        def whole(values: Column) -> Column:
            last = F.get(F.get(values, 1), 0) if in_list else F.get(values, 1)
            return F.when((F.size(values) == 2) & (last["vehicleId"] == mark), F.get(values, 0))

        return bind(listed, whole)

    return bind(text, lambda t: bind(F.hex(F.xxhash64(t)), lambda mark: parse(t, mark)))


def parse_payload(payload: Column) -> Column:
    """Parsed payload: ``array<struct<vehicleId, metricCode, value, timestamp>>``.

    Null when the payload is undecodable.  A bare object parses as a
    one-element list; quoted or absent numbers give null fields.
    """
    def parse(text: Column) -> Column:
        bare = text.rlike(r"^[ \t\r\n]*\{")
        parsed = parse_whole(F.when(bare, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text), T.ArrayType(READING_JSON_SCHEMA))
        return bind(parsed, lambda v: F.when(~bare | (F.size(v) == 1), v))

    return bind(utf8_text(payload), parse)


def frame_error(parsed: Column) -> Column:
    """Reason a parsed frame is unusable, or null."""
    return (F.when(parsed.isNull(), F.lit(UNDECODABLE))
            .when(F.exists(parsed, lambda r: r.isNull()), F.lit(NULL_READING)))


def readings_array(parsed: Column) -> Column:
    """Typed readings with their 0-based list position; null for unusable frames."""
    typed = F.transform(parsed, lambda r, i: F.struct(
        i.alias("pos"),
        r["vehicleId"].alias("vehicle_id"),
        r["metricCode"].alias("metric_code"),
        r["value"].alias("value"),
        r["timestamp"].alias("reading_ms"),
    ))
    return F.when(frame_error(parsed).isNull(), typed)


def parse_state(state: Column) -> Column:
    """Status-store entry as ``struct<vehicleId, accStatus, timestamp>``, or null.

    Readable entries are UTF-8 JSON objects with an integer ``accStatus``.
    """
    parsed = parse_whole(utf8_text(state), STATE_JSON_SCHEMA)
    return F.when(parsed["accStatus"].isNotNull(), parsed)


def status_message(vehicle_id: Column, status: Column, reading_ms: Column) -> Column:
    """Status-topic message value: ``{"vehicleId":..,"accStatus":..,"timestamp":..}``."""
    return F.to_json(F.struct(vehicle_id.alias("vehicleId"), status.alias("accStatus"),
                              reading_ms.alias("timestamp")), {"ignoreNullFields": "false"})


def readings_message(readings: Column) -> Column:
    """An array of decoded readings as a payload that :func:`parse_payload` reads back."""
    fields = {"vehicleId": "vehicle_id", "metricCode": "metric_code", "value": "value", "timestamp": "reading_ms"}
    return F.to_json(F.transform(readings, lambda r: F.struct(*(r[c].alias(name) for name, c in fields.items()))), {"ignoreNullFields": "false"})


def long_to_be_bytes(value: Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def windowed_key(vehicle_id: Column, metric_code: Column, window_start_ms: Column) -> Column:
    """Binary key of a windowed series: UTF-8 ``vehicle:code`` then the window start."""
    return F.concat(F.encode(F.concat(vehicle_id, F.lit(":"), metric_code), "UTF-8"),
                    long_to_be_bytes(window_start_ms))


def decode_windowed_key(key: Column) -> Column:
    """Inverse of :func:`windowed_key`: ``struct<vehicle_id, metric_code, window_start_ms>``.

    Null unless the key has at least 9 bytes and its text part is valid UTF-8
    containing ':'; the series splits at the last ':'.
    """
    n = F.octet_length(key)
    text = F.substring(key, F.lit(1), n - 8).cast("string")
    usable = (n >= 9) & F.is_valid_utf8(text) & F.contains(text, F.lit(":"))
    code = F.substring_index(text, ":", -1)
    vehicle = F.substring(text, F.lit(1), F.length(text) - F.length(code) - 1)
    start = F.conv(F.hex(F.substring(key, n - 7, F.lit(8))), 16, -10).cast("long")
    return F.when(usable, F.struct(vehicle.alias("vehicle_id"), code.alias("metric_code"),
                                   start.alias("window_start_ms")))


def number_text(value: Column) -> Column:
    """A double as the JVM prints it (``165.0``, ``1.2345678E7``)."""
    return value.cast("string")


def parse_number_text(data: Column) -> Column:
    """Decimal text (``44.4``, ``1.2E7``, ``NaN``) as a double; null if unparsable."""
    text = data.cast("string")
    ok = text.rlike(r"^(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$")
    return F.when(ok, text.try_cast("double"))
