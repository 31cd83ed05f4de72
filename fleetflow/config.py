"""Schemas, metric codes and defaults shared by every job.

The metric codes are the strings vehicles send in ``metricCode``.  Two status
protocols exist: the national standard reports the vehicle state under
``GB_VEH_STATUS`` (1 started, 2 shut off) and the ministry standard reports the
ignition switch under ``BUS_ACC_STATUS`` (1 on, anything else off).
"""

from pyspark.sql import types as T

# Status reading codes: vehicle state (national standard), ignition (ministry standard).
VEHICLE_STATE_CODE = "GB_VEH_STATUS"
IGNITION_CODE = "BUS_ACC_STATUS"
STATUS_CODES = (VEHICLE_STATE_CODE, IGNITION_CODE)

# Tracked gauges summed per minute: state of charge, then odometer, each under both protocols.
CHARGE_CODES = ("BMS_SOC", "GB_VEH_SOC")
MILEAGE_CODES = ("BUS_TOTAL_MILEAGE", "GB_VEH_TOTAL_MILEAGE")
TRACKED_CODES = CHARGE_CODES + MILEAGE_CODES

# What the gauges can show; higher and negative values are faults.
HIGHEST_CHARGE = 100.0
HIGHEST_MILEAGE = 999_999.9

ONLINE = 1
OFFLINE = 2

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Offsets per ordering chunk: ordered per-key work is split into groups of at
# most this many offsets, so one hot vehicle or partition never lands whole in
# one task.
DEFAULT_CHUNK_OFFSETS = 1 << 20

ARRIVAL_ORDER = ("src_partition", "src_offset")

FRAME_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

TEXT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

STATUS_STORE_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("state", T.BinaryType()),
])

STAT_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

# One reading as it appears in the payload JSON.
READING_JSON_SCHEMA = T.StructType([
    T.StructField("vehicleId", T.StringType()),
    T.StructField("metricCode", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# One persisted status entry as the state store holds it.
STATE_JSON_SCHEMA = T.StructType([
    T.StructField("vehicleId", T.StringType()),
    T.StructField("accStatus", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])
