"""Approximate fleet and vocabulary statistics with bounded error and memory.

All estimates use mergeable sketches evaluated map-side (HLL sketches for
distinct counts, a frequent-items sketch for heavy words, a quantile digest
for percentiles), so a hot key never needs its rows in one place.  The HLL
sketches keep exact coupon lists while a group is small and switch to
``2^lg_k`` registers beyond that, so small groups are counted (almost)
exactly and large ones within about ``1.04 / sqrt(2^lg_k)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.config import HOUR_MS
from fleetflow.functions.timefn import epoch_ms, floor_ms, utc_day
from fleetflow.operators.frames import FRAME_KEY, decode
from fleetflow.operators.metrics import tracked_readings
from fleetflow.operators.status import accepted_statuses
from fleetflow.operators.text import tokens_of, unique_lines

# Registers of the distinct-count sketches: 2^14, about 0.8% relative standard error.
DISTINCT_LG_K = 14


def _distinct(col, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_active_vehicles_per_hour(frames: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct vehicles with tracked readings per hour of record time."""
    rows = tracked_readings(decode(frames)).select(
        "vehicle_id", floor_ms(epoch_ms(F.col("record_ts")), HOUR_MS).alias("hour_start_ms"))
    return rows.groupBy("hour_start_ms").agg(
        _distinct(F.concat(F.lit("_"), "vehicle_id"), lg_k).alias("est_vehicles"))


def approx_series_per_day(frames: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct (vehicle, code) series per UTC day of record time."""
    rows = tracked_readings(decode(frames)).select(
        F.to_json(F.array("vehicle_id", "metric_code")).alias("series"), utc_day(F.col("record_ts")).alias("day"))
    return rows.groupBy("day").agg(_distinct(F.col("series"), lg_k).alias("est_series"))


def approx_distinct_words(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated vocabulary size (the empty word included); copies cannot change it."""
    tokens = tokens_of(lines.select("src_partition", "src_offset", "text"))
    # The sketch ignores empty strings, so every word gets a fixed character in front.
    return tokens.agg(_distinct(F.concat(F.lit("_"), "word"), lg_k).alias("est_words"))


def approx_heavy_words(lines: DataFrame, share: float = 0.01, error: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with estimated counts.

    A frequent-items sketch of m counters estimates every count within
    ``3.5 / m`` of the token total; m is chosen so that this is at most
    ``error`` of a word at ``share``.  No more than ``2 / share`` words can
    reach half of the share, so as many candidates lose none.  Words
    are reported from an estimate of ``0.75 * share`` upward: every word at or
    above ``share`` is then reported and none below ``share / 2``.
    """
    tokens = tokens_of(unique_lines(lines))
    max_items, candidates = math.ceil(3.5 / (error * share)), math.ceil(2 / share)
    summary = tokens.agg(F.count(F.lit(1)).alias("n_tokens"),
                         F.expr(f"approx_top_k(word, {int(candidates)}, {int(max_items)})").alias("top"))
    cut = 0.75 * share
    return (summary.select("n_tokens", F.inline("top"))
            .where(F.col("count") >= F.lit(cut) * F.col("n_tokens"))
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_n")))


def approx_clock_skew(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle: accepted status readings with a reading time, and the median and
    95th percentile of record time minus reading time, in ms."""
    rows = (accepted_statuses(decode(frames))
            .where(F.col("reading_ms").isNotNull())
            .select(*FRAME_KEY, "vehicle_id", (epoch_ms(F.col("record_ts")) - F.col("reading_ms")).alias("delay"))
            .distinct())
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (rows.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("vehicle_id", "n", F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p95_ms")))
