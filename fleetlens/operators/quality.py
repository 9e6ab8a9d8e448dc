"""Data-quality operators over telemetry: checks, deduplication, orphans and arrival delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.registry import strip_space


def first_deliveries(telemetry: DataFrame, key: str = "msg_id", order: str = "received_at") -> DataFrame:
    """One row per message: a delivery with the earliest ``received_at``.

    A ranking window with ``rank = 1`` lets Spark drop later deliveries within
    each task before the shuffle (a group limit), so repeats cost little.
    Deliveries of one message that tie on ``received_at`` are full copies.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return telemetry.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def delay_micros(event_time: str = "event_time", received_at: str = "received_at") -> Column:
    """received_at - event_time in microseconds (time-zone independent)."""
    return F.timestamp_diff("MICROSECOND", F.col(event_time), F.col(received_at))


def _outside(col: str, low: float, high: float) -> Column:
    c = F.col(col)
    return (c < F.lit(low)) | (c > F.lit(high))


# The eight checks in report order.
CHECKS: tuple[str, ...] = (
    "null_vehicle",
    "unknown_vehicle",
    "speed_range",
    "engine_temp_range",
    "fuel_range",
    "bad_position",
    "repeat_delivery",
    "late_arrival",
)

# Inclusive valid ranges of the sensor checks.
SPEED_RANGE = (0, 200)
ENGINE_TEMP_RANGE = (-40, 150)
FUEL_RANGE = (0, 100)
LATE_AFTER_MICROS = 10 * 60 * 1_000_000


def validate(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, with the table's row count.

    Three distributed aggregates, none of which joins the full telemetry:
    row checks in one pass; unknown ids from per-id counts anti-joined with the
    registry; repeat deliveries as rows minus distinct messages.
    """
    row_checks = telemetry.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("vehicle_id").isNull()).alias("null_vehicle"),
        F.count_if(_outside("speed", *SPEED_RANGE)).alias("speed_range"),
        F.count_if(_outside("engine_temp", *ENGINE_TEMP_RANGE)).alias("engine_temp_range"),
        F.count_if(_outside("fuel_level", *FUEL_RANGE)).alias("fuel_range"),
        F.count_if(
            F.col("lat").isNull() | F.col("lon").isNull() | ((F.col("lat") == 0.0) & (F.col("lon") == 0.0))
        ).alias("bad_position"),
        F.count_if(delay_micros() > F.lit(LATE_AFTER_MICROS)).alias("late_arrival"),
    )
    per_id = telemetry.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(F.count("*").alias("n"))
    # An outer join (not an anti join) keeps the registry lookup above the per-id aggregate,
    # so only one row per distinct id meets the registry.
    registry = vehicles.select(F.col("vehicle_id").alias("_registered"))
    looked_up = per_id.join(registry, per_id["vehicle_id"] == registry["_registered"], "left")
    unknown = looked_up.where(F.col("_registered").isNull()).agg(
        F.lit("unknown_vehicle").alias("check"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failed_rows")
    )
    per_msg = telemetry.groupBy("msg_id").agg(F.count("*").alias("n"))
    repeats = per_msg.agg(
        F.lit("repeat_delivery").alias("check"),
        F.coalesce(F.sum(F.col("n") - F.lit(1)), F.lit(0)).cast("bigint").alias("failed_rows"),
    )
    row_names = [c for c in CHECKS if c not in ("unknown_vehicle", "repeat_delivery")]
    stacked = row_checks.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("failed_rows")) for c in row_names])
        ).alias("s")
    ).select("s.check", "s.failed_rows")
    total = telemetry.select(F.count("*")).scalar()
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check"))
    return (
        stacked.unionByName(unknown)
        .unionByName(repeats)
        .select("check", "failed_rows", total.cast("bigint").alias("total_rows"))
        .orderBy(order)
    )


def orphan_readings(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Readings the registry join drops, the reason, and whether a trimmed upper-case id matches.

    One pass over telemetry: an anti join with the registry's ids, which Spark broadcasts while
    they are small, leaves few readings to look up by their cleaned id.
    """
    registered = vehicles.select(F.col("vehicle_id").alias("_registered")).distinct()
    orphans = telemetry.join(registered, F.col("vehicle_id") == F.col("_registered"), "left_anti")
    cleaned = F.upper(strip_space(F.col("vehicle_id")))
    reason = F.when(F.col("vehicle_id").isNull(), "null_vehicle").otherwise("unregistered")
    return orphans.join(registered, cleaned == F.col("_registered"), "left").select(
        *telemetry.columns, reason.alias("reason"), F.col("_registered").isNotNull().alias("normalised_match")
    )


def silent_vehicles(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Registry rows whose id never appears in telemetry (distinct ids first, then an anti join)."""
    seen = telemetry.select("vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()
    return vehicles.join(seen, "vehicle_id", "left_anti").select(*vehicles.columns)


# Arrival-delay buckets: (label, lower bound in seconds); each runs to the next bound.
DELAY_BUCKETS: tuple[tuple[str, int], ...] = (
    ("<1m", 0),
    ("1m-10m", 60),
    ("10m-1h", 600),
    ("1h-6h", 3600),
    ("6h-24h", 21600),
    (">=24h", 86400),
)


def late_arrival_profile(telemetry: DataFrame, buckets: Sequence[tuple[str, int]] = DELAY_BUCKETS) -> DataFrame:
    """Readings, share and largest delay (whole seconds) per delay bucket; every bucket always present."""
    d = delay_micros()
    aggs = [F.count("*").alias("_total")]
    for i, (label, low) in enumerate(buckets):
        cond = d >= F.lit(low * 1_000_000)
        if i + 1 < len(buckets):
            cond = cond & (d < F.lit(buckets[i + 1][1] * 1_000_000))
        aggs.append(F.count_if(cond).alias(f"_n{i}"))
        aggs.append(F.max(F.when(cond, d)).alias(f"_m{i}"))
    wide = telemetry.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("bucket"),
                F.col(f"_n{i}").cast("bigint").alias("readings"),
                F.try_divide(F.col(f"_n{i}"), F.col("_total")).cast("double").alias("share"),
                F.floor(F.col(f"_m{i}") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
            )
            for i, (label, _) in enumerate(buckets)
        ]
    )
    return wide.select(F.inline(rows))


def hot_keys(telemetry: DataFrame, k: int = 20, key: str = "vehicle_id") -> DataFrame:
    """The k most frequent key values (null is a value), ranked, with their share of all rows."""
    counts = telemetry.groupBy(key).agg(F.count("*").alias("readings"))
    top = counts.orderBy(F.desc("readings"), F.asc_nulls_last(key)).limit(k)
    total = telemetry.select(F.count("*")).scalar()
    w = Window.orderBy(F.desc("readings"), F.asc_nulls_last(key))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        key,
        "readings",
        (F.col("readings") / total).cast("double").alias("share"),
    )


def distinct_keys(telemetry: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Distinct values of the key as stored (null gives one row)."""
    return telemetry.select(key).distinct()


def group_count(telemetry: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """How many groups a grouping by ``key`` yields (a null group counts)."""
    return telemetry.groupBy(key).agg(F.count("*").alias("_n")).agg(F.count("*").alias("groups"))
