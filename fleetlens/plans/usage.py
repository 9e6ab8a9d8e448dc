"""How vehicles are used: trips, distance and fuel by day, and devices that send impossible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.quality import SPEED_RANGE, first_deliveries
from fleetlens.plans.quality import DEDUPE_TELEMETRY_SQL
from fleetlens.sources.tables import read_telemetry, read_vehicles

#: A longer time between two readings ends a trip.
TRIP_GAP_MINUTES = 30
#: Slower readings belong to no trip.
MOVING_ABOVE = 10
#: Readings that a device sends in place of a value it lacks: report column and condition.
SENTINELS = {
    "speed_255_readings": "speed = 255",
    "speed_minus_1_readings": "speed = -1",
    "fuel_above_100_readings": "fuel_level > 100",
}


def registered(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Readings whose id is exactly one of the registry."""
    return readings.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")


def vehicle_trips(telemetry: DataFrame, vehicles: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES) -> DataFrame:
    """One row for each trip: readings of a moving vehicle that are at most ``gap_minutes`` apart.

    Readings in the same clock interval of that length always share a trip. They are summed up first,
    within each task, so a vehicle that sends very many readings is reduced to a few intervals a day before
    the gaps between its intervals are looked at.
    """
    first = first_deliveries(telemetry.select("msg_id", "received_at", "vehicle_id", "event_time", "speed", "distance", "fuel_consumed"))
    moving = first.where((F.col("speed") > MOVING_ABOVE) & (F.col("speed") <= SPEED_RANGE[1]))
    sums = [F.sum(name).alias(name) for name in ("distance", "fuel_consumed")]
    intervals = registered(
        moving.groupBy("vehicle_id", F.window("event_time", f"{gap_minutes} minutes").alias("interval")).agg(
            F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("readings"), F.max("speed").alias("speed"), *sums
        ),
        vehicles,
    )
    by_time = Window.partitionBy("vehicle_id").orderBy("start")
    gap = F.timestamp_diff("MICROSECOND", F.lag("end").over(by_time), F.col("start"))
    begins = intervals.withColumn("begins", F.when(gap > gap_minutes * 60_000_000, 1).otherwise(0))
    trips = begins.withColumn("trip", F.sum("begins").over(by_time)).groupBy("vehicle_id", "trip").agg(
        F.min("start").alias("trip_start"),
        F.max("end").alias("trip_end"),
        F.sum("readings").alias("readings"),
        F.sum("distance").alias("total_distance"),
        F.sum("fuel_consumed").alias("total_fuel"),
        F.max("speed").alias("top_speed"),
    )
    return trips.drop("trip")


def distance_by_day(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distance, fuel and distance per litre of each vehicle and event day, each message counted once.

    Distance per litre goes by the readings that have both values.
    """
    first = first_deliveries(telemetry.select("msg_id", "received_at", "vehicle_id", "event_time", "distance", "fuel_consumed"))
    both = F.col("distance").isNotNull() & F.col("fuel_consumed").isNotNull()
    days = first.groupBy("vehicle_id", F.to_date("event_time").alias("day")).agg(
        F.sum("distance").alias("total_distance"),
        F.sum("fuel_consumed").alias("total_fuel"),
        F.try_divide(F.sum(F.when(both, F.col("distance"))), F.sum(F.when(both, F.col("fuel_consumed")))).alias("km_per_litre"),
    )
    return registered(days, vehicles)


def sensor_error_profile(telemetry: DataFrame) -> DataFrame:
    """Readings of each id as sent, and how many hold a value that stands for a missing one."""
    conditions = {name: F.coalesce(F.expr(text), F.lit(False)) for name, text in SENTINELS.items()}
    any_error = F.lit(False)
    for condition in conditions.values():
        any_error = any_error | condition
    counts = telemetry.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"), *[F.count_if(c).alias(name) for name, c in conditions.items()], F.count_if(any_error).alias("error_readings")
    )
    return counts.withColumn("error_share", F.col("error_readings") / F.col("readings"))


# ---------------------------------------------------------------- jobs

def vehicle_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every registered vehicle with times, distance, fuel and top speed."""
    return vehicle_trips(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


def distance_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance driven and fuel used per registered vehicle and event day."""
    return distance_by_day(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


def sensor_error_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with impossible values per vehicle id, to find faulty devices."""
    return sensor_error_profile(read_telemetry(spark, data_dir))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

_FIRST_REGISTERED_SQL = f"SELECT * FROM ({DEDUPE_TELEMETRY_SQL}) d WHERE vehicle_id IN (SELECT vehicle_id FROM fleet_vehicles)"

VEHICLE_TRIPS_SQL = f"""
WITH m AS (SELECT * FROM ({_FIRST_REGISTERED_SQL}) f WHERE speed > 10 AND speed <= 200),
g AS (SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS begins FROM m WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)),
t AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM g)
SELECT vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end, CAST(count(*) AS BIGINT) AS readings,
       sum(distance) AS total_distance, sum(fuel_consumed) AS total_fuel, max(speed) AS top_speed
FROM t GROUP BY vehicle_id, trip
"""

DISTANCE_BY_DAY_SQL = f"""
SELECT vehicle_id, CAST(event_time AS DATE) AS day, sum(distance) AS total_distance, sum(fuel_consumed) AS total_fuel,
       sum(distance) FILTER (WHERE fuel_consumed IS NOT NULL) / nullif(sum(fuel_consumed) FILTER (WHERE distance IS NOT NULL), 0) AS km_per_litre
FROM ({_FIRST_REGISTERED_SQL}) f GROUP BY 1, 2
"""

SENSOR_ERROR_PROFILE_SQL = """
SELECT vehicle_id, count(*) AS readings, count(*) FILTER (WHERE speed = 255) AS speed_255_readings,
       count(*) FILTER (WHERE speed = -1) AS speed_minus_1_readings, count(*) FILTER (WHERE fuel_level > 100) AS fuel_above_100_readings,
       count(*) FILTER (WHERE speed IN (255, -1) OR fuel_level > 100) AS error_readings,
       count(*) FILTER (WHERE speed IN (255, -1) OR fuel_level > 100) / count(*) AS error_share
FROM telemetry GROUP BY vehicle_id
"""
