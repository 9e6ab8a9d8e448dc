"""One reading history from device messages and gateway exports, and a comparison of the two.

Both sources report the same vehicles. Readings are matched within short clock intervals or
days, so no vehicle's whole history ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.registry import strip_space
from fleetlens.operators.quality import first_deliveries
from fleetlens.plans.quality import DEDUPE_TELEMETRY_SQL
from fleetlens.session import fresh_folder
from fleetlens.sources import feed, storage
from fleetlens.sources.tables import read_feed_lines, read_telemetry, read_vehicles

READING = ["vehicle_id", "event_time", "speed", "engine_temp", "fuel_level", "lat", "lon"]
#: A device reading stands for all gateway readings of its vehicle in the same interval of the clock.
INTERVAL = "5 minutes"
MEASURES = ["speed", "engine_temp", "fuel_level"]


def with_registered_id(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Readings under the registry's spelling of their vehicle id; those of unknown vehicles are left out.

    An id counts as sent if the registry has exactly that, else trimmed and in upper case.
    """
    ids = vehicles.select("vehicle_id").distinct()
    as_sent, cleaned = ids.withColumnRenamed("vehicle_id", "_sent"), ids.withColumnRenamed("vehicle_id", "_cleaned")
    found = readings.join(as_sent, F.col("vehicle_id") == F.col("_sent"), "left").join(
        cleaned, F.upper(strip_space("vehicle_id")) == F.col("_cleaned"), "left"
    )
    registered = found.withColumn("vehicle_id", F.coalesce("_sent", "_cleaned")).drop("_sent", "_cleaned")
    return registered.where(F.col("vehicle_id").isNotNull())


def _interval() -> Column:
    return F.window("event_time", INTERVAL)["start"]


def unified_readings(telemetry: DataFrame, gateway: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every device message once, and the gateway readings that no device reading stands for.

    Sending a message again or repeating a line of an export changes nothing. ``gateway`` holds the
    valid readings of the exports. ``source_id`` is the message id or the line id.
    """
    messages = first_deliveries(telemetry.select("msg_id", "received_at", *READING))
    devices = with_registered_id(messages, vehicles).select(F.lit("device").alias("source"), F.col("msg_id").alias("source_id"), *READING)
    lines = with_registered_id(gateway.select("line_id", *READING), vehicles)
    lines = lines.groupBy(*READING).agg(F.min("line_id").alias("source_id")).withColumn("_interval", _interval())
    covered = devices.select("vehicle_id", _interval().alias("_interval")).distinct()
    alone = lines.join(covered, ["vehicle_id", "_interval"], "left_anti")
    return devices.unionByName(alone.select(F.lit("gateway").alias("source"), "source_id", *READING))


def gateway_device_check(gateway: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each gateway reading beside the same vehicle's last device reading that was not taken after it.

    The partner is looked for among the readings of the same day first. Where there is none,
    it is the last one of an earlier day, which a table with one row for each vehicle and day gives.
    Both come from one pass over the readings, whose few remaining rows are stored.
    """
    devices = first_deliveries(telemetry.select("msg_id", "received_at", "vehicle_id", "event_time", *MEASURES)).drop("received_at")
    lines = gateway.select("vehicle_id", "event_time", *MEASURES, F.struct("line_id", "file_name").alias("line"))
    both = devices.unionByName(lines, allowMissingColumns=True).withColumn("day", F.to_date("event_time"))
    both = both.repartition("vehicle_id", "day")  # here, so that the columns made below are not sent along

    # At the same instant a device reading comes before the lines, the one with the largest message id last.
    in_order = Window.partitionBy("vehicle_id", "day").orderBy(F.asc("event_time"), F.asc_nulls_first("line.line_id"), F.asc("msg_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.when(F.col("line").isNull(), F.struct(F.col("event_time").alias("device_time"), "msg_id", *MEASURES))
    seen = both.select(
        "vehicle_id", "day", "event_time", *MEASURES, "line",
        F.last(taken, ignorenulls=True).over(so_far).alias("partner"),
        F.count("line").over(so_far).alias("lines"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("ends_day"),
    ).where(F.col("line").isNotNull() | F.col("ends_day"))
    spark = telemetry.sparkSession
    seen = storage.stage_parquet(spark, seen, fresh_folder(spark, "gateway_partners"))

    before = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.where("ends_day").select("vehicle_id", "day", "lines", F.last("partner", ignorenulls=True).over(before).alias("earlier"))
    found = seen.where(F.col("line").isNotNull()).drop("lines").join(days.where("lines > 0"), ["vehicle_id", "day"], "left")
    found = found.withColumn("partner", F.coalesce("partner", "earlier"))

    age = F.timestamp_diff("MICROSECOND", F.col("partner.device_time"), F.col("event_time"))
    return found.select(
        "line.line_id", "line.file_name", "vehicle_id", "event_time", "partner.msg_id", "partner.device_time",
        F.floor(age / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
        *[(F.col(name).cast("bigint") - F.col(f"partner.{name}")).alias(f"{name}_diff") for name in MEASURES],
    )


# ---------------------------------------------------------------- jobs

def _gateway_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_readings(feed.parse_feed_lines(read_feed_lines(spark, data_dir)))


def unified_readings_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The unified history, written to ``table_dir`` in place of what was there (a new folder by default), and read back."""
    history = unified_readings(read_telemetry(spark, data_dir), _gateway_readings(spark, data_dir), read_vehicles(spark, data_dir))
    return storage.stage_parquet(spark, history, table_dir or fresh_folder(spark, "unified_readings"))


def gateway_device_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gateway reading with the last device reading before it and their differences."""
    return gateway_device_check(_gateway_readings(spark, data_dir), read_telemetry(spark, data_dir))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

UNIFIED_READINGS_SQL = f"""
WITH sent AS (
  SELECT 'device' AS source, msg_id AS source_id, vehicle_id, event_time, speed, engine_temp, fuel_level, lat, lon FROM ({DEDUPE_TELEMETRY_SQL}) f
  UNION ALL
  SELECT 'gateway', line_id, vehicle_id, event_time, speed, engine_temp, fuel_level, lat, lon FROM ({feed.INGEST_FEED_CSV_SQL}) g
), known AS (
  SELECT s.* REPLACE (coalesce(a.vehicle_id, b.vehicle_id) AS vehicle_id) FROM sent s
  LEFT JOIN fleet_vehicles a ON s.vehicle_id = a.vehicle_id
  LEFT JOIN fleet_vehicles b ON upper(regexp_replace(s.vehicle_id, '^\\s+|\\s+$', '', 'g')) = b.vehicle_id
  WHERE coalesce(a.vehicle_id, b.vehicle_id) IS NOT NULL
)
SELECT * FROM known WHERE source = 'device'
UNION ALL
SELECT * FROM (
  SELECT * FROM known k WHERE source = 'gateway'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time, speed, engine_temp, fuel_level, lat, lon ORDER BY source_id) = 1
) g WHERE NOT EXISTS (
  SELECT 1 FROM known d WHERE d.source = 'device' AND d.vehicle_id = g.vehicle_id
  AND time_bucket(INTERVAL 5 MINUTE, d.event_time) = time_bucket(INTERVAL 5 MINUTE, g.event_time))
"""

GATEWAY_DEVICE_CHECK_SQL = f"""
SELECT g.line_id, g.file_name, g.vehicle_id, g.event_time, d.msg_id, d.event_time AS device_time,
       CAST(floor(date_diff('microsecond', d.event_time, g.event_time) / 1000000) AS BIGINT) AS age_seconds,
       CAST(g.speed - d.speed AS BIGINT) AS speed_diff, CAST(g.engine_temp - d.engine_temp AS BIGINT) AS engine_temp_diff,
       CAST(g.fuel_level - d.fuel_level AS BIGINT) AS fuel_level_diff
FROM ({feed.INGEST_FEED_CSV_SQL}) g LEFT JOIN ({DEDUPE_TELEMETRY_SQL}) d ON g.vehicle_id = d.vehicle_id AND d.event_time <= g.event_time
QUALIFY row_number() OVER (PARTITION BY g.line_id ORDER BY d.event_time DESC NULLS LAST, d.msg_id DESC) = 1
"""
