"""Engines that run hotter than their speed explains, and fault codes by plant and model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.registry import clean_vehicle_registry, strip_space
from fleetlens.operators.quality import ENGINE_TEMP_RANGE, SPEED_RANGE, first_deliveries
from fleetlens.plans.quality import DEDUPE_TELEMETRY_SQL
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles

#: A diagnostic fault code: its system's letter and four hexadecimal digits.
FAULT_CODE = r"^[PCBU][0-9A-F]{4}\z"


def speed_and_temperature_sums(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per registered vehicle: its usable readings and the sums that a straight-line fit needs.

    The sums of whole numbers are exact and can be added up in any order.
    """
    first = first_deliveries(telemetry.select("msg_id", "received_at", "vehicle_id", "speed", "engine_temp"))
    used = first.where(F.col("speed").between(*SPEED_RANGE) & F.col("engine_temp").between(*ENGINE_TEMP_RANGE))
    speed, temp = F.col("speed").cast("bigint"), F.col("engine_temp").cast("bigint")
    sums = used.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"),
        F.sum(speed).alias("speed"),
        F.sum(temp).alias("temp"),
        F.sum(speed * speed).alias("speed_squares"),
        F.sum(speed * temp).alias("products"),
    )
    return sums.join(vehicles.select("vehicle_id"), "vehicle_id")


def hot_running_vehicles(sums: DataFrame) -> DataFrame:
    """How much hotter each vehicle's engine runs than the fleet's line of temperature over speed says.

    ``sums`` is the small table of ``speed_and_temperature_sums``; it is read twice, so store it first.
    """
    names = ["readings", "speed", "temp", "speed_squares", "products"]
    totals = sums.agg(*[F.sum(name).cast("decimal(19,0)").alias(name) for name in names])
    # Products of these totals are exact as decimals, so the two differences don't cancel.
    spread = F.col("readings") * F.col("speed_squares") - F.col("speed") * F.col("speed")
    common = F.col("readings") * F.col("products") - F.col("speed") * F.col("temp")
    slope = F.coalesce(F.try_divide(common.cast("double"), spread.cast("double")), F.lit(0.0))
    mean_speed, mean_temp = (F.try_divide(F.col(name).cast("double"), F.col("readings").cast("double")) for name in ("speed", "temp"))
    line = totals.select(F.struct(slope.alias("slope"), (mean_temp - slope * mean_speed).alias("intercept"))).scalar()
    fitted = sums.withColumn("line", line).withColumns({
        "avg_engine_temp": F.col("temp") / F.col("readings"),
        "expected_temp": F.col("line.intercept") + F.col("line.slope") * (F.col("speed") / F.col("readings")),
    })
    return fitted.select("vehicle_id", "readings", "avg_engine_temp", "expected_temp", (F.col("avg_engine_temp") - F.col("expected_temp")).alias("excess_temp"))


def fault_codes(diag: Column) -> Column:
    """The different fault codes in a semicolon-separated text; anything else in it is ignored."""
    parts = F.transform(F.split(diag, ";"), strip_space)
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(FAULT_CODE)))


def fault_codes_by_model(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Messages and vehicles with each fault code per plant and model, and the share of the vehicles registered there.

    Messages are counted by vehicle before the registry is joined.
    """
    first = first_deliveries(telemetry.select("msg_id", "received_at", "vehicle_id", "diag")).where("diag is not null")
    by_vehicle = first.select("vehicle_id", F.explode(fault_codes(F.col("diag"))).alias("code")).groupBy("vehicle_id", "code").agg(F.count("*").alias("messages"))
    registry = clean_vehicle_registry(vehicles).select("vehicle_id", "plant", "model")
    found = by_vehicle.join(registry, "vehicle_id").groupBy("plant", "model", "code").agg(
        F.sum("messages").alias("messages"), F.count("*").alias("vehicles")
    )
    fleet = registry.groupBy(F.col("plant").alias("_plant"), F.col("model").alias("_model")).agg(F.count("*").alias("_registered"))
    same = F.col("plant").eqNullSafe(F.col("_plant")) & F.col("model").eqNullSafe(F.col("_model"))
    return found.join(fleet, same).select("plant", "model", "code", "messages", "vehicles", (F.col("vehicles") / F.col("_registered")).alias("vehicle_share"))


# ---------------------------------------------------------------- jobs

def hot_running_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's mean engine temperature beside the one its speeds explain."""
    sums = speed_and_temperature_sums(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))
    return hot_running_vehicles(storage.stage_parquet(spark, sums, fresh_folder(spark, "speed_and_temperature")))


def fault_codes_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles reporting each fault code per plant and model."""
    return fault_codes_by_model(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

HOT_RUNNING_VEHICLES_SQL = f"""
WITH u AS (
  SELECT f.* FROM ({DEDUPE_TELEMETRY_SQL}) f JOIN fleet_vehicles v ON f.vehicle_id = v.vehicle_id
  WHERE f.speed BETWEEN 0 AND 200 AND f.engine_temp BETWEEN -40 AND 150
), l AS (SELECT coalesce(regr_slope(engine_temp, speed), 0) AS slope, avg(engine_temp) AS t, avg(speed) AS s FROM u)
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS readings, avg(engine_temp) AS avg_engine_temp,
       avg(t + slope * (speed - s)) AS expected_temp, avg(engine_temp) - avg(t + slope * (speed - s)) AS excess_temp
FROM u, l GROUP BY vehicle_id
"""

FAULT_CODES_BY_MODEL_SQL = f"""
WITH v AS (
  SELECT vehicle_id, plant, CASE upper(regexp_replace(model, '^\\s+|\\s+$', '', 'g'))
    WHEN 'SEDAN' THEN 'Sedan' WHEN 'SUV' THEN 'SUV' WHEN 'TRUCK' THEN 'Truck' WHEN 'VAN' THEN 'Van' END AS model FROM fleet_vehicles
), p AS (
  SELECT DISTINCT msg_id, vehicle_id, regexp_replace(unnest(string_split(diag, ';')), '^\\s+|\\s+$', '', 'g') AS code FROM ({DEDUPE_TELEMETRY_SQL}) f
), c AS (SELECT plant, model, count(*) AS registered FROM v GROUP BY 1, 2)
SELECT v.plant, v.model, p.code, count(*) AS messages, count(DISTINCT p.vehicle_id) AS vehicles,
       count(DISTINCT p.vehicle_id) / any_value(c.registered) AS vehicle_share
FROM p JOIN v ON p.vehicle_id = v.vehicle_id
JOIN c ON c.plant IS NOT DISTINCT FROM v.plant AND c.model IS NOT DISTINCT FROM v.model
WHERE regexp_full_match(p.code, '[PCBU][0-9A-F]{{4}}')
GROUP BY 1, 2, 3
"""
