"""Vehicle health and risk reports.

Every report aggregates telemetry per vehicle id *before* joining the
registry. The join then touches one row per vehicle instead of every reading,
and partial (map-side) aggregation absorbs a hot vehicle that sends a large
share of all rows. Grouping by id first and inner-joining on the exact id is
the same as joining first: the registry has one row per id, and null or
unregistered ids drop out either way.

Fleet-wide maxima (for normalised scores) are scalar subqueries over the small
per-vehicle table: Spark evaluates them once as a separate job and inlines the
value; no row is moved to a single partition and no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.features import FLAG_RULES, OVERHEAT, RISK_WEIGHTS, weighted_sum
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles

HEALTH_COLUMNS = [
    "vehicle_id",
    "model",
    "plant",
    "avg_speed",
    "avg_engine_temp",
    "avg_fuel_level",
    "overspeed_events",
    "low_fuel_events",
    "overheat_events",
]


def _mean(sum_col: str, count_col: str) -> Column:
    return F.try_divide(F.col(sum_col), F.col(count_col)).cast("double")


def per_vehicle_measures(telemetry: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key group: sums and counts of speed, engine_temp, fuel_level and flag counts.

    Sums and counts (not means) are kept so that groups can be merged exactly.
    """
    keys = keys or ["vehicle_id"]
    return telemetry.groupBy(*keys).agg(
        F.sum("speed").alias("_speed_sum"),
        F.count("speed").alias("_speed_n"),
        F.sum("engine_temp").alias("_temp_sum"),
        F.count("engine_temp").alias("_temp_n"),
        F.sum("fuel_level").alias("_fuel_sum"),
        F.count("fuel_level").alias("_fuel_n"),
        *[F.count_if(r.condition()).alias(r.event_name) for r in FLAG_RULES],
    )


def _health_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "model",
        "plant",
        _mean("_speed_sum", "_speed_n").alias("avg_speed"),
        _mean("_temp_sum", "_temp_n").alias("avg_engine_temp"),
        _mean("_fuel_sum", "_fuel_n").alias("avg_fuel_level"),
        *[F.col(r.event_name).cast("bigint") for r in FLAG_RULES],
    )


def vehicle_health(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per registered vehicle with readings: mean speed, temperature, fuel and flag counts."""
    measures = per_vehicle_measures(telemetry)
    joined = measures.join(vehicles.select("vehicle_id", "model", "plant"), "vehicle_id")
    return _health_columns(joined, ["vehicle_id"])


def weighted_risk(health: DataFrame, weights: dict[str, int] = RISK_WEIGHTS) -> DataFrame:
    """Health rows plus ``raw_risk``: weighted sum of the flag counts (counts, not rates)."""
    return health.withColumn("raw_risk", weighted_sum(weights).cast("bigint"))


def normalized_risk(risk: DataFrame, scale: float = 10.0) -> DataFrame:
    """Rows plus ``risk_score = raw_risk / max(raw_risk) x scale``; null when the maximum is 0."""
    top = risk.select(F.max("raw_risk")).scalar()
    return risk.withColumn("risk_score", (F.try_divide(F.col("raw_risk"), top) * F.lit(scale)).cast("double"))


def risky_vehicles(scored: DataFrame, above: float = 5.0) -> DataFrame:
    """Vehicles whose risk score is strictly above the cut (null is out)."""
    return scored.where(F.col("risk_score") > F.lit(above))


def intervention_ranking(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k riskiest vehicles: raw_risk descending, then vehicle_id; ranked 1..k.

    ``orderBy().limit(k)`` plans a top-k (each task keeps its own k rows), so
    only k rows per task are shuffled; the rank is numbered over those k rows.
    """
    order = [F.desc("raw_risk"), F.asc("vehicle_id")]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "vehicle_id",
        "model",
        "plant",
        "raw_risk",
        "risk_score",
    )


def plant_model_summary(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per (plant, model) of the registry: mean engine temperature and overheat readings.

    Readings are first reduced to per-vehicle sums, joined to the registry, and
    the sums merged per (plant, model), so the mean is exact.
    """
    per_vehicle = telemetry.groupBy("vehicle_id").agg(
        F.sum("engine_temp").alias("_temp_sum"),
        F.count("engine_temp").alias("_temp_n"),
        F.count_if(OVERHEAT.condition()).alias("_overheat"),
    )
    joined = per_vehicle.join(vehicles.select("vehicle_id", "plant", "model"), "vehicle_id")
    return joined.groupBy("plant", "model").agg(
        F.try_divide(F.sum("_temp_sum"), F.sum("_temp_n")).cast("double").alias("avg_engine_temp"),
        F.sum("_overheat").cast("bigint").alias("overheat_events"),
    )


def plant_model_score(summary: DataFrame, weight: float = 50.0) -> DataFrame:
    """``health_score = 100 - (w x temp / max temp + w x overheats / max overheats)``; lower is worse."""
    top_temp = summary.select(F.max("avg_engine_temp")).scalar()
    top_heat = summary.select(F.max("overheat_events")).scalar()
    temp_term = F.try_divide(F.lit(weight) * F.col("avg_engine_temp"), top_temp)
    heat_term = F.try_divide(F.lit(weight) * F.col("overheat_events"), top_heat)
    return summary.withColumn("health_score", (F.lit(100.0) - (temp_term + heat_term)).cast("double"))


def daily_vehicle_health(telemetry: DataFrame, vehicles: DataFrame, scale: float = 10.0) -> DataFrame:
    """Per (event day, vehicle): health measures, raw risk and a score normalised within the day."""
    dated = telemetry.withColumn("day", F.to_date("event_time"))
    measures = per_vehicle_measures(dated, ["day", "vehicle_id"])
    joined = measures.join(vehicles.select("vehicle_id", "model", "plant"), "vehicle_id")
    health = weighted_risk(_health_columns(joined, ["day", "vehicle_id"]))
    # A day has one row for each vehicle here, so its maximum needs no second pass over telemetry.
    day_max = F.max("raw_risk").over(Window.partitionBy("day"))
    return health.withColumn("risk_score", (F.try_divide(F.col("raw_risk"), day_max) * F.lit(scale)).cast("double"))


def within_days(days: Iterable[date]) -> Column:
    """Whether ``event_time`` falls on one of ``days``, as time ranges that reach the scan."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and day == ranges[-1][1]:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    found = F.lit(False)
    for start, end in ranges:
        first, after = (F.lit(str(d)).cast("timestamp_ntz") for d in (start, end))
        found = found | ((F.col("event_time") >= first) & (F.col("event_time") < after))
    return found


def refresh_daily_health(
    spark: SparkSession, telemetry: DataFrame, arrivals: DataFrame, vehicles: DataFrame, table_dir: str
) -> None:
    """Bring the day-partitioned health table up to date after new ``arrivals``.

    Every event day touched by an arrival is recomputed from all telemetry of
    that day (late rows included) and only those day partitions are replaced;
    other days stay as stored.
    """
    touched = arrivals.select(F.to_date("event_time").alias("day")).where("day IS NOT NULL").distinct()
    affected = telemetry.where(within_days(row["day"] for row in touched.collect()))
    write_daily_health(daily_vehicle_health(affected, vehicles), table_dir)


def write_daily_health(daily: DataFrame, table_dir: str) -> None:
    """Store day partitions, replacing only the days present in ``daily``."""
    storage.replace_days(daily, table_dir)


DAILY_COLUMNS = ["day", "vehicle_id", *HEALTH_COLUMNS[1:], "raw_risk", "risk_score"]


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_telemetry(spark, data_dir), read_vehicles(spark, data_dir)


def stored_vehicle_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle health dataset, store it as Parquet and return the stored copy.

    Every risk report reads this small stored table, so telemetry is scanned
    once per run and the fleet maximum never rescans it.
    """
    telemetry, vehicles = _inputs(spark, data_dir)
    return storage.stage_parquet(spark, vehicle_health(telemetry, vehicles), fresh_folder(spark, "vehicle_health"))


def vehicle_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle health measures and flag counts, stored as Parquet; the stored copy is returned."""
    return stored_vehicle_health(spark, data_dir)


def weighted_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle health plus the weighted raw risk (3 overspeed, 2 low fuel, 3 overheat)."""
    return weighted_risk(stored_vehicle_health(spark, data_dir))


def normalized_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle risk scaled 0-10 against the riskiest vehicle of the fleet."""
    return normalized_risk(weighted_risk(stored_vehicle_health(spark, data_dir)))


def risky_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose normalised risk is above 5, for follow-up."""
    return risky_vehicles(normalized_risk(weighted_risk(stored_vehicle_health(spark, data_dir))))


def intervention_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest vehicles, ranked, to prioritise interventions."""
    return intervention_ranking(normalized_risk(weighted_risk(stored_vehicle_health(spark, data_dir))))


def plant_model_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engine temperature and overheat readings per plant and model."""
    return plant_model_summary(*_inputs(spark, data_dir))


def plant_model_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant/model scores, stored as Parquet; the stored copy is returned."""
    summary = storage.stage_parquet(
        spark, plant_model_summary(*_inputs(spark, data_dir)), fresh_folder(spark, "plant_model_summary")
    )
    scored = plant_model_score(summary)
    return storage.stage_parquet(spark, scored, fresh_folder(spark, "plant_model_score"))


def daily_vehicle_health_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The day-partitioned health table, refreshed with the telemetry of ``data_dir`` and read back.

    In ``table_dir`` (a new folder by default) a run replaces the days that its telemetry has and leaves others as they are.
    """
    telemetry, vehicles = _inputs(spark, data_dir)
    table_dir = table_dir or fresh_folder(spark, "daily_vehicle_health")
    write_daily_health(daily_vehicle_health(telemetry, vehicles), table_dir)
    return spark.read.parquet(table_dir).select(*DAILY_COLUMNS)


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

VEHICLE_HEALTH_SQL = """
SELECT t.vehicle_id, v.model, v.plant,
       avg(t.speed) AS avg_speed, avg(t.engine_temp) AS avg_engine_temp, avg(t.fuel_level) AS avg_fuel_level,
       CAST(count(*) FILTER (WHERE t.speed > 90) AS BIGINT) AS overspeed_events,
       CAST(count(*) FILTER (WHERE t.fuel_level < 20) AS BIGINT) AS low_fuel_events,
       CAST(count(*) FILTER (WHERE t.engine_temp > 110) AS BIGINT) AS overheat_events
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
GROUP BY t.vehicle_id, v.model, v.plant
"""

WEIGHTED_RISK_SQL = f"""
SELECT *, CAST(3 * overspeed_events + 2 * low_fuel_events + 3 * overheat_events AS BIGINT) AS raw_risk
FROM ({VEHICLE_HEALTH_SQL}) h
"""

NORMALIZED_RISK_SQL = f"""
SELECT *, raw_risk / nullif((SELECT max(raw_risk) FROM ({WEIGHTED_RISK_SQL}) m), 0) * 10 AS risk_score
FROM ({WEIGHTED_RISK_SQL}) w
"""

RISKY_VEHICLES_SQL = f"SELECT * FROM ({NORMALIZED_RISK_SQL}) n WHERE risk_score > 5"

INTERVENTION_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY raw_risk DESC, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, model, plant, raw_risk, risk_score
FROM ({NORMALIZED_RISK_SQL}) n
ORDER BY raw_risk DESC, vehicle_id
LIMIT 10
"""

PLANT_MODEL_SUMMARY_SQL = """
SELECT v.plant, v.model, avg(t.engine_temp) AS avg_engine_temp,
       CAST(count(*) FILTER (WHERE t.engine_temp > 110) AS BIGINT) AS overheat_events
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
GROUP BY v.plant, v.model
"""

PLANT_MODEL_SCORE_SQL = f"""
WITH s AS ({PLANT_MODEL_SUMMARY_SQL})
SELECT s.*, 100 - (50 * avg_engine_temp / nullif((SELECT max(avg_engine_temp) FROM s), 0)
                 + 50 * overheat_events / nullif((SELECT max(overheat_events) FROM s), 0)) AS health_score
FROM s
"""

DAILY_VEHICLE_HEALTH_SQL = """
WITH h AS (
  SELECT CAST(t.event_time AS DATE) AS day, t.vehicle_id, v.model, v.plant,
         avg(t.speed) AS avg_speed, avg(t.engine_temp) AS avg_engine_temp, avg(t.fuel_level) AS avg_fuel_level,
         CAST(count(*) FILTER (WHERE t.speed > 90) AS BIGINT) AS overspeed_events,
         CAST(count(*) FILTER (WHERE t.fuel_level < 20) AS BIGINT) AS low_fuel_events,
         CAST(count(*) FILTER (WHERE t.engine_temp > 110) AS BIGINT) AS overheat_events
  FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, CAST(3 * overspeed_events + 2 * low_fuel_events + 3 * overheat_events AS BIGINT) AS raw_risk FROM h
)
SELECT r.*, raw_risk / nullif(max(raw_risk) OVER (PARTITION BY day), 0) * 10 AS risk_score FROM r
"""
