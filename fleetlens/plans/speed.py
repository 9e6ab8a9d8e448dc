"""Speed, temperature and efficiency reports.

As in :mod:`fleetlens.plans.health`, reports that join the registry reduce
telemetry to per-vehicle sums and counts first, so the join sees one row per
vehicle and a hot vehicle is absorbed by partial aggregation. Band counts are
one global aggregate (a few counters per task) unpivoted to one row per band,
so every band is present even when empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.features import SPEED_LABELS, band, engine_stress, reading_features, speed_category
from fleetlens.operators import joins
from fleetlens.operators.checks import same_rows
from fleetlens.operators.layout import held
from fleetlens.operators.replicate import LOAD_TEST_TAGS, replicate_tagged
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_telemetry, read_vehicles

# Fixed band edges on a vehicle's mean speed: low <= 40 < medium <= 80 < high.
FIXED_BAND_EDGES: tuple[float, float] = (40.0, 80.0)
# Quantiles used as band edges.
BAND_QUANTILES: tuple[float, float] = (0.33, 0.66)
# Relative accuracy of the quantile sketch (Spark's percentile_approx accuracy).
QUANTILE_ACCURACY = 10000


def fast_speed_by_model(telemetry: DataFrame, vehicles: DataFrame, above: int = 60) -> DataFrame:
    """Mean speed per registry model over readings faster than ``above``."""
    fast = telemetry.where(F.col("speed") > F.lit(above))
    per_vehicle = fast.groupBy("vehicle_id").agg(F.sum("speed").alias("_s"), F.count("speed").alias("_n"))
    joined = per_vehicle.join(vehicles.select("vehicle_id", "model"), "vehicle_id")
    return joined.groupBy("model").agg(F.try_divide(F.sum("_s"), F.sum("_n")).cast("double").alias("avg_speed"))


def vehicle_city_profile(telemetry: DataFrame, vehicles: DataFrame, moving_above: int = 10) -> DataFrame:
    """Per vehicle over readings faster than ``moving_above``: mean speed and temperature,
    top speed and least fuel used per reading, with the home city."""
    moving = telemetry.where(F.col("speed") > F.lit(moving_above))
    per_vehicle = moving.groupBy("vehicle_id").agg(
        F.sum("speed").alias("_s"),
        F.count("speed").alias("_sn"),
        F.sum("engine_temp").alias("_t"),
        F.count("engine_temp").alias("_tn"),
        F.max("speed").alias("max_speed"),
        F.min("fuel_consumed").alias("min_fuel"),
    )
    joined = per_vehicle.join(vehicles.select("vehicle_id", "city"), "vehicle_id")
    return joined.select(
        "vehicle_id",
        "city",
        F.try_divide(F.col("_s"), F.col("_sn")).cast("double").alias("avg_speed"),
        F.try_divide(F.col("_t"), F.col("_tn")).cast("double").alias("avg_temp"),
        F.col("max_speed").cast("int"),
        F.col("min_fuel").cast("double"),
    )


def speed_quantiles(
    profile: DataFrame, probs: Sequence[float] = BAND_QUANTILES, accuracy: int = QUANTILE_ACCURACY, exact: bool = False
) -> DataFrame:
    """One row ``q33, q66``: approximate (sketch) or exact (discrete) quantiles of avg_speed.

    Both are distributed aggregates; the sketch merges per-task summaries of
    bounded size, the exact form sorts the values of the (small) profile.
    """
    names = [f"q{round(p * 100)}" for p in probs]
    if exact:
        cols = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY avg_speed)") for p in probs]
        return profile.agg(*[c.cast("double").alias(n) for c, n in zip(cols, names)])
    qs = F.percentile_approx("avg_speed", list(probs), accuracy)
    return profile.agg(qs.alias("_q")).select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def band_counts(profile: DataFrame, edges: Sequence[Column | float], labels: Sequence[str] = SPEED_LABELS) -> DataFrame:
    """Vehicles per band of avg_speed (upper-closed edges); every band present, 0 when empty."""
    label = band("avg_speed", edges, labels)
    wide = profile.agg(*[F.count_if(label == F.lit(lb)).alias(f"_{i}") for i, lb in enumerate(labels)])
    rows = F.array(
        *[F.struct(F.lit(lb).alias("band"), F.col(f"_{i}").cast("bigint").alias("vehicles")) for i, lb in enumerate(labels)]
    )
    return wide.select(F.inline(rows))


def quantile_speed_bands(profile: DataFrame, exact: bool = False) -> DataFrame:
    """Band counts whose edges are the 33rd and 66th percentiles of avg_speed."""
    q = speed_quantiles(profile, exact=exact)
    edges = [q.select(c).scalar() for c in q.columns]
    return band_counts(profile, edges)


def fixed_speed_bands(profile: DataFrame, edges: Sequence[float] = FIXED_BAND_EDGES) -> DataFrame:
    return band_counts(profile, list(edges))


def cached_band_counts(
    spark: SparkSession, profile: DataFrame, edges: Sequence[float] = FIXED_BAND_EDGES, labels: Sequence[str] = SPEED_LABELS
) -> DataFrame:
    """The three band counts answered from one held per-vehicle aggregate.

    The aggregate is computed once into executor memory, each band is counted
    from the held copy, and the copy is released before returning.
    """
    label = band("avg_speed", list(edges), labels)
    with held(profile.select("avg_speed")) as kept:
        counts = [kept.where(label == F.lit(lb)).count() for lb in labels]
    return spark.createDataFrame(list(zip(labels, counts)), "band string, vehicles bigint")


def city_type_temperature(telemetry: DataFrame, vehicles: DataFrame, strategy: str = "merge", above: int = 30) -> DataFrame:
    """Mean engine temperature per (city, vehicle_type) over readings faster than ``above``."""
    fast = telemetry.where(F.col("speed") > F.lit(above)).select("vehicle_id", "engine_temp")
    dim = vehicles.select("vehicle_id", "city", "vehicle_type")
    joined = joins.enrich(fast, dim, "vehicle_id", strategy=strategy)
    return joined.groupBy("city", "vehicle_type").agg(F.avg("engine_temp").cast("double").alias("avg_temp"))


def fast_vehicle_temperature(telemetry: DataFrame, above: int = 50) -> DataFrame:
    """Mean engine temperature per vehicle id as stored over readings faster than ``above``."""
    return (
        telemetry.where(F.col("speed") > F.lit(above))
        .groupBy("vehicle_id")
        .agg(F.avg("engine_temp").cast("double").alias("avg_engine_temp"))
    )


def fuel_efficiency(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distance per litre for each registered vehicle with readings (rows with both measures)."""
    used = F.col("distance").isNotNull() & F.col("fuel_consumed").isNotNull()
    per_vehicle = telemetry.groupBy("vehicle_id").agg(
        F.coalesce(F.sum(F.when(used, F.col("distance"))), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.sum(F.when(used, F.col("fuel_consumed"))), F.lit(0.0)).alias("total_fuel"),
    )
    joined = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type", "fuel_type"), "vehicle_id")
    return joined.select(
        "vehicle_id",
        "vehicle_type",
        "fuel_type",
        "total_distance",
        "total_fuel",
        F.try_divide(F.col("total_distance"), F.col("total_fuel")).alias("km_per_litre"),
    )


def stress_by_speed_category(telemetry: DataFrame, labels: Sequence[str] = SPEED_LABELS) -> DataFrame:
    """Readings and mean engine stress per speed category; all three categories always present."""
    cat = speed_category()
    stress = engine_stress()
    aggs = []
    for i, lb in enumerate(labels):
        inside = cat == F.lit(lb)
        aggs += [
            F.count_if(inside).alias(f"_n{i}"),
            F.sum(F.when(inside, stress)).alias(f"_s{i}"),
            F.count(F.when(inside, stress)).alias(f"_c{i}"),
        ]
    wide = telemetry.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lb).alias("speed_category"),
                F.col(f"_n{i}").cast("bigint").alias("readings"),
                F.try_divide(F.col(f"_s{i}"), F.col(f"_c{i}")).cast("double").alias("avg_engine_stress"),
            )
            for i, lb in enumerate(labels)
        ]
    )
    return wide.select(F.inline(rows))


def replicated_features(telemetry: DataFrame, tags: Sequence[int] = LOAD_TEST_TAGS) -> DataFrame:
    """The load-test table: tagged copies of telemetry with speed category and engine stress."""
    return replicate_tagged(telemetry, tags).withColumns(
        {"speed_category": speed_category(), "engine_stress": engine_stress()}
    )


def vehicle_averages(replicated: DataFrame) -> DataFrame:
    """Mean speed and fuel level per vehicle id as stored (null is one group)."""
    return replicated.groupBy("vehicle_id").agg(
        F.avg("speed").cast("double").alias("avg_speed"), F.avg("fuel_level").cast("double").alias("avg_fuel_level")
    )


def reading_feature_table(telemetry: DataFrame) -> DataFrame:
    """Per reading: ids, threshold flags, speed category and engine stress."""
    return reading_features(telemetry).select(
        "msg_id",
        "received_at",
        "vehicle_id",
        "event_time",
        "is_overspeed",
        "is_low_fuel",
        "is_overheat",
        "speed_category",
        F.col("engine_stress").cast("int"),
    )


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_telemetry(spark, data_dir), read_vehicles(spark, data_dir)


def fast_speed_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per model over readings faster than 60."""
    return fast_speed_by_model(*_inputs(spark, data_dir))


def vehicle_city_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle over moving readings: mean speed and temperature, top speed, least fuel."""
    return vehicle_city_profile(*_inputs(spark, data_dir))


def stored_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-vehicle profile stored as Parquet: bands and quantiles read it without rescanning telemetry."""
    return storage.stage_parquet(
        spark, vehicle_city_profile(*_inputs(spark, data_dir)), fresh_folder(spark, "vehicle_city_profile")
    )


def avg_speed_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 33rd and 66th percentiles of per-vehicle mean speed."""
    return speed_quantiles(stored_city_profile(spark, data_dir))


def quantile_speed_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per speed band with quantile edges."""
    return quantile_speed_bands(stored_city_profile(spark, data_dir))


def fixed_speed_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per speed band with edges 40 and 80."""
    return fixed_speed_bands(vehicle_city_profile(*_inputs(spark, data_dir)))


def cached_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed band counts answered from a held per-vehicle aggregate."""
    return cached_band_counts(spark, vehicle_city_profile(*_inputs(spark, data_dir)))


def city_type_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a sort-merge join and with the registry broadcast; fail if they disagree."""
    telemetry, vehicles = _inputs(spark, data_dir)
    merged = city_type_temperature(telemetry, vehicles, "merge")
    broadcast = city_type_temperature(telemetry, vehicles, "broadcast")
    broadcast = storage.stage_parquet(spark, broadcast, fresh_folder(spark, "city_type_temperature"))
    if not same_rows(merged, broadcast):
        raise RuntimeError("sort-merge and broadcast joins gave different rows")
    return broadcast


def fast_vehicle_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store telemetry as CSV and Parquet, query both copies, check they agree, return the Parquet result."""
    telemetry = read_telemetry(spark, data_dir)
    csv_dir = fresh_folder(spark, "telemetry_csv")
    parquet_dir = fresh_folder(spark, "telemetry_parquet")
    storage.write_csv(telemetry, csv_dir)
    storage.write_parquet(telemetry, parquet_dir)
    from_csv = fast_vehicle_temperature(storage.read_csv(spark, csv_dir, TELEMETRY_SCHEMA))
    from_parquet = fast_vehicle_temperature(storage.read_parquet(spark, parquet_dir, TELEMETRY_SCHEMA))
    if not same_rows(from_csv, from_parquet):
        raise RuntimeError("CSV and Parquet copies gave different results")
    return from_parquet


def fuel_efficiency_by_vehicle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per litre for each registered vehicle with readings."""
    return fuel_efficiency(*_inputs(spark, data_dir))


def stress_by_speed_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean engine stress per speed category."""
    return stress_by_speed_category(read_telemetry(spark, data_dir))


def vehicle_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle mean speed and fuel level over the 21-fold load-test table."""
    return vehicle_averages(replicated_features(read_telemetry(spark, data_dir)))


def reading_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reading flags, speed category and engine stress."""
    return reading_feature_table(read_telemetry(spark, data_dir))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

FAST_SPEED_BY_MODEL_SQL = """
SELECT v.model, avg(t.speed) AS avg_speed
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
WHERE t.speed > 60
GROUP BY v.model
"""

VEHICLE_CITY_PROFILE_SQL = """
SELECT t.vehicle_id, v.city, avg(t.speed) AS avg_speed, avg(t.engine_temp) AS avg_temp,
       max(t.speed) AS max_speed, min(t.fuel_consumed) AS min_fuel
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
WHERE t.speed > 10
GROUP BY t.vehicle_id, v.city
"""

FIXED_SPEED_BANDS_SQL = f"""
WITH p AS ({VEHICLE_CITY_PROFILE_SQL}),
b(band, ord) AS (VALUES ('low', 1), ('medium', 2), ('high', 3))
SELECT b.band, CAST(count(p.vehicle_id) AS BIGINT) AS vehicles
FROM b LEFT JOIN p ON b.band = CASE WHEN p.avg_speed <= 40 THEN 'low'
                                     WHEN p.avg_speed <= 80 THEN 'medium' ELSE 'high' END
GROUP BY b.band, b.ord ORDER BY b.ord
"""

CITY_TYPE_TEMPERATURE_SQL = """
SELECT v.city, v.vehicle_type, avg(t.engine_temp) AS avg_temp
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
WHERE t.speed > 30
GROUP BY v.city, v.vehicle_type
"""

FAST_VEHICLE_TEMPERATURE_SQL = """
SELECT vehicle_id, avg(engine_temp) AS avg_engine_temp FROM telemetry WHERE speed > 50 GROUP BY vehicle_id
"""

FUEL_EFFICIENCY_SQL = """
SELECT t.vehicle_id, v.vehicle_type, v.fuel_type,
       coalesce(sum(t.distance) FILTER (WHERE t.distance IS NOT NULL AND t.fuel_consumed IS NOT NULL), 0) AS total_distance,
       coalesce(sum(t.fuel_consumed) FILTER (WHERE t.distance IS NOT NULL AND t.fuel_consumed IS NOT NULL), 0) AS total_fuel,
       coalesce(sum(t.distance) FILTER (WHERE t.distance IS NOT NULL AND t.fuel_consumed IS NOT NULL), 0)
         / nullif(coalesce(sum(t.fuel_consumed) FILTER (WHERE t.distance IS NOT NULL AND t.fuel_consumed IS NOT NULL), 0), 0)
         AS km_per_litre
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
GROUP BY t.vehicle_id, v.vehicle_type, v.fuel_type
"""

STRESS_BY_SPEED_CATEGORY_SQL = """
WITH c(speed_category, ord) AS (VALUES ('low', 1), ('medium', 2), ('high', 3)),
r AS (SELECT CASE WHEN speed < 40 THEN 'low' WHEN speed < 80 THEN 'medium' ELSE 'high' END AS speed_category,
             engine_temp * speed AS engine_stress FROM telemetry)
SELECT c.speed_category, CAST(count(r.speed_category) AS BIGINT) AS readings, avg(r.engine_stress) AS avg_engine_stress
FROM c LEFT JOIN r ON c.speed_category = r.speed_category
GROUP BY c.speed_category, c.ord ORDER BY c.ord
"""

VEHICLE_AVERAGES_SQL = """
SELECT vehicle_id, avg(speed) AS avg_speed, avg(fuel_level) AS avg_fuel_level FROM telemetry GROUP BY vehicle_id
"""

READING_FEATURES_SQL = """
SELECT msg_id, received_at, vehicle_id, event_time,
       CASE WHEN speed > 90 THEN 1 ELSE 0 END AS is_overspeed,
       CASE WHEN fuel_level < 20 THEN 1 ELSE 0 END AS is_low_fuel,
       CASE WHEN engine_temp > 110 THEN 1 ELSE 0 END AS is_overheat,
       CASE WHEN speed < 40 THEN 'low' WHEN speed < 80 THEN 'medium' ELSE 'high' END AS speed_category,
       CAST(engine_temp * speed AS INTEGER) AS engine_stress
FROM telemetry
"""

# Exact quantiles (smallest value whose 1-based rank r has r >= p x n); the sketch's answer lies within its rank error.
AVG_SPEED_QUANTILES_SQL = f"""
WITH p AS ({VEHICLE_CITY_PROFILE_SQL}),
r AS (SELECT avg_speed, row_number() OVER (ORDER BY avg_speed) AS rk, count(*) OVER () AS n FROM p)
SELECT max(avg_speed) FILTER (WHERE rk = greatest(1, ceil(0.33 * n))) AS q33,
       max(avg_speed) FILTER (WHERE rk = greatest(1, ceil(0.66 * n))) AS q66
FROM r
"""

QUANTILE_SPEED_BANDS_SQL = f"""
WITH p AS ({VEHICLE_CITY_PROFILE_SQL}), q AS ({AVG_SPEED_QUANTILES_SQL}),
b(band, ord) AS (VALUES ('low', 1), ('medium', 2), ('high', 3))
SELECT b.band, CAST(count(p.vehicle_id) AS BIGINT) AS vehicles
FROM b LEFT JOIN (SELECT p.*, CASE WHEN avg_speed <= q.q33 THEN 'low' WHEN avg_speed <= q.q66 THEN 'medium' ELSE 'high' END AS band
                  FROM p, q) p ON b.band = p.band
GROUP BY b.band, b.ord ORDER BY b.ord
"""
