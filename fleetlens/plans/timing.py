"""Timing comparisons: join strategies, held aggregates, file formats and salting.

Each variant is forced to full evaluation with the ``noop`` sink (every row is
produced, nothing is written), warmed up once and then timed ``runs`` times;
the median wall time is reported with the variant's row count. The tables
returned are small result tables built from these measurements.
"""

from __future__ import annotations

import statistics
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.features import SPEED_LABELS, band
from fleetlens.operators import joins
from fleetlens.operators.layout import held, partitions_for
from fleetlens.plans import enrichment
from fleetlens.plans.speed import FIXED_BAND_EDGES, vehicle_city_profile
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_telemetry, read_vehicles

RUNS = 3

TIMING_SCHEMA = "variant string, seconds double, rows bigint, fastest boolean, spill_bytes bigint"


def run_noop(df: DataFrame) -> None:
    """Evaluate every row of ``df`` without storing it."""
    df.write.format("noop").mode("overwrite").save()


def median_seconds(action: Callable[[], object], runs: int = RUNS) -> float:
    action()
    times = []
    for _ in range(runs):
        start = time.perf_counter()
        action()
        times.append(time.perf_counter() - start)
    return statistics.median(times)


# The parts of the event log that tell which tasks belong to a job group and what they spilled.
EVENT_SCHEMA = (
    "Event string, `Stage ID` bigint, `Stage IDs` array<bigint>, Properties struct<`spark.jobGroup.id`: string>, "
    "`Task Metrics` struct<`Memory Bytes Spilled`: bigint, `Disk Bytes Spilled`: bigint>"
)


def _spill_bytes(spark: SparkSession, group: str) -> int | None:
    """Bytes spilled (memory + disk) by the jobs of a job group; null when no event log can be read.

    The log may be one file or, when it is rolling, a folder of files.
    """
    log_dir = spark.conf.get("spark.eventLog.dir", None)
    if spark.conf.get("spark.eventLog.enabled", "false").lower() != "true" or not log_dir:
        return None
    app = spark.sparkContext.applicationId
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{app}*")
    try:
        lines = reader.text(log_dir)
        events = lines.where(F.col("value").contains("SparkListener")).select(F.from_json("value", EVENT_SCHEMA).alias("e")).select("e.*")
        jobs = events.where(
            (F.col("Event") == "SparkListenerJobStart") & (F.col("Properties.`spark.jobGroup.id`") == group)
        ).select(F.explode("Stage IDs").alias("stage"))
        tasks = events.where(F.col("Event") == "SparkListenerTaskEnd").select(
            F.col("Stage ID").alias("stage"),
            (F.col("Task Metrics.`Memory Bytes Spilled`") + F.col("Task Metrics.`Disk Bytes Spilled`")).alias("spill"),
        )
        total = tasks.join(jobs.distinct(), "stage", "left_semi").agg(F.sum("spill")).first()[0]
    except AnalysisException:
        return None
    return int(total or 0)


def compare(spark: SparkSession, variants: dict[str, DataFrame], runs: int = RUNS) -> DataFrame:
    """Median noop-sink time, row count and spill per variant; the fastest is flagged."""
    results = []
    for name, df in variants.items():
        group = f"fleetlens-timing-{name}-{uuid.uuid4().hex[:8]}"
        spark.sparkContext.setJobGroup(group, f"timing {name}")
        try:
            seconds = median_seconds(lambda d=df: run_noop(d), runs)
            rows = df.count()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        results.append((name, seconds, rows, _spill_bytes(spark, group)))
    best = min(r[1] for r in results)
    return spark.createDataFrame(
        [(n, s, r, s == best, sp) for n, s, r, sp in results], TIMING_SCHEMA
    )


def join_strategy_timing_job(spark: SparkSession, data_dir: str, runs: int = RUNS) -> DataFrame:
    """Median noop-sink time of the broadcast, sort-merge, pre-partitioned and salted joins.

    The pre-partitioned join gets as many partitions as the readings need.
    """
    telemetry, vehicles = read_telemetry(spark, data_dir), read_vehicles(spark, data_dir)
    partitions = partitions_for(telemetry)
    variants = {
        "broadcast": joins.enrich(telemetry, vehicles, strategy="broadcast"),
        "sort_merge": joins.enrich(telemetry, vehicles, strategy="merge"),
        "prepartitioned": joins.enrich(joins.prepartitioned(telemetry, partitions), vehicles, strategy="auto"),
        "salted": joins.enrich(telemetry, vehicles, strategy="salted"),
    }
    return compare(spark, variants, runs)


def cached_band_timing_job(spark: SparkSession, data_dir: str, runs: int = RUNS) -> DataFrame:
    """Three fixed band counts, recomputing the per-vehicle aggregate each time or reading it held."""
    profile = vehicle_city_profile(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))
    label = band("avg_speed", list(FIXED_BAND_EDGES), SPEED_LABELS)

    def three_counts(df: DataFrame) -> list[int]:
        return [df.where(label == F.lit(lb)).count() for lb in SPEED_LABELS]

    uncached = median_seconds(lambda: three_counts(profile), runs)
    with held(profile) as kept:
        kept.count()
        cached = median_seconds(lambda: three_counts(kept), runs)
        vehicles = kept.count()
    rows = [("uncached", uncached, vehicles), ("cached", cached, vehicles)]
    best = min(uncached, cached)
    return spark.createDataFrame([(n, s, r, s == best, None) for n, s, r in rows], TIMING_SCHEMA)


def format_scan_timing_job(spark: SparkSession, data_dir: str, runs: int = RUNS) -> DataFrame:
    """The same filtered per-vehicle count over a CSV copy and a Parquet copy of telemetry."""
    telemetry = read_telemetry(spark, data_dir)
    csv_dir, parquet_dir = fresh_folder(spark, "scan_csv"), fresh_folder(spark, "scan_parquet")
    storage.write_csv(telemetry, csv_dir)
    storage.write_parquet(telemetry, parquet_dir)

    def query(df: DataFrame) -> DataFrame:
        return df.where(F.col("speed") > 50).groupBy("vehicle_id").agg(F.count("*").alias("readings"))

    variants = {
        "csv": query(storage.read_csv(spark, csv_dir, TELEMETRY_SCHEMA)),
        "parquet": query(storage.read_parquet(spark, parquet_dir, TELEMETRY_SCHEMA)),
    }
    return compare(spark, variants, runs)


def salting_timing_job(spark: SparkSession, data_dir: str, runs: int = RUNS) -> DataFrame:
    """The skewed shuffled join against the two-way salted join on the hot-key readings."""
    variants = {
        "skewed": enrichment.skewed_vehicle_counts_job(spark, data_dir),
        "salted": enrichment.salted_vehicle_counts_job(spark, data_dir),
    }
    return compare(spark, variants, runs)
