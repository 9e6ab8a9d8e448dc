"""How many vehicles drove and how fast, for any span of days, from small daily summaries.

A summary is one row for each day with two sketches: one counts different vehicles, the other answers
quantiles of speed. Sketches of several days merge into that of the whole span, so a question about any
span reads a few rows and no telemetry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.usage import registered
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles

#: Size of the vehicle sketch, as a power of two: a standard error of 0.8 %.
VEHICLE_SKETCH = 14
#: Size of the speed sketch: ranks are off by less than half a percent.
SPEED_SKETCH = 1024
QUANTILES = {"speed_p50": 0.5, "speed_p95": 0.95}
SPAN_DAYS = (1, 7, 30)


def daily_summaries(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row for each event day with readings of registered vehicles: ``day``, ``vehicles``, ``speeds`` and ``n_speeds``."""
    used = registered(telemetry.select("vehicle_id", "event_time", F.col("speed").cast("bigint").alias("speed")), vehicles)
    return used.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("vehicle_id", VEHICLE_SKETCH).alias("vehicles"),
        F.kll_sketch_agg_bigint("speed", SPEED_SKETCH).alias("speeds"),
        F.count("speed").alias("n_speeds"),
    )


def use_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` with at least one summarised day, with their ``vehicles`` and quantiles of speed.

    ``spans`` has a ``first_day`` and a ``last_day``, both included; its other columns stay. Days without a summary add nothing.
    """
    days = spans.withColumn("day", F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))))
    merged = days.join(summaries, "day").groupBy(*spans.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
        # A day without speeds has no quantiles to merge.
        F.kll_merge_agg_bigint(F.when(F.col("n_speeds") > 0, F.col("speeds"))).alias("speeds"),
        F.sum("n_speeds").alias("n_speeds"),
    )
    quantiles = {
        name: F.when(F.col("n_speeds") > 0, F.kll_sketch_get_quantile_bigint("speeds", F.lit(q))).cast("double") for name, q in QUANTILES.items()
    }
    return merged.withColumns(quantiles).drop("speeds", "n_speeds")


def trailing_spans(summaries: DataFrame, lengths: Sequence[int] = SPAN_DAYS) -> DataFrame:
    """The spans of each length in days that end with a summarised day."""
    days = summaries.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, lengths))).alias("span_days"))
    return days.select("last_day", "span_days", F.date_sub("last_day", F.col("span_days") - 1).alias("first_day"))


def fleet_use_by_span_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Vehicles and speeds of the 1, 7 and 30 days up to each day.

    Summaries are stored by day in ``table_dir`` (a new folder by default), where they replace those of the same days only.
    """
    table_dir = table_dir or fresh_folder(spark, "daily_use")
    storage.replace_days(daily_summaries(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir)), table_dir)
    summaries = spark.read.parquet(table_dir)
    return use_in_spans(summaries, trailing_spans(summaries)).select("last_day", "span_days", "vehicles", *QUANTILES)
