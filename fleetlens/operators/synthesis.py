"""Repeatable synthetic data and skew injection, as Spark jobs.

Every random value is a keyed draw (:mod:`fleetlens.functions.draws`), so a
table regenerates identically whatever the partitioning, and two queries over
the same input agree. Grids are generated per vehicle with ``explode`` of a
timestamp sequence: the work is spread over the registry's partitions and no
cross join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.draws import bulk_uniform, keyed_uniform, message_uniform, tick_text

# The hot vehicle that skew tests push readings onto.
HOT_VEHICLE = "VH000000007"

# Home-city and sales-region draws: (label, upper bound of the cumulative draw); the last label takes the rest.
CITY_WEIGHTS: tuple[tuple[str, float], ...] = (("Bangalore", 0.30), ("Mumbai", 0.72), ("Delhi", 1.0))
REGION_WEIGHTS: tuple[tuple[str, float], ...] = (("South", 0.7), ("North", 1.0))

# Speed redraw ranges by vehicle type: (type, low, width); other types use the default.
CLASS_SPEED_RANGES: tuple[tuple[str, float, float], ...] = (("Truck", 20.0, 20.0), ("SUV", 40.0, 40.0))
DEFAULT_SPEED_RANGE: tuple[float, float] = (80.0, 40.0)

# Target rows per task when a small table is expanded into a large one.
ROWS_PER_PARTITION = 500_000

GRID_START = "2025-06-01 00:00:00"
GRID_STOP = "2025-06-10 00:00:00"
MONTH_DAYS = 30


def spread_for_expansion(df: DataFrame, factor: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Spread a small table over enough partitions that expanding each row ``factor``-fold
    gives about ``rows_per_partition`` rows per task.

    A registry often sits in one file and one partition; without this, a grid of
    thousands of ticks per vehicle would be generated by a single task. Counting
    the small table is one cheap job; the round-robin shuffle moves only its rows.
    """
    rows = df.count()
    partitions = max(1, math.ceil(rows * factor / rows_per_partition))
    return df.repartition(partitions)


def _ticks(start: str, stop: str, step_minutes: int) -> int:
    from datetime import datetime

    fmt = "%Y-%m-%d %H:%M:%S"
    span = datetime.strptime(stop, fmt) - datetime.strptime(start, fmt)
    return int(span.total_seconds() // (step_minutes * 60)) + 1


def ntz(text: str) -> Column:
    """A timestamp_ntz literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp_ntz(F.lit(text))


def expand_registry(vehicles: DataFrame, copies: int = 20, key: str = "vehicle_id") -> DataFrame:
    """Each row becomes ``copies`` rows with the key suffixed ``_1`` .. ``_<copies>``."""
    n = F.explode(F.sequence(F.lit(1), F.lit(copies)))
    return (
        vehicles.withColumn("_n", n)
        .withColumn(key, F.concat(F.col(key), F.lit("_"), F.col("_n").cast("string")))
        .select(*vehicles.columns)
    )


def weighted_choice(u: Column, weights: Sequence[tuple[str, float]]) -> Column:
    """Label whose cumulative bound first exceeds the draw ``u``."""
    expr = None
    for label, bound in weights[:-1]:
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def assign_city_region(vehicles: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """A weighted home city and an independent weighted sales region per vehicle."""
    return vehicles.select(
        key,
        weighted_choice(keyed_uniform("city", key), CITY_WEIGHTS).alias("city"),
        weighted_choice(keyed_uniform("region", key), REGION_WEIGHTS).alias("region"),
    )


def jitter_integer(df: DataFrame, column: str, width: int = 3, tag: str = "year", key: str = "vehicle_id") -> DataFrame:
    """Add a repeatable 0 .. width-1 to an integer column; null stays null."""
    shift = F.floor(F.lit(width) * keyed_uniform(tag, key))
    return df.withColumn(column, (F.col(column) + shift).cast("bigint"))


def assign_driver_ids(vehicles: DataFrame) -> DataFrame:
    """A new unique driver id per vehicle (unique across partitions, not consecutive)."""
    return vehicles.select("vehicle_id", F.monotonically_increasing_id().alias("driver_id"))


def time_grid(
    vehicles: DataFrame,
    start: str = GRID_START,
    stop: str = GRID_STOP,
    step: str = "5 minutes",
    inclusive: bool = True,
    time_col: str = "event_time",
) -> DataFrame:
    """One row per vehicle and tick from ``start`` to ``stop`` (``stop`` included when ``inclusive``)."""
    ticks = F.sequence(ntz(start), ntz(stop), F.expr(f"INTERVAL {step}"))
    grid = vehicles.select("vehicle_id", F.explode(ticks).alias(time_col))
    if not inclusive:
        grid = grid.where(F.col(time_col) < ntz(stop))
    return grid


def _grid_draw(tags: str | Sequence[str], time_col: str = "event_time") -> Column:
    return bulk_uniform(tags, "vehicle_id", time_col)


def uniform_measures(grid: DataFrame, time_col: str = "event_time") -> DataFrame:
    """speed 0-99 (int), distance [0, 5), fuel_consumed [0, 2) drawn per vehicle and tick."""
    drawn = _grid_draw(["speed", "dist", "fuel"], time_col)
    return grid.withColumns(
        {
            "speed": F.floor(F.lit(100) * drawn["speed"]).cast("int"),
            "distance": F.lit(5.0) * drawn["dist"],
            "fuel_consumed": F.lit(2.0) * drawn["fuel"],
        }
    )


def correlated_engine_temp(
    df: DataFrame, slope: float = 0.7, base: float = 60.0, noise: float = 30.0, time_col: str = "event_time"
) -> DataFrame:
    """engine_temp = slope x speed + base + noise x u('temp'), in [base, slope x 99 + base + noise)."""
    temp = F.lit(slope) * F.col("speed") + F.lit(base) + F.lit(noise) * _grid_draw("temp", time_col)
    return df.withColumn("engine_temp", temp)


def grid_readings(
    vehicles: DataFrame, copies: int = 32, spike_rate: float = 0.05, spike_max: float = 120.0
) -> DataFrame:
    """The benchmark readings: grid, correlated measures, ``copies`` copies, per-copy speed spikes.

    Measures are drawn once per (vehicle, tick) and shared by the copies; only
    the spike draws are keyed on the copy number.
    """
    spread = spread_for_expansion(vehicles.select("vehicle_id"), _ticks(GRID_START, GRID_STOP, 5) * copies)
    base = correlated_engine_temp(uniform_measures(time_grid(spread)))
    keyed = base.withColumn("_key", F.concat_ws("|", "vehicle_id", tick_text("event_time")))
    copied = keyed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    spiked = F.when(
        bulk_uniform("spike", "_key", "copy") < F.lit(spike_rate), F.lit(spike_max) * bulk_uniform("spike_value", "_key", "copy")
    ).otherwise(F.col("speed").cast("double"))
    return copied.select(
        "vehicle_id",
        "event_time",
        F.col("copy").cast("int").alias("copy"),
        spiked.alias("speed"),
        "distance",
        "fuel_consumed",
        "engine_temp",
    )


def month_readings(vehicles: DataFrame, start: str = GRID_START, days: int = MONTH_DAYS) -> DataFrame:
    """A month of 5-minute readings per vehicle, end excluded, with uniform integer sensors.

    speed 0-120, engine_temp 70-120, fuel_level 10-100, lat 12.9 + u and lon
    77.5 + u rounded half up to 5 decimals; draws keyed on vehicle and tick.
    """
    stop = F.timestamp_add("DAY", F.lit(days), ntz(start))
    ticks = F.sequence(ntz(start), stop, F.expr("INTERVAL 5 minutes"))
    spread = spread_for_expansion(vehicles.select("vehicle_id"), days * 288)
    grid = spread.select("vehicle_id", F.explode(ticks).alias("timestamp")).where(F.col("timestamp") < stop)

    def u(tag: str) -> Column:
        return _grid_draw(tag, "timestamp")

    return grid.select(
        "timestamp",
        "vehicle_id",
        F.floor(F.lit(121) * u("speed")).cast("int").alias("speed"),
        (F.lit(70) + F.floor(F.lit(51) * u("temp"))).cast("int").alias("engine_temp"),
        (F.lit(10) + F.floor(F.lit(91) * u("fuel"))).cast("int").alias("fuel_level"),
        F.round(F.lit(12.9) + u("lat"), 5).alias("lat"),
        F.round(F.lit(77.5) + u("lon"), 5).alias("lon"),
    )


def inject_spikes(readings: DataFrame, rate: float = 0.05, high: float = 120.0) -> DataFrame:
    """Replace speed with ``high x u('spike_value')`` for about ``rate`` of messages; speed becomes double."""
    spiked = F.when(message_uniform("spike") < F.lit(rate), F.lit(high) * message_uniform("spike_value")).otherwise(
        F.col("speed").cast("double")
    )
    return readings.withColumn("speed", spiked)


def class_speed(
    enriched: DataFrame,
    ranges: Sequence[tuple[str, float, float]] = CLASS_SPEED_RANGES,
    default: tuple[float, float] = DEFAULT_SPEED_RANGE,
    class_col: str = "vehicle_type",
) -> DataFrame:
    """Redraw speed (double) from a range chosen by exact vehicle type."""
    u = message_uniform("class_speed")
    expr = None
    for label, low, width in ranges:
        value = F.lit(low) + F.lit(width) * u
        cond = F.col(class_col) == F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = F.lit(default[0]) + F.lit(default[1]) * u
    return enriched.withColumn("speed", expr.otherwise(fallback) if expr is not None else fallback)


def inject_hot_key(readings: DataFrame, rate: float = 0.30, hot: str = HOT_VEHICLE, key: str = "vehicle_id") -> DataFrame:
    """Overwrite the key with ``hot`` where u('hot') < rate; the hot key keeps its own rows too."""
    return readings.withColumn(key, F.when(message_uniform("hot") < F.lit(rate), F.lit(hot)).otherwise(F.col(key)))


def keyed_sample(readings: DataFrame, fraction: float = 0.5, tag: str = "sample") -> DataFrame:
    """Rows with u(tag) < fraction: the same rows whatever the partitioning."""
    return readings.where(message_uniform(tag) < F.lit(fraction))
