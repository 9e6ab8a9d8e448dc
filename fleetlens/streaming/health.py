"""Near-real-time vehicle health in hourly event-time windows, and per-reading alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.features import FLAG_RULES, RISK_WEIGHTS, flag, weighted_sum
from fleetlens.streaming.dedupe import land_first_deliveries, store_batch
from fleetlens.streaming.time import as_instant, as_wall_clock

WINDOW = "1 hour"
ALLOWED_LATENESS = "2 hours"


def windowed_health(
    stream: DataFrame, vehicles: DataFrame, window: str = WINDOW, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Per (event-time window, registered vehicle): readings, means, flag counts and raw risk.

    A reading counts in its window only when it arrives at most ``lateness``
    after the window ends. Arrivals go on when no newer reading is taken, so the
    watermark follows them: each reading passes it twice, by its event time and by its
    arrival, and only the first counts. Each window is emitted once, after it
    closes, and its state is then dropped. The registry is joined as a static table.
    """
    times = F.array_distinct(F.array(as_instant("event_time"), as_instant("received_at")))
    timed = stream.withColumn("_event", F.explode(times)).withWatermark("_event", lateness)
    # The filter names _event, so it stays above the watermark.
    timed = timed.where(F.col("_event") == as_instant("event_time"))
    windowed = timed.withColumn("_w", F.window("_event", window))
    on_time = windowed.where(
        as_instant("received_at") <= F.col("_w.end") + F.expr(f"INTERVAL {lateness}")
    )
    registered = on_time.join(vehicles.select("vehicle_id"), "vehicle_id")
    agg = registered.groupBy("_w", "vehicle_id").agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        *[F.count_if(r.condition()).alias(r.event_name) for r in FLAG_RULES],
    )
    return agg.select(
        as_wall_clock("_w.start").alias("window_start"),
        as_wall_clock("_w.end").alias("window_end"),
        "vehicle_id",
        F.col("readings").cast("bigint"),
        F.col("avg_speed").cast("double"),
        F.col("avg_engine_temp").cast("double"),
        *[F.col(r.event_name).cast("bigint") for r in FLAG_RULES],
        weighted_sum(RISK_WEIGHTS).cast("bigint").alias("raw_risk"),
    )


ALERT_COLUMNS = [
    "msg_id",
    "vehicle_id",
    "event_time",
    "received_at",
    "model",
    "plant",
    "is_overspeed",
    "is_low_fuel",
    "is_overheat",
]


def alerts(firsts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The first deliveries of registered vehicles that set any threshold flag, with their flags."""
    joined = firsts.join(vehicles.select("vehicle_id", "model", "plant"), "vehicle_id")
    flagged = joined.withColumns({r.name: flag(r) for r in FLAG_RULES})
    any_flag = F.greatest(*[F.col(r.name) for r in FLAG_RULES]) == 1
    return flagged.where(any_flag).select(*ALERT_COLUMNS)


def land_alerts(
    stream: DataFrame, vehicles: DataFrame, table: str, messages: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append an alert to ``table`` for each arriving message that needs one, never twice.

    A message is judged on its first delivery, since a resend may differ from it. These
    are kept in ``messages`` with only the columns that alerts need, calm ones included.
    """
    needed = stream.select("msg_id", "vehicle_id", "event_time", "received_at", "speed", "engine_temp", "fuel_level")

    def store_alerts(firsts: DataFrame, batch_id: int) -> None:
        store_batch(alerts(firsts, vehicles), table, batch_id)

    return land_first_deliveries(needed, messages, checkpoint, then=store_alerts, available_now=available_now)


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests
# What the jobs have emitted once the whole table has arrived in received_at order.

WINDOWED_HEALTH_SQL = """
WITH w AS (
  SELECT t.*, date_trunc('hour', t.event_time) AS window_start,
         date_trunc('hour', t.event_time) + INTERVAL 1 HOUR AS window_end
  FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
)
SELECT window_start, window_end, vehicle_id, CAST(count(*) AS BIGINT) AS readings,
       avg(speed) AS avg_speed, avg(engine_temp) AS avg_engine_temp,
       CAST(count(*) FILTER (WHERE speed > 90) AS BIGINT) AS overspeed_events,
       CAST(count(*) FILTER (WHERE fuel_level < 20) AS BIGINT) AS low_fuel_events,
       CAST(count(*) FILTER (WHERE engine_temp > 110) AS BIGINT) AS overheat_events,
       CAST(3 * count(*) FILTER (WHERE speed > 90) + 2 * count(*) FILTER (WHERE fuel_level < 20)
            + 3 * count(*) FILTER (WHERE engine_temp > 110) AS BIGINT) AS raw_risk
FROM w
WHERE received_at <= window_end + INTERVAL 2 HOUR
  AND window_end + INTERVAL 2 HOUR <= (SELECT max(received_at) FROM telemetry)
GROUP BY window_start, window_end, vehicle_id
"""

ALERTS_SQL = """
WITH f AS (
  SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
)
SELECT f.msg_id, f.vehicle_id, f.event_time, f.received_at, v.model, v.plant,
       CASE WHEN speed > 90 THEN 1 ELSE 0 END AS is_overspeed,
       CASE WHEN fuel_level < 20 THEN 1 ELSE 0 END AS is_low_fuel,
       CASE WHEN engine_temp > 110 THEN 1 ELSE 0 END AS is_overheat
FROM f JOIN fleet_vehicles v ON f.vehicle_id = v.vehicle_id
WHERE speed > 90 OR fuel_level < 20 OR engine_temp > 110
"""
