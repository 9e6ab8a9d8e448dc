"""The stored daily vehicle health table, kept current from the arriving telemetry.

Every micro-batch is stored by event day first. Then each day that it touches is worked out anew from all
readings stored for that day, and takes the place of the day's earlier rows. Both steps give the same result
when Spark repeats a batch after a failure, so no delivery is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans import health
from fleetlens.sources import storage
from fleetlens.streaming.sources import triggered

EVENT_DAY = "event_day"
BATCH = "batch"


def store_arrivals(batch: DataFrame, readings_dir: str, batch_id: int) -> list[str]:
    """Store a micro-batch by event day and batch number, in place of the same batch; returns the folders of its days."""
    dated = batch.where("event_time is not null").withColumns({EVENT_DAY: F.to_date("event_time"), BATCH: F.lit(batch_id).cast("bigint")})
    storage.replace_days(dated, readings_dir, [EVENT_DAY, BATCH])
    days = dated.select(EVENT_DAY).distinct().collect()
    return [f"{readings_dir}/{EVENT_DAY}={row[EVENT_DAY]}" for row in days]


def keep_daily_health(
    stream: DataFrame, vehicles: DataFrame, table_dir: str, readings_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Refresh the days of ``table_dir`` that arriving readings touch; runs on unless ``available_now``.

    ``readings_dir`` holds what has arrived. Only the folders of the touched days are listed and read.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = store_arrivals(batch, readings_dir, batch_id)
        if touched:
            readings = batch.sparkSession.read.schema(stream.schema).option("basePath", readings_dir).parquet(*touched)
            health.write_daily_health(health.daily_vehicle_health(readings, vehicles), table_dir)

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now).start()
