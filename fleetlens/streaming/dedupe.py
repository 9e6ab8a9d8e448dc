"""First delivery per message on a stream, with a memory bounded in time.

The stored table is the memory: each micro-batch keeps the first delivery of its
messages and leaves out those that earlier batches stored within ``horizon``. Rows are
stored by arrival day and batch, so the lookup reads only the message ids of recent days, and
a batch that Spark repeats after a failure replaces its own rows. Files that land late
lose nothing: only the messages already stored are left out, whatever their age.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import quality
from fleetlens.streaming.sources import triggered

HORIZON = timedelta(hours=24)
ARRIVAL_DAY = "arrival_day"
BATCH = "batch"


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(ARRIVAL_DAY, T.DateType()), T.StructField(BATCH, T.LongType())])


def store_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch by arrival day and batch; storing it again replaces it."""
    (
        rows.withColumns({ARRIVAL_DAY: F.to_date("received_at"), BATCH: F.lit(batch_id).cast("bigint")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ARRIVAL_DAY, BATCH)
        .parquet(table)
    )


def unseen_first_deliveries(batch: DataFrame, stored: DataFrame, batch_id: int, horizon: timedelta = HORIZON) -> DataFrame:
    """The first delivery of each message in ``batch`` that no other batch has in ``stored``.

    Messages stored more than ``horizon`` before the earliest delivery of the batch are forgotten.
    """
    earliest = batch.agg(F.min("received_at").cast("string")).first()[0]
    firsts = quality.first_deliveries(batch)
    if earliest is None:
        return firsts
    since = F.lit(earliest).cast("timestamp_ntz") - F.lit(horizon)
    recent = stored.where((F.col(ARRIVAL_DAY) >= F.to_date(since)) & (F.col("received_at") >= since))
    seen = recent.where(F.col(BATCH) != batch_id).select(F.col("msg_id").alias("_seen"))
    return firsts.join(seen, F.col("msg_id").eqNullSafe(F.col("_seen")), "left_anti")


def land_first_deliveries(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    then: Callable[[DataFrame, int], None] | None = None,
    horizon: timedelta = HORIZON,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the first delivery of each arriving message in ``table``, once across restarts.

    ``then`` is called after each micro-batch with the rows it stored and its number, which
    it can be called with again when a batch is repeated.
    """
    schema = _stored_schema(stream.schema)
    # The first batch looks up a table without rows.
    stream.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(ARRIVAL_DAY, BATCH).parquet(table)

    def store(batch: DataFrame, batch_id: int) -> None:
        reader = batch.sparkSession.read.schema(schema)
        store_batch(unseen_first_deliveries(batch, reader.parquet(table), batch_id, horizon), table, batch_id)
        if then:
            then(reader.parquet(table).where(F.col(BATCH) == batch_id).drop(ARRIVAL_DAY, BATCH), batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now).start()
