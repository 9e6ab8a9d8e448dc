"""Partition layout: key partitioning, partition profiles and held (cached) tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task reads with ease after a shuffle.
ROWS_PER_PARTITION = 500_000
# Rows that are packed together for a shuffle, and those handed back at a time.
ROWS_PER_BATCH = 200_000
UNPACKED_ROWS = 10_000
# Groups of key values that are placed in partitions together.
KEY_SLOTS = 1_000


def partitions_for(df: DataFrame, at_least: int = 5, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions that give each about ``rows_per_partition`` rows of ``df``, and never fewer than ``at_least``.

    Counting the rows reads no columns. A key with more rows than that still fills one partition alone.
    """
    return max(at_least, math.ceil(df.count() / rows_per_partition))


def repartition_by_key(df: DataFrame, partitions: int = 5, key: str = "vehicle_id", packed: bool = False) -> DataFrame:
    """Exactly ``partitions`` partitions, every row of one key value (null included) in one of them.

    With few partitions each task fetches a large share of the table. ``packed`` deals the keys so that partitions get
    about equally many rows, and sends these in compressed batches, stored by column, which take less than half the
    bytes. It counts rows first and packs all columns, so it suits large results that keep them all.
    """
    if packed and not df.isEmpty():  # without rows, Spark drops partitions that are unpacked after the shuffle
        return _repartition_packed(df, partitions, key)
    return df.repartition(partitions, key)


def _even_partition(df: DataFrame, partitions: int, key: str) -> Column:
    """Partition number by key: key values are hashed into slots, and the largest slots are placed first."""
    slot = F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS)).cast("int")
    placed, filled = [0] * KEY_SLOTS, [0] * partitions
    for number, rows in df.groupBy(slot).count().orderBy(F.desc("count")).collect():
        placed[number] = filled.index(min(filled))
        filled[placed[number]] += rows
    return F.lit(placed)[slot]


def _repartition_packed(df: DataFrame, partitions: int, key: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.Table]] = defaultdict(list)
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for part in pc.unique(rows["part"]).to_pylist():
                waiting[part].append(rows.filter(pc.equal(rows["part"], part)).select(["row"]))
                if sum(map(len, waiting[part])) >= ROWS_PER_BATCH:
                    yield _packed(part, waiting.pop(part))
        for part, tables in waiting.items():
            yield _packed(part, tables)

    part = _even_partition(df, partitions, key)
    packed = df.select(part.alias("part"), F.struct(*df.columns).alias("row")).mapInArrow(pack, "part int, rows binary")
    return packed.repartitionById(partitions, "part").select("rows").mapInArrow(_unpacked, df.schema)


def _packed(part: int, tables: list[pa.Table]) -> pa.RecordBatch:
    stored = pa.BufferOutputStream()
    pq.write_table(pa.concat_tables(tables), stored, compression="zstd")
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "rows": pa.array([stored.getvalue().to_pybytes()], pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column(0):
            for unpacked in pq.ParquetFile(pa.BufferReader(rows.as_buffer())).iter_batches(UNPACKED_ROWS):
                yield pa.RecordBatch.from_struct_array(unpacked.column(0))


def partition_profile(spark: SparkSession, df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition of ``df``, one row per partition id 0..partitions-1, empty ones as 0.

    ``df`` must have exactly ``partitions`` partitions (for example the output of
    :func:`repartition_by_key`). Counting runs as a distributed aggregate on
    ``spark_partition_id()``; nothing but the counts reaches the driver.
    """
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count("*").alias("row_count"))
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (
        ids.join(counts, "partition_id", "left")
        .select("partition_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


@contextmanager
def held(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Hold ``df`` in executor memory (spilling to disk) for the block, then release it.

    Actions inside the block read the held copy; anything evaluated after the
    block recomputes from the source.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
