"""Storage round trips: Parquet, headed CSV and Delta, file counts and footprints.

Writers replace a folder's contents (overwrite mode). Readers always pass the
declared schema. The CSV options make every value survive the text form:
microsecond timestamps, surrounding spaces in strings, empty strings versus
nulls, embedded quotes and line breaks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps in CSV copies: microseconds kept.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}
# The writer leaves a null field empty and quotes an empty string. With a null marker that no data holds,
# the reader keeps the two apart.
NULL_MARKER = "\u0001null"
# A file with line breaks in its values is read by one task, so no file gets more rows than a task reads with ease.
CSV_ROWS_PER_FILE = 500_000


class FormatUnavailable(RuntimeError):
    """A storage format whose connector is not installed on the cluster."""


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, options: dict[str, str] | None = None, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Replace a folder with headed CSV files of at most ``rows_per_file`` rows."""
    df.write.mode("overwrite").options(**(options or CSV_OPTIONS)).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference).

    ``multi_line`` lets quoted values hold line breaks; each file is then read
    by one task, which suits the bounded files of :func:`write_csv`.
    """
    opts = dict(options or CSV_OPTIONS)
    opts["multiLine"] = "true" if multi_line else "false"
    opts.setdefault("nullValue", NULL_MARKER)
    opts.setdefault("mode", "FAILFAST")
    return spark.read.schema(schema).options(**opts).csv(path)


def stage_parquet(spark: SparkSession, df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy; without ``compression``, the session's codec is used.

    The stored copy cuts lineage: later stages read files from shared storage
    instead of recomputing from the source, so they survive lost executors and
    their random or repeated inputs never change between reads.
    """
    df.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def stage_buckets(spark: SparkSession, df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` hash-partitioned by ``key`` into ``buckets`` buckets and return the stored copy.

    Every writing task deals its own rows to the buckets, so nothing is shuffled. A join or aggregate on ``key`` can
    take a bucket as its partition; a reader that has no use for buckets splits them among more tasks.
    """
    table = f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).options(path=path, compression="zstd").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog entry: the files stay at their path
    return stored


def replace_days(df: DataFrame, path: str, partition_by: Sequence[str] = ("day",)) -> None:
    """Store ``df`` in folders by day, replacing only those that it has rows for.

    Rows are rebalanced by day first, so each day is written by few tasks (few
    files per day) while adaptive execution still splits an oversized day.
    """
    (
        df.hint("rebalance", partition_by[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_delta(df: DataFrame, path: str) -> None:
    """Overwrite a Delta table; a clear error when the Delta connector is missing."""
    try:
        df.write.mode("overwrite").format("delta").save(path)
    except Exception as exc:
        text = str(exc)
        if "DATA_SOURCE_NOT_FOUND" in text or "delta" in text.lower() and "not found" in text.lower():
            raise FormatUnavailable(
                "the Delta format ('delta') is not available in this Spark session; "
                "add the Delta Lake package to the cluster to write Delta tables"
            ) from exc
        raise


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("delta").load(path)


def write_in_files(df: DataFrame, path: str, files: int = 2) -> None:
    """Write Parquet as exactly ``files`` data files without a full shuffle.

    Input partitions are merged by ``coalesce``, which moves no rows across the network. Where
    that leaves a file without rows, one task writes all and starts a new file after each equal share.
    """
    merged = df.coalesce(files)
    filled = merged.groupBy(F.spark_partition_id()).count()
    parts = [row["count"] for row in filled.collect()]
    if len(parts) == files:
        merged.write.mode("overwrite").parquet(path)
    else:
        per_file = max(1, math.ceil(sum(parts) / files))
        df.coalesce(1).write.mode("overwrite").option("maxRecordsPerFile", per_file).parquet(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a folder written by Spark, with sizes in bytes.

    Hidden files (checksums, success markers) are not listed; only names
    starting with ``part-`` count. File contents are never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def footprint(spark: SparkSession, path: str, label: str) -> DataFrame:
    """One row: label, number of data files and their summed bytes."""
    return data_files(spark, path).agg(
        F.lit(label).alias("format"),
        F.count("*").alias("data_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
