"""Readers and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import fresh_folder
from fleetlens.sources.storage import stage_parquet


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text`` and descriptive columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation items (``item_id``, ``text``) that must not leak into training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later stages read files instead of repeating the work above, also after an
    executor is lost.
    """
    spark = df.sparkSession
    return stage_parquet(spark, df, fresh_folder(spark, name), compression)


def release_shuffles(spark: SparkSession) -> None:
    """Lets the executors delete the shuffle files of finished work.

    They stay until the Spark driver collects the plans that wrote them, which may take half an
    hour; jobs that shuffle all texts more than once would need disk for every time.
    """
    for _ in range(2):  # listeners still hold the last plan for a moment
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


#: Names a row of ``documents`` in joins back to the table, also when ids repeat or are null.
ROW_KEY = ["doc_id", "text_hash"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_hash``; equal rows share their key and so their results."""
    return docs.withColumn("text_hash", F.xxhash64("text"))


def rows_in(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose key ``chosen`` holds."""
    names = docs.columns
    keys = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("text_hash").alias("_chosen_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.xxhash64("text") == F.col("_chosen_hash"))
    return docs.join(keys, same, "left_semi").select(*[F.col(f"`{name}`") for name in names])


def with_results(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the result columns that ``found`` has for their key, null where it has none."""
    right = found.withColumnsRenamed({"doc_id": "_found_id", "text_hash": "_found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("text_hash") == F.col("_found_hash"))
    return rows.join(right, same, "left").drop("_found_id", "_found_hash")
