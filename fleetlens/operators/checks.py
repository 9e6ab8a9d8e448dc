"""Cheap, distributed equality checks between two results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places kept of floating-point values: sums in another order may differ in the last bits.
FLOAT_PLACES = 6


def fingerprint(df: DataFrame) -> tuple:
    """Order-insensitive multiset fingerprint: row count and two sums of 64-bit row hashes.

    Sums are taken as decimals so they never overflow; one small aggregate job.
    """
    cols = [
        F.round(F.col(f.name), FLOAT_PLACES) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    row = df.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return (row["n"], row["h1"], row["h2"])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows as multisets (by fingerprint), columns in the same order."""
    if a.columns != b.columns:
        return False
    return fingerprint(a) == fingerprint(b)
