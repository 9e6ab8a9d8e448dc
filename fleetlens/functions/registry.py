"""Cleaning of registry labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The registry's body-style labels, spelled as reports show them.
MODEL_LABELS: tuple[str, ...] = ("Sedan", "SUV", "Truck", "Van")

_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def canonical_label(col: Column | str, labels: Sequence[str] = MODEL_LABELS) -> Column:
    """Trimmed value matched case-insensitively to ``labels``; its canonical spelling, else null."""
    key = F.upper(strip_space(col))
    expr = None
    for label in labels:
        cond = key == F.lit(label.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def clean_vehicle_registry(vehicles: DataFrame, labels: Sequence[str] = MODEL_LABELS) -> DataFrame:
    """The registry with ``model`` normalised to its canonical label (null when unknown)."""
    return vehicles.withColumn("model", canonical_label("model", labels))
