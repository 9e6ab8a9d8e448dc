"""Column expressions on the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters from tab to carriage return, and the space.
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def split_words(text: Column, separators: str) -> Column:
    """Words of a text between runs of ``separators``, a character class; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{separators}+")
    # Only the first and the last part can be empty.
    return let(parts, lambda p: F.slice(p, F.when(F.get(p, F.lit(0)) == "", 2).otherwise(1), F.greatest(
        F.size(p) - (F.get(p, F.lit(0)) == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int"), F.lit(0)
    )))


def covered(spans: Column) -> Column:
    """Places that spans, an array of structs with ``start`` and ``end``, cover together; overlaps count once."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).cast("bigint").alias("n"),
            F.greatest(acc["end"], s["end"]).cast("bigint").alias("end"),
        ),
        lambda acc: acc["n"],
    )
