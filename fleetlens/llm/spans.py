"""Column expressions for matches of a pattern with their places in the text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.words import let

MATCHES = "array<struct<start:int,end:int,value:string>>"


#: Matches whose places are worked out together. Each step copies those found so far in its block, so blocks stay small.
BLOCK = 500


def matches(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` from left to right without overlaps that are also ``valid``.

    Places are in characters, the end exclusive. Texts without a match are searched once only. Places are
    counted within blocks of matches first and then moved by the length before the block.
    """
    none = F.array().cast(MATCHES)

    def step(acc: Column, part: Column) -> Column:
        start = acc["end"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        ok = part["value"].isNotNull() if valid is None else F.coalesce(valid(part["value"]), F.lit(False))
        hit = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.when(ok, F.array_append(acc["found"], hit)).otherwise(acc["found"]).alias("found"))

    def block(parts: Column) -> Column:
        return F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("found")), step)

    def moved(found: Column, by: Column) -> Column:
        return F.transform(found, lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value")))

    def in_blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: block(F.slice(parts, first, F.lit(BLOCK))))
        no_blocks = F.array().cast(f"array<{MATCHES}>")
        return F.flatten(F.aggregate(
            blocks, F.struct(F.lit(0).alias("end"), no_blocks.alias("found")),
            lambda acc, b: F.struct((acc["end"] + b["end"]).alias("end"), F.array_append(acc["found"], moved(b["found"], acc["end"])).alias("found")),
            lambda acc: acc["found"],
        ))

    def placed(values: Column) -> Column:
        parts = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
        return let(parts, in_blocks)

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(none))
    return F.coalesce(found, none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; ``spans`` holds structs with ``start``, ``order``, ``end`` and ``kind``."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def as_kind(found: Column, kind: str, order: int) -> Column:
    """Matches as spans that sort by start, then by the order of their kinds."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")
    ))
