"""Per-reading features: threshold flags, speed categories, engine stress and bands.

Thresholds, edges and weights are parameters whose defaults are the fleet
rules: overspeed above 90 km/h, low fuel below 20 %, overheating above 110 C;
speed categories low below 40, medium below 80, else high; raw risk weights
3, 2 and 3 for overspeed, low fuel and overheat readings.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FlagRule:
    """A 0/1 flag ``name`` set when ``column <op> threshold``; a null value gives 0."""

    name: str
    event_name: str
    column: str
    op: Callable[[Column, object], Column]
    threshold: float

    def condition(self) -> Column:
        return self.op(F.col(self.column), F.lit(self.threshold))


# The fleet's threshold rules: flag column, per-vehicle count column, input column, comparison, threshold.
OVERSPEED = FlagRule("is_overspeed", "overspeed_events", "speed", operator.gt, 90)
LOW_FUEL = FlagRule("is_low_fuel", "low_fuel_events", "fuel_level", operator.lt, 20)
OVERHEAT = FlagRule("is_overheat", "overheat_events", "engine_temp", operator.gt, 110)
FLAG_RULES: tuple[FlagRule, ...] = (OVERSPEED, LOW_FUEL, OVERHEAT)

# Raw risk weights per flagged reading: overspeed 3, low fuel 2, overheat 3.
RISK_WEIGHTS: dict[str, int] = {"overspeed_events": 3, "low_fuel_events": 2, "overheat_events": 3}

# Speed categories of single readings: below 40 low, below 80 medium, otherwise high.
SPEED_CATEGORY_EDGES: tuple[float, ...] = (40, 80)
SPEED_LABELS: tuple[str, ...] = ("low", "medium", "high")


def flag(rule: FlagRule) -> Column:
    """1 when the rule holds, else 0; a null input gives 0."""
    return F.when(rule.condition(), F.lit(1)).otherwise(F.lit(0))


def flag_count(rule: FlagRule) -> Column:
    """Aggregate: readings for which the rule holds (nulls never count)."""
    return F.count_if(rule.condition())


def threshold_flags(df: DataFrame, rules: Sequence[FlagRule] = FLAG_RULES) -> DataFrame:
    """Append one 0/1 integer column per rule."""
    return df.withColumns({r.name: flag(r) for r in rules})


def weighted_sum(weights: dict[str, int] = RISK_WEIGHTS) -> Column:
    """Sum of ``weight x column`` over the weight map, as a long."""
    terms = [F.lit(w).cast("bigint") * F.col(c) for c, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def category(
    value: Column | str,
    edges: Sequence[float] = SPEED_CATEGORY_EDGES,
    labels: Sequence[str] = SPEED_LABELS,
    closed: str = "left",
    null_label: str | None = None,
) -> Column:
    """Label a value by ascending edges.

    ``closed="left"``: label i when value < edges[i] (lower bands include their
    lower edge), so ``low < 40 <= medium < 80 <= high``. ``closed="right"``:
    label i when value <= edges[i], so ``low <= 40 < medium <= 80 < high``.
    With ``null_label=None`` a null falls through to the last label, as the
    fleet's speed category does; otherwise it gets ``null_label``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    v = F.col(value) if isinstance(value, str) else value
    cmp = operator.lt if closed == "left" else operator.le
    expr = None
    if null_label is not None:
        expr = F.when(v.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels[:-1]):
        cond = cmp(v, F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band(value: Column | str, edges: Sequence[Column | float], labels: Sequence[str] = SPEED_LABELS) -> Column:
    """Band with upper-closed edges (``low <= e1 < medium <= e2 < high``); null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        e = edge if isinstance(edge, Column) else F.lit(edge)
        expr = expr.when(v <= e, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def speed_category(speed: Column | str = "speed") -> Column:
    """'low' below 40, 'medium' below 80, otherwise 'high' (a null speed is 'high')."""
    return category(speed)


def engine_stress(temp: str = "engine_temp", speed: str = "speed") -> Column:
    """engine_temp x speed; null when either is null."""
    return F.col(temp) * F.col(speed)


def reading_features(df: DataFrame, rules: Sequence[FlagRule] = FLAG_RULES) -> DataFrame:
    """Threshold flags, speed category and engine stress on every reading."""
    return threshold_flags(df, rules).withColumns(
        {"speed_category": speed_category(), "engine_stress": engine_stress()}
    )
