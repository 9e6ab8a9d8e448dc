"""Enrichment joins of readings with the vehicle registry.

All strategies return the same rows: an inner equi-join on the key, the fact's
columns first, then every dimension column but the key. Null and unmatched
keys drop out; repeated fact rows each appear.

Strategies:

* ``auto``      - plain join; the optimizer and adaptive execution choose, and
                  adaptive execution splits skewed partitions of a shuffle join.
* ``broadcast`` - the dimension is sent to every executor and the fact is never
                  shuffled. Only done after the dimension's row count is checked
                  against ``max_broadcast_rows``; beyond it the join falls back
                  to a sort-merge join.
* ``merge``     - both sides shuffled by the key and merged in sorted order,
                  whatever the dimension's size (a per-join hint, no session change).
* ``salted``    - both sides shuffled on (key, salt): each fact row gets a salt
                  in 0..n-1 hashed from its own row key, so one hot key spreads
                  over n tasks; each dimension row is copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that the broadcast strategy sends to every executor.
MAX_BROADCAST_ROWS = 2_000_000

STRATEGIES = ("auto", "broadcast", "merge", "salted")


def _ordered(joined: DataFrame, fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    keys = set(on)
    return joined.select(*fact.columns, *[c for c in dim.columns if c not in keys])


class TooLargeToBroadcast(ValueError):
    """A dimension with more rows than every executor may be asked to hold."""


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast; raises when it has more than ``max_rows`` rows.

    Counting the dimension is one cheap job over the small side; it bounds what
    every executor must hold in memory. Beyond the bound the caller chooses another strategy.
    """
    rows = dim.count()
    if rows > max_rows:
        raise TooLargeToBroadcast(f"the dimension has {rows} rows, more than {max_rows}; use strategy 'merge'")
    return F.broadcast(dim)


def salt_column(n: int, row_key: Sequence[str]) -> Column:
    """Salt in 0..n-1 from a hash of the row's own key, so it varies within one join key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in row_key]), F.lit(n)).cast("int")


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] = "vehicle_id",
    n: int = 2,
    row_key: Sequence[str] = ("msg_id", "received_at"),
    salt: str = "salt",
) -> DataFrame:
    """Inner join on ``on`` + salt, both sides shuffled; the salt is dropped."""
    keys = [on] if isinstance(on, str) else list(on)
    salted_fact = fact.withColumn(salt, salt_column(n, row_key))
    salted_dim = dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    joined = salted_fact.join(salted_dim.hint("merge"), [*keys, salt], "inner")
    return _ordered(joined, fact, dim, keys)


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] = "vehicle_id",
    strategy: str = "auto",
    salt_buckets: int = 2,
    row_key: Sequence[str] = ("msg_id", "received_at"),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach dimension attributes to every fact row with the chosen join strategy."""
    keys = [on] if isinstance(on, str) else list(on)
    if strategy == "auto":
        joined = fact.join(dim, keys, "inner")
    elif strategy == "broadcast":
        joined = fact.join(bounded_broadcast(dim, max_broadcast_rows), keys, "inner")
    elif strategy == "merge":
        joined = fact.join(dim.hint("merge"), keys, "inner")
    elif strategy == "salted":
        return salted_join(fact, dim, keys, salt_buckets, row_key)
    else:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    return _ordered(joined, fact, dim, keys)


def prepartitioned(fact: DataFrame, partitions: int = 5, key: str = "vehicle_id") -> DataFrame:
    """The fact hash-partitioned by key, so a later join or aggregate on it needs no new shuffle."""
    return fact.repartition(partitions, key)
