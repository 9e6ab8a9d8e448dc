"""Table enlargement for load tests: tagged and untagged copies.

Both use one scan and a generator (``explode``) instead of a chain of unions,
which would scan the input once per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copy tags of the 21-fold load-test table: the first two copies share tag 0.
LOAD_TEST_TAGS: tuple[int, ...] = (0, 0, *range(1, 20))


def replicate_tagged(df: DataFrame, tags: Sequence[int] = LOAD_TEST_TAGS, tag_col: str = "dup_id") -> DataFrame:
    """One copy of every row per entry of ``tags``, tagged with it."""
    tag_array = F.array(*[F.lit(int(t)) for t in tags])
    return df.withColumn(tag_col, F.explode(tag_array)).withColumn(tag_col, F.col(tag_col).cast("int"))


def replicate(df: DataFrame, copies: int = 32) -> DataFrame:
    """Every row ``copies`` times, untagged (32 = the table doubled five times)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
