"""Quality rules: plain limits on text statistics, then robust outliers for each language and source.

What is usual depends on the language and on where a text comes from. For each such
group the minimum covariance determinant gives the centre and the spread of the densest
three quarters of its documents, which junk can't shift. A source with few documents says
little, so its estimates are drawn towards those of its language, the less the more documents
it has. A document is rejected when its Mahalanobis distance is beyond what chance explains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, rows_in, stored, with_row_key
from fleetlens.llm.words import WHITE_SPACE, covered, let, split_words

FEWEST_WORDS = 20
REPEATED_WINDOW = 8
MOST_REPEATED_PERCENT = 30

#: The statistics compared, and for each the spread that is always allowed: many documents
#: have no symbols or repeats at all, which would leave their group without any spread.
ALLOWED_SPREAD = {"symbols": 0.02, "word_length": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}
FEATURES = list(ALLOWED_SPREAD)
#: Share of a group that the estimates rest on.
CORE = 0.75
#: Widens the core's covariance to that of all normally distributed rows: CORE / P(chi2 with 6 degrees < 5.385),
#: where 5.385 is the 75 % point of chi2 with 4 degrees.
CONSISTENCY = CORE / (1 - math.exp(-5.385 / 2) * (1 + 5.385 / 2 + (5.385 / 2) ** 2 / 2))
#: Concentration steps; each lowers the determinant, and few change anything later on.
STEPS = 4
#: Squared distance exceeded by one in a million normally distributed rows with 4 features.
CUTOFF = 33.4
#: Documents that the estimates of a whole language count for beside those of a source.
LANGUAGE_WEIGHT = 100


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more in the text, all occurrences included.

    Window hashes are built by doubling (1, 2, 4, 8 words). Only texts with equal windows sort theirs.
    """

    def doubled(width: int) -> Column:
        if width == 1:
            return F.transform(words, lambda w: F.xxhash64(w))
        by = width // 2
        return let(doubled(by), lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - by), F.slice(h, by + 1, F.size(h) - by), lambda a, b: F.xxhash64(a, b)
        ))

    def repeated(h: Column) -> Column:
        places = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        again = let(places, lambda p: F.filter(p, lambda x, i: (
            (F.get(p, i - 1)["hash"] == x["hash"]) | (F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False)))
        )))
        return covered(F.transform(again, lambda x: F.struct(
            x["at"].cast("bigint").alias("start"), (x["at"] + REPEATED_WINDOW).cast("bigint").alias("end")
        )))

    found = let(doubled(REPEATED_WINDOW), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(0))
    return F.when(F.size(words) > REPEATED_WINDOW, found).otherwise(0).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document, and ``base_failed`` for those that break a plain limit.

    A null or empty text has no words, so it fails. Columns: ``doc_id``, ``text_hash``,
    ``lang``, ``source``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines``, ``base_failed``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = let(
        split_words(F.col("text"), r"[\x20\x09-\x0D]"),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")
    ))
    stats = with_row_key(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id", "text_hash", "lang", "source", counts.alias("words"), line_counts.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return stats.select("doc_id", "text_hash", "lang", "source", "words.*", "lines.*", "n_symbols").withColumn("base_failed", failed)


def _features(stats: DataFrame) -> DataFrame:
    """Ratios of the counts, transformed so that large values don't dominate."""
    n_words = F.greatest("n_words", F.lit(1))
    return stats.withColumns({
        "symbols": F.log1p(F.col("n_symbols") / n_words),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n_words),
        "repeated_lines": F.log1p(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeated_words": F.log1p(F.col("n_repeat_words") / n_words),
    })


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the group's Cholesky factor."""
    z: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"centre_{i}")
        for j in range(i):
            rest = rest - F.col(f"factor_{i}{j}") * z[j]
        z.append(rest / F.col(f"factor_{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _with_factor(spread: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance plus the allowed spread."""
    for i, name in enumerate(FEATURES):
        for j in range(i + 1):
            value = F.col(f"cov_{i}{j}") * CONSISTENCY + (ALLOWED_SPREAD[name] ** 2 if i == j else 0)
            for k in range(j):
                value = value - F.col(f"factor_{i}{k}") * F.col(f"factor_{j}{k}")
            spread = spread.withColumn(f"factor_{i}{j}", F.sqrt(value) if i == j else value / F.col(f"factor_{j}{j}"))
    return spread.select("lang_group", "source_group", *[c for c in spread.columns if c.startswith(("centre_", "factor_", "cov_", "core_size"))])


def estimate_groups(rows: DataFrame) -> DataFrame:
    """Robust centre and covariance factor of every group, one small row each.

    Starts from medians and median deviations. Each step takes the three quarters of a
    group that lie nearest and estimates anew from these.
    """
    keys, pairs = ["lang_group", "source_group"], [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    centre = stored(rows.groupBy(keys).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"centre_{i}") for i, f in enumerate(FEATURES)]), "quality_medians")
    away = [F.percentile_approx(F.abs(F.col(f) - F.col(f"centre_{i}")), 0.5, 1000).alias(f"mad_{i}") for i, f in enumerate(FEATURES)]
    start = rows.join(centre, keys).groupBy(keys).agg(*away).join(centre, keys)
    start = start.withColumns({f"cov_{i}{j}": F.pow(1.4826 * F.col(f"mad_{i}"), 2) if i == j else F.lit(0.0) for i, j in pairs})
    groups = stored(_with_factor(start), "quality_groups")
    for _ in range(STEPS):
        placed = rows.join(groups, keys).withColumn("distance", _distance())
        core = stored(placed.groupBy(keys).agg(F.percentile_approx("distance", CORE, 1000).alias("radius")), "quality_radius")
        near = placed.join(core, keys).where(F.col("distance") <= F.col("radius"))
        # Sums around the last centre stay accurate when the spread is small.
        y = [F.col(f) - F.col(f"centre_{i}") for i, f in enumerate(FEATURES)]
        sums = near.groupBy(keys).agg(
            F.count(F.lit(1)).alias("core_size"),
            *[F.first(f"centre_{i}").alias(f"last_{i}") for i in range(len(y))],
            *[F.avg(v).alias(f"mean_{i}") for i, v in enumerate(y)],
            *[F.avg(y[i] * y[j]).alias(f"square_{i}{j}") for i, j in pairs],
        )
        moved = sums.select(
            *keys, "core_size",
            *[(F.col(f"last_{i}") + F.col(f"mean_{i}")).alias(f"centre_{i}") for i in range(len(y))],
            *[(F.col(f"square_{i}{j}") - F.col(f"mean_{i}") * F.col(f"mean_{j}")).alias(f"cov_{i}{j}") for i, j in pairs],
        )
        groups = stored(_with_factor(moved), "quality_groups")
    return groups


def draw_to_language(groups: DataFrame) -> DataFrame:
    """Estimates of every source, mixed with those of its language (the group without a source) by size."""
    names = [c for c in groups.columns if c.startswith(("centre_", "cov_"))]
    language = groups.where(F.col("source_group") == "").select("lang_group", *[F.col(c).alias(f"all_{c}") for c in names])
    own = F.col("core_size") / (F.col("core_size") + LANGUAGE_WEIGHT)

    def mixed(name: str) -> Column:
        return own * F.col(name) + (1 - own) * F.col(f"all_{name}")

    sources = groups.where(F.col("source_group") != "").join(language, "lang_group")
    return _with_factor(sources.select("lang_group", "source_group", *[mixed(c).alias(c) for c in names]))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics of every document with its squared ``distance`` and ``kept``.

    Documents that fail a plain limit have no distance and are not kept. Null languages
    and sources form groups of their own. Equal rows get equal results; an empty table
    gives none; further columns are ignored.
    """
    stats = stored(text_statistics(docs), "quality_statistics")
    named = stats.withColumns({"lang_group": F.coalesce("lang", F.lit("")), "source_group": F.concat(F.lit("="), F.coalesce("source", F.lit("")))})
    rows = _features(named.where(~F.col("base_failed")))
    levels = rows.withColumn("source_group", F.explode(F.array(F.lit(""), "source_group")))
    groups = stored(draw_to_language(estimate_groups(levels)), "quality_sources")
    placed = _features(named).join(groups, ["lang_group", "source_group"], "left")
    distance = F.when(~F.col("base_failed"), _distance())
    return placed.withColumn("distance", distance).select(
        *stats.columns, "distance", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)).alias("kept")
    )


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    return judge(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that no quality rule rejects, unchanged."""
    return rows_in(docs, judge(docs).where("kept"))
