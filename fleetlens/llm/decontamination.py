"""Benchmark passages in training documents, found by a prefix-filtered set join.

Every run of ten words of a benchmark item is a window. A document that contains a
window contains all of its words, so it is enough to look for one: the prefix of the
window once its words are ordered by rarity. Documents give candidates only where such
a rare word stands. Its place in the window fixes where the window would start, and
the words around it are then compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_benchmark, read_documents, rows_in, stored, with_results, with_row_key
from fleetlens.llm.words import covered, fold_case, let, split_words

WINDOW = 10
#: Prefix words looked for in one scan of the documents; a larger benchmark takes several scans.
WORDS_PER_SCAN = 50_000


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return split_words(fold_case(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Windows of every item with their rarest word: ``item_id``, ``window``, ``word``, ``place``.

    An item of fewer words is one window, one without words has none. Words are ordered by
    how often the benchmark uses them, then longer ones first, as these are rarer in any text.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))), lambda i: F.slice("words", i, width)
    )).alias("window")).distinct()
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    first = F.min(F.struct("uses", (-F.length("word")).alias("shortness"), "word", "place")).alias("first")
    return (
        windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
        .join(counts, "word").groupBy("item_id", "window").agg(first)
        .select("item_id", "window", "first.word", "first.place")
    )


def _candidates(words: Column, prefixes: list[str], width: int) -> Column:
    """Where a document has one of the prefix words, with the words around it that a window can reach."""
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(prefixes))
    found = F.transform(places, lambda i: F.struct(
        F.get(words, i).alias("word"),
        i.alias("at"),
        F.greatest(i - width + 1, F.lit(0)).alias("from"),
        F.slice(words, F.greatest(i - width + 2, F.lit(1)), 2 * width - 1).alias("around"),
    ))
    return F.when(F.size(words) > 0, found)


def _scan(texts: DataFrame, prefixes: list[str], width: int) -> DataFrame:
    """Number of words and candidate places of every text."""
    found = let(_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), _candidates(words, prefixes, width).alias("candidates")
    ))
    return texts.select("doc_id", "text_hash", found.alias("found")).select("doc_id", "text_hash", "found.*")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any window found) and
    ``items`` (sorted ids of the items with such windows). Null and empty texts have no
    words; equal rows get equal results, repeated items count once, and an empty benchmark
    hits nothing. Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark.select("item_id", "text"), width), "benchmark_windows")
    scans = -(-windows.select("word").distinct().count() // WORDS_PER_SCAN) or 1
    texts = with_row_key(docs.select("doc_id", "text"))
    scanned = []
    for scan in range(scans):
        own = windows.where(F.pmod(F.xxhash64("word"), F.lit(scans)) == scan).select("word").distinct()
        prefixes = [row.word for row in own.collect()]
        scanned.append(stored(_scan(texts, prefixes, width), "benchmark_candidates"))

    candidates = reduce(DataFrame.unionByName, scanned).select("doc_id", "text_hash", F.explode("candidates").alias("c"))
    start = F.col("at") - F.col("place")
    around = F.slice("around", F.greatest(start - F.col("from") + 1, F.lit(1)), F.size("window"))
    hits = (
        candidates.select("doc_id", "text_hash", "c.*").join(windows, "word")
        .where((start >= F.col("from")) & (around == F.col("window")))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct(start.cast("bigint").alias("start"), (start + F.size("window")).cast("bigint").alias("end"))).alias("spans"),
            F.collect_set(F.col("item_id").cast("string")).alias("items"),
        )
        .select("doc_id", "text_hash", covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items"))
    )
    return with_results(scanned[0].drop("candidates"), hits).select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and a digest of the items concerned."""
    found = find_passages(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark passage, unchanged."""
    found = find_passages(docs, read_benchmark(spark, data_dir))
    return rows_in(docs, found.where(F.col("n_hit") == 0))
