"""Links between documents that share most of their word shingles, by a grouped prefix join.

Two sets that are similar enough share a shingle among the first few of each, whatever the one order of
all shingles is. Shingles that few documents have come first, so unrelated documents
hardly ever meet. Documents with the same set become one; sets with the same prefix and size form a group.
Groups that share a prefix shingle are filtered by size and by the places of that shingle, then their
members are compared exactly.

In every bucket of a prefix shingle, the set with most copies leads, and all others are first compared with it. Sets that
this leaves in different components are then compared with each other inside the join of those with
the same leader, which gives out only true links. So a large group of near copies costs
one comparison for each, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.near_duplicates import compare, shingle_arrays
from fleetlens.llm.shingles import ROUND_SEEDS, mix, shingle_sets
from fleetlens.llm.tables import read_documents, stored, with_row_key

#: Least similarity of linked documents, in percent of the union of their shingles.
SIMILAR_PERCENT = 80
#: Shingles with a hash below this share of all come first in the order, so only they need counting; a prefix is 20 % of a set.
COUNTED_SHARE = 0.3
#: Documents drawn to find very common shingles, and the share of them that makes a shingle common.
#: Common shingles come last in the order. The draw affects the cost, never the result.
SAMPLE_DOCUMENTS, COMMON_SHARE = 5_000, 0.01


def prefix_size(n: int) -> int:
    """How many of its first shingles a set of ``n`` needs, so that any similar set has one of them among its own."""
    return n - (SIMILAR_PERCENT * n + 99) // 100 + 1


def _sets(column: pa.Array) -> list[np.ndarray]:
    return list(shingle_sets([value.as_py() or b"" for value in column]))


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of at least ``COMMON_SHARE`` of the drawn documents, rarer ones first."""
    total = docs.count()
    if not total:
        return np.zeros(0, np.uint64)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))], ["shingle"])

    drawn = docs.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / total), seed=1).distinct()
    counts = drawn.select(F.encode(F.col("text").cast("string"), "UTF-8")).mapInArrow(collect, "shingle bigint").groupBy("shingle").count()
    least = max(COMMON_SHARE * min(total, SAMPLE_DOCUMENTS), 20)
    found = counts.where(F.col("count") >= least).orderBy("count", "shingle").toPandas()
    return found["shingle"].to_numpy(np.int64).view(np.uint64)


SKETCH = "n bigint, need bigint, high bigint, low bigint, early array<bigint>, late array<bigint>, common array<bigint>"


def first_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Set size ``n`` and set hashes of every document, and the shingles that may be among the ``need`` first of its set.

    The order of all shingles begins with the ``early`` ones, which have a low hash; ``late`` and then ``common`` ones
    follow where these don't suffice. Each task lists the shingles of equal sets once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    limit = np.uint64(int(COUNTED_SHARE * 2**64))
    rank = np.argsort(common)
    values = common[rank]

    def choose(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        need, none = prefix_size(shingles.size), shingles[:0]
        at = np.searchsorted(values, shingles)
        is_common = np.append(values, np.uint64(0))[at] == shingles if values.size else np.zeros(shingles.size, bool)
        rare = shingles[~is_common]
        early, late = rare[rare < limit], rare[rare >= limit]
        if early.size >= need:
            return early, none, none
        return early, late, common[np.sort(rank[at[is_common]])[: max(need - rare.size, 0)]]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = _sets(part.column(3))
                keys = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ ROUND_SEEDS[0]).sum(dtype=np.uint64))) for s in sets]
                chosen = []
                for s, key, doc_id in zip(sets, keys, part.column(0), strict=True):
                    new = s.size and doc_id.is_valid and key not in seen
                    chosen.append(choose(s) if new else (None, None, None))
                    if new:
                        seen.add(key)
                empty = np.array([s.size == 0 for s in sets])
                hashes = [pa.array(np.array([key[k] for key in keys], np.uint64).view(np.int64), mask=empty) for k in (0, 1)]
                lists = [pa.array([None if c[k] is None else c[k].view(np.int64) for c in chosen], pa.list_(pa.int64())) for k in (0, 1, 2)]
                sizes = [pa.array([f(s.size) for s in sets], pa.int64()) for f in (int, prefix_size)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *sizes, *hashes, *lists], names)

    names = ["doc_id", "text_hash", "row", "n", "need", "high", "low", "early", "late", "common"]
    texts = with_row_key(docs.select("doc_id", F.col("text").cast("string"))).select(
        "doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), F.encode("text", "UTF-8")
    )
    return texts.mapInArrow(sketch, f"doc_id {id_type}, text_hash bigint, row bigint, {SKETCH}")


def prefixes(sets: DataFrame) -> DataFrame:
    """``set_id``, ``n``, ``copies``, ``prefix`` and ``skipped`` of every set that may have links.

    Shingles that no other set listed are left out of the prefix; ``skipped`` of them come before it.
    """
    shingle = Window.partitionBy("shingle")
    listed = sets.select("set_id", F.explode(F.concat("early", "late")).alias("shingle"))
    counted = listed.withColumn("sets", F.count("*").over(shingle)).where("sets > 1")
    order = F.struct("sets", "shingle")
    limit = int(COUNTED_SHARE * 2**64)
    shared = counted.groupBy("set_id").agg(*[
        F.sort_array(F.collect_list(F.when(when, order)))["shingle"].alias(name)
        for name, when in (("shared", F.col("shingle").between(0, limit - 1)), ("later", ~F.col("shingle").between(0, limit - 1)))
    ])
    none = F.array().cast("array<bigint>")
    found = sets.join(shared, "set_id", "left").withColumns({name: F.coalesce(name, none) for name in ("shared", "later")})
    alone = F.size("early") - F.size("shared")
    room = F.col("need") - alone, F.col("need") - F.size("early") - F.size("late") + F.size("later")
    parts = [F.slice(name, F.lit(1), F.greatest(size, F.lit(0)).cast("int")) for name, size in zip(("shared", "later"), room, strict=True)]
    return found.select("set_id", "n", "copies", alone.alias("skipped"), F.concat(*parts, "common").alias("prefix")).where("size(prefix) > 0")


def _enough(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share so many are similar."""
    return (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (n + m)


def similar_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every set that is linked with another."""
    found = prefixes(sets).withColumns({"key": F.xxhash64("n", "skipped", "prefix"), "key2": F.xxhash64("prefix", "skipped", "n")})
    found = stored(found, "prefixes")
    group = F.max(F.struct("copies", "set_id", "n", "skipped", "prefix")).alias("first")
    groups = found.groupBy("key", "key2").agg(group)
    groups = groups.select("key", "key2", "first.copies", F.col("first.set_id").alias("group"), "first.n", "first.skipped", "first.prefix")
    members = stored(found.select("set_id", "key", "key2").join(groups.select("key", "key2", "group"), ["key", "key2"]).select("set_id", "group"), "group_members")

    # Every group meets the one with most copies in each of its buckets; the groups that meet the same one are a cluster.
    index = groups.select("group", "copies", "n", "skipped", F.posexplode("prefix").alias("place", "shingle"))
    index = stored(index.withColumn("rest", F.col("n") - F.col("skipped") - F.col("place")).drop("skipped", "place"), "prefix_index")
    leaders = index.groupBy("shingle").agg(F.max(F.struct("copies", "group", "n", "rest")).alias("leader"))
    # Both must have room for enough shared shingles behind one of their places.
    room = _enough(F.least("rest", "leader.rest"), F.col("n"), F.col("leader.n"))
    met = index.join(leaders, "shingle").groupBy("group", "n", F.col("leader.group").alias("leader")).agg(F.max(room).alias("room"))
    clusters = stored(met.join(members, "group").select("set_id", "n", "leader", "room"), "clusters")
    pairs = clusters.where("room and set_id != leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    wanted = sets.join(members, "set_id", "left_semi").select("set_id", F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    texts = with_row_key(docs.select("doc_id", F.col("text").cast("string"))).join(wanted, same).dropDuplicates(["set_id"])
    texts = stored(texts.select("set_id", F.encode("text", "UTF-8").alias("text")), "compared_texts")
    first = stored(compare(pairs, texts), "compared_pairs")
    links = first.where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("joined")).select("a", "b")
    linked = stored(components(links), "set_components")

    # Clusters whose sets are still in several components: compare across these, but not within the largest one.
    placed = clusters.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    parts = placed.groupBy("leader", "component").count()
    mixed = parts.groupBy("leader").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    known = first.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "shared")
    mixed = placed.join(mixed.where("parts > 1").select("leader", "main"), "leader").join(known, ["set_id", "leader"], "left")
    arrays = shingle_arrays(texts.join(mixed.select("set_id").distinct(), "set_id", "left_semi"))
    mixed = stored(mixed.join(arrays, "set_id"), "mixed_clusters")
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    n, m = F.col("x.n"), F.col("y.n")
    # What two sets share lies within their leader's set or outside it, which bounds it before any comparison.
    bound = F.least("x.shared", "y.shared") + F.least(n - F.col("x.shared"), m - F.col("y.shared"))
    similar = _enough(F.coalesce(bound, F.least(n, m)), n, m) & _enough(F.size(F.array_intersect("x.shingles", "y.shingles")), n, m)
    across = (F.col("x.leader") == F.col("y.leader")) & (F.col("x.component") != F.col("y.component"))
    more = x.join(y, across & once & similar).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    more = stored(more.distinct(), "more_links")
    if more.isEmpty():
        return linked
    return components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def join_documents(docs: DataFrame) -> DataFrame:
    """``component_id``, the least ``doc_id`` that each document is linked with, directly or through others.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``. Null, empty and wordless texts have no shingles and are
    linked with nothing; a text of fewer words than a shingle has one for its whole sequence. Equal rows share their
    component. Rows without an id stay out of the comparison and have no component. Other columns are ignored.
    """
    sketched = stored(first_shingles(docs, common_shingles(docs)), "first_shingles")
    known = sketched.where(F.col("high").isNotNull() & F.col("doc_id").isNotNull())
    # The first row of a set is also the first one in its task, which lists the shingles.
    first = F.min(F.struct("row", "doc_id", "text_hash", "n", "need", "early", "late", "common")).alias("of")
    sets = stored(
        known.groupBy("high", "low").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), first)
        .select("high", "low", "copies", "least_id", F.col("of.row").alias("set_id"), "of.*").drop("row"),
        "distinct_sets",
    )
    linked = similar_sets(sets, docs)
    named = sets.select("high", "low", "set_id", "least_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "set_id")).drop("set_id"), "named_sets")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = named.join(least, "component").select("high", "low", "component_id")
    return sketched.select("doc_id", "n", "high", "low").join(found, ["high", "low"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document of the corpus under links of similar shingle sets."""
    return join_documents(read_documents(spark, data_dir))
