"""Groups of near-duplicate documents by fast similarity sketching.

Documents with equal shingle sets become one. Each set gets a sketch whose coordinates are
all filled within a bounded number of rounds; bands of coordinates deal similar sets into
common buckets. Within a bucket every set is compared exactly with the least one. Sets that
this leaves in different groups are then compared with each other inside the join of
their bucket, which gives out only true links. A bucket of sets that are all similar to
the least one so costs one comparison for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.shingles import bands, shingle_sets, sketches
from fleetlens.llm.tables import read_documents, rows_in, stored, with_row_key

#: Least similarity of linked documents, in percent of the union of their shingles.
SIMILAR_PERCENT = 75
#: With these, two sets of similarity 0.75 share no bucket once in 200,000 times: (1 - 0.75 ** 5) ** 45.
BANDS, BAND_ROWS = 45, 5


def _texts(column: pa.Array) -> list[bytes]:
    return [(value.as_py() or b"") for value in column]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Set size, set hash and band hashes of every document; texts without words have neither hash."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash bigint, n_shingles bigint, set_id bigint, bands array<bigint>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = list(shingle_sets(_texts(part.column(2))))
                sizes = np.array([s.size for s in sets], np.int64)
                filled = [s for s in sets if s.size]
                found = bands(sketches(filled, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64) if filled else np.zeros((0, BANDS), np.int64)
                # Shingle hashes are spread evenly, so their sum tells sets apart.
                ids = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1), pa.array(sizes), pa.array(ids, mask=sizes == 0),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.reshape(-1))),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "bands"],
                )

    texts = with_row_key(docs.select("doc_id", F.col("text").cast("string"))).select("doc_id", "text_hash", F.encode("text", "UTF-8"))
    return texts.mapInArrow(sketch, schema)


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact ``shared`` and ``joined`` shingle counts of every pair of sets ``a``, ``b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, joined = [], []
            for x, y in zip(shingle_sets(_texts(batch.column(2))), shingle_sets(_texts(batch.column(3))), strict=True):
                both = np.intersect1d(x, y, assume_unique=True).size
                shared.append(both)
                joined.append(x.size + y.size - both)
            counts = [pa.array(shared, pa.int64()), pa.array(joined, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts], ["a", "b", "shared", "joined"])

    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
        .mapInArrow(count, "a bigint, b bigint, shared bigint, joined bigint")
    )


def shingle_arrays(texts: DataFrame) -> DataFrame:
    """``set_id`` and the distinct ``shingles`` of every text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in shingle_sets(_texts(batch.column(1)))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["set_id", "shingles"])

    return texts.select("set_id", "text").mapInArrow(collect, "set_id bigint, shingles array<bigint>")


def similar_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Set and component of every set that is linked with another.

    ``sets`` has one row for each distinct shingle set: ``set_id``, ``n_shingles``, ``bands`` and
    the ``doc_id`` and ``text_hash`` of a document that has it.
    """
    members = stored(sets.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "key")).select(
        "set_id", "n_shingles", F.xxhash64("band", "key").alias("bucket")
    ).join(
        sets.select(F.posexplode("bands").alias("band", "key")).select(F.xxhash64("band", "key").alias("bucket"))
        .groupBy("bucket").count().where("count > 1").select("bucket"), "bucket"
    ), "shared_buckets")
    leaders = members.groupBy("bucket").agg(F.min("set_id").alias("leader"))
    led = members.join(leaders, "bucket")
    linked = 100 * F.col("shared") >= SIMILAR_PERCENT * F.col("joined")

    texts = stored(
        with_row_key(docs.select("doc_id", "text")).join(
            sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
            .select("set_id", F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")),
            F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")),
        ).dropDuplicates(["set_id"]).select("set_id", F.encode("text", "UTF-8").alias("text")),
        "compared_texts",
    )
    first = stored(compare(led.where("set_id != leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct(), texts), "leader_pairs")
    links = first.where(linked).select("a", "b")
    groups = stored(components(links), "set_groups")

    # Buckets whose sets are still in several groups: compare across groups, but not within the largest one.
    placed = led.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    parts = placed.groupBy("bucket", "component").count()
    mixed = parts.groupBy("bucket").agg(F.sum("count").alias("sets"), F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = mixed.where("parts > 1 and sets > 2").select("bucket", F.col("main.component").alias("main"))
    led_by = first.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "shared")
    rest = placed.where("set_id != leader").join(mixed, "bucket").join(led_by, ["set_id", "leader"])
    rest = stored(rest.join(shingle_arrays(texts.join(rest.select("set_id").distinct(), "set_id", "left_semi")), "set_id"), "mixed_buckets")
    x, y = rest.where("component != main").alias("x"), rest.alias("y")

    def enough(shared: Column) -> Column:
        return (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles"))

    # What two sets share lies within the leader or outside it, which bounds it before any comparison.
    within = F.least("x.shared", "y.shared")
    outside = F.least(F.col("x.n_shingles") - F.col("x.shared"), F.col("y.n_shingles") - F.col("y.shared"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    similar = enough(within + outside) & enough(F.size(F.array_intersect("x.shingles", "y.shingles")))
    more = stored(
        x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & once & similar)
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(),
        "more_links",
    )
    if more.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def group_documents(docs: DataFrame) -> DataFrame:
    """``component_id``, the least ``doc_id`` that each document is linked with, directly or through others.

    Columns: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``. Null, empty and wordless texts
    have no shingles and are linked with nothing; equal rows share their group. Rows without
    an id stay out of the comparison and have no component. Other columns are ignored.
    """
    sketched = stored(sketch_documents(docs), "sketches")
    known = sketched.where(F.col("set_id").isNotNull() & F.col("doc_id").isNotNull())
    sets = stored(known.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands")).alias("of")).select("set_id", "of.*"), "shingle_sets")
    groups = similar_sets(sets, docs)
    named = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = stored(named.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")), "named_sets")
    least = named.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    found = named.join(least, "component").select("set_id", "least_id")
    ids = sketched.drop("bands").join(found, "set_id", "left")
    return ids.select("doc_id", "text_hash", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document of the corpus; ``kept`` marks the one that stands for its group."""
    found = group_documents(read_documents(spark, data_dir))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, unchanged."""
    found = group_documents(docs)
    return rows_in(docs, found.where(F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
