"""Secrets in documents: credentials that are plain by themselves, and weak parts that complete each other.

An assigned password, an access key id or a long hexadecimal string is reported wherever
it stands. A user name, a random-looking string or a service address alone is not. The
scan joins such weak parts by their places: identifiers and secrets are reported when both
stand within one scope, and endpoints when they stand beside such a pair. An access key id
is an identifier too, so the secret key beside it is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.spans import as_kind, listed, matches
from fleetlens.llm.tables import read_documents, stored, with_results, with_row_key

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
FEWEST_VALUE_CHARS = 12

#: Weak parts by kind. A prefix such as ``aws_`` may stand before an identifier's name.
PARTS = {
    "identifier": r"""(?<![\p{L}\p{N}])(?i:user(?:name)?|login|account|client_?id|(?<!secret_)access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[A-Z0-9+/_=-]*+[a-z])(?=[a-z0-9+/_=-]*+[A-Z])[A-Za-z0-9+/_=-]{20,}+",
    "endpoint": r"\b(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\x00-\x20\"'<>]+",
}
#: Kinds in the order that breaks ties.
ORDER = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
#: Kinds that complete a secret.
IDENTIFIERS = ["identifier", "access"]
#: Characters between two parts that may belong together.
SCOPE = 200


def link_parts(parts: DataFrame) -> DataFrame:
    """Weak parts that complementary ones stand near, of all in ``parts``.

    ``parts`` has ``doc_id``, ``text_hash``, ``kind``, ``start`` and ``end``. Access key ids in it
    complete secrets and endpoints but are not returned, as they are plain by themselves. The text
    is cut into cells as wide as the scope. One side of the join is listed under every cell that it
    touches, the other under every cell within its scope, so a pair meets however long its parts are.
    """
    parts = parts.withColumn("place", F.xxhash64("doc_id", "text_hash"))

    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))

    def near(left: DataFrame, kinds: list[str]) -> DataFrame:
        other = parts.where(F.col("kind").isin(kinds)).select(
            F.col("place").alias("o_place"), cells(F.col("start") - SCOPE, F.col("end") + SCOPE).alias("o_cell"),
            F.col("start").alias("o_start"), F.col("end").alias("o_end"),
        )
        close = (F.col("o_start") - F.col("end") <= SCOPE) & (F.col("start") - F.col("o_end") <= SCOPE)
        listed_left = left.withColumn("cell", cells(F.col("start"), F.col("end")))
        met = listed_left.join(other, (F.col("place") == F.col("o_place")) & (F.col("cell") == F.col("o_cell")) & close, "left_semi")
        return met.drop("cell").distinct()

    identifiers = near(parts.where(F.col("kind") == "identifier"), ["secret"])
    secrets = near(parts.where(F.col("kind") == "secret"), IDENTIFIERS)
    endpoints = near(near(parts.where(F.col("kind") == "endpoint"), IDENTIFIERS), ["secret"])
    return identifiers.unionByName(secrets).unionByName(endpoints).select("doc_id", "text_hash", "kind", "start", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    Columns: ``doc_id``, ``text_hash``, ``base`` (spans that are plain by themselves) and ``spans``
    (these and the linked parts), arrays of ``start``, ``order``, ``end`` and ``kind``. Null and empty
    texts have none, equal rows get equal results, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def long_value(found: Column) -> Column:
        return F.length(F.regexp_extract(found, ASSIGN, 1)) >= FEWEST_VALUE_CHARS

    base = F.concat(
        as_kind(matches(text, ASSIGN, long_value), "assign", 0),
        as_kind(matches(text, ACCESS), "access", 1),
        as_kind(matches(text, HEX), "hex", 2),
    )
    weak = F.concat(*[as_kind(matches(text, pattern), kind, ORDER.index(kind)) for kind, pattern in PARTS.items()])
    scanned = stored(with_row_key(docs.select("doc_id", "text")).select("doc_id", "text_hash", base.alias("base"), weak.alias("weak")), "secret_parts")
    access = F.filter("base", lambda s: s["kind"] == "access")
    parts = scanned.select("doc_id", "text_hash", F.inline(F.concat("weak", access))).distinct()
    order = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind")).cast("int") - 1
    linked = link_parts(parts).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", order.alias("order"), "end", "kind")).alias("linked")
    )
    spans = F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.concat("base", "linked"))
    return with_results(scanned.select("doc_id", "text_hash", "base"), linked).select("doc_id", "text_hash", "base", F.array_sort(spans).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of all secrets in every document."""

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each secret in their texts replaced by ``[SECRET]`` and ``n_chars`` brought up to date."""
    found = find_secrets(docs).where(F.size("spans") > 0).select("doc_id", "text_hash", F.col("spans").alias("_spans")).distinct()
    rest = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["text"]).otherwise(
                F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit("[SECRET]"))
            ).alias("text"),
        ),
        lambda acc: F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    masked = with_results(with_row_key(docs), found).withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(size))
    return masked.select(*[F.col(f"`{name}`") for name in docs.columns])
