"""Fill-in-the-middle training texts, cut at the ends of lines.

One full match of a repeated group covers a text, and the regex library keeps every
repetition of the group: their ends give the number of lines and both places to cut. A keyed
hash of the document's id draws the places and the order of the parts, so a document is
always cut alike, wherever and however often it is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents

#: Lines with their line feed, the last one perhaps without. A line is never given back, so a match takes linear time.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")
#: What stands before the prefix, the suffix and the middle in a training text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

RESULT = pa.schema([
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
])


def transform(text: str, key: str, rate: int = 100, spm: int = 50) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, lengths of prefix and middle, and the training text that ``key`` draws for ``text``."""
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    digest = hashlib.sha256(key.encode()).digest()
    first, second, applied, order = (int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))
    if not text or applied % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50) -> DataFrame:
    """The training text ``output`` of every document, with its ``form``.

    ``rate`` percent of the texts are cut into prefix, middle and suffix; of these, ``spm`` percent
    begin with the suffix (form ``spm``), the others with the prefix (``psm``). Other texts stay as
    they are (``plain``), also empty ones and those that hold one of the marks.
    Further columns: ``n`` lines, and the characters of prefix and middle, null for plain texts.

    A null text counts as an empty one. Rows with the same id draw the same places, rows
    without an id those of an empty one. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few long texts at a time, so a batch of outputs stays small as well.
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = [
                    transform(text.as_py() or "", f"{seed}:{key.as_py() or ''}", rate, spm)
                    for key, text in zip(part.column(1), part.column(2), strict=True)
                ]
                columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows, strict=True), RESULT, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *RESULT.names])

    keyed = docs.select("doc_id", F.col("doc_id").cast("string").alias("key"), F.col("text").cast("string"))
    return keyed.mapInArrow(cut, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from; each mark occurs in it once."""

    def between(mark: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document's training text, with digests of it and of the text rebuilt from it."""
    found = fill_in_middle(read_documents(spark, data_dir))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
