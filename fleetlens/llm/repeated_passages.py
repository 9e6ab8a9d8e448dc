"""Removal of passages that an earlier document already has, with a run-length index.

A passage is 50 equal bytes. The least hash of short strings within it, its anchor, is the
same wherever the passage stands. Anchors that only one document has are dropped first; the
text around the others is cut into pieces, dealt by anchor. The distinct pieces of a group of
anchors form a small repetitive text, whose run-compressed index streams the matching
statistics and so tells which passages are equal and which document has them first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.run_index import RunIndex
from fleetlens.llm.shingles import BYTE_VALUES, _powers, mix
from fleetlens.llm.tables import read_documents, release_shuffles, stored, with_row_key

#: Bytes of a passage.
PASSAGE = 50
#: Bytes of the strings that anchors are chosen from.
ANCHOR = 24
#: Pieces, equal ones included, whose distinct ones are indexed together by one task.
GROUP_PIECES = 50_000
#: Codec of the stored tables that hold text, which take most of the disk.
DENSE = "zstd"
#: No UTF-8 text holds this byte.
BETWEEN = b"\xff"


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    least, size = values, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    n = values.size - width + 1
    return np.minimum(least[:n], least[width - size : width - size + n])


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes."""
    power, inverse = _powers(1 << max(data.size.bit_length(), 21))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[: data.size], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[: data.size - width + 1])


def anchors(text: bytes) -> np.ndarray:
    """The anchor of the passage that starts at each byte; none for a shorter text."""
    if len(text) < PASSAGE:
        return np.zeros(0, np.int64)
    return _sliding(_string_hashes(np.frombuffer(text, np.uint8), ANCHOR), PASSAGE - ANCHOR + 1).view(np.int64)


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """``text_hash`` and ``anchor`` for anchors of two texts or more, and a few others.

    Rows are sorted by anchor across all tasks, so an anchor of very many texts is spread over
    several. Rows at the edge of a batch can't see both neighbours and always stay.
    """

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([np.unique(anchors(t.as_py())) for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["text_hash", "anchors"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, anchor = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            same = np.concatenate([[True], (anchor[1:] == anchor[:-1]) & (text[1:] != text[:-1]), [True]])
            yield batch.filter(pa.array(same[1:] | same[:-1]))

    listed = texts.mapInArrow(list_anchors, "text_hash bigint, anchors array<bigint>")
    rows = listed.select("text_hash", F.explode("anchors").alias("anchor"))
    rows = rows.repartitionByRange("anchor", "text_hash").sortWithinPartitions("anchor", "text_hash")
    return rows.mapInArrow(repeated, "text_hash bigint, anchor bigint")


def cut_pieces(text: bytes, wanted: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Anchor, start and bytes of each run of passages with a wanted anchor, runs cut to a bounded length."""
    own = anchors(text)
    edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
    hit = np.isin(own[edges[:-1]], wanted)
    for a, b in zip(edges[:-1][hit].tolist(), edges[1:][hit].tolist(), strict=True):
        for start in range(a, b, PASSAGE):
            yield int(own[a]), start, text[start : min(start + PASSAGE, b) + PASSAGE - 1]


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One text of all pieces, where each starts, and the place and the piece of every passage."""
    starts = np.cumsum([0] + [len(p) + 1 for p in pieces])
    counts = np.array([len(p) - PASSAGE + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(owner.size) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(BETWEEN.join(pieces) + BETWEEN, np.uint8), starts, starts[owner] + within, owner


def earlier_passages(group: pd.DataFrame) -> pd.DataFrame:
    """For the first document of each distinct piece: the runs of bytes that a still earlier one has.

    Most pieces share no passage with a different one. Hashes tell these, and only the others are indexed.
    """
    result = pd.DataFrame({"piece_id": group["piece_id"], "first_id": group["first_id"], "earlier": [[] for _ in range(len(group))]})
    text, _, passages, owner = _joined(group["piece"].tolist())
    _, same, counts = np.unique(_string_hashes(text, PASSAGE)[passages], return_inverse=True, return_counts=True)
    chosen = np.unique(owner[counts[same] > 1])
    if not chosen.size:
        return result
    text, starts, passages, owner = _joined(group["piece"].iloc[chosen].tolist())
    ids, rank = np.unique(group["first_id"].to_numpy()[chosen], return_inverse=True)
    same = RunIndex(text).repeats(PASSAGE)
    least = np.full(same.size, ids.size)
    np.minimum.at(least, same[passages], rank[owner])
    earlier = least[same[passages]] < rank[owner]
    inside = np.concatenate([[False], earlier, [False]])
    between = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | between[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | between[1:]))
    for a, b in zip(begins, ends, strict=True):
        offset = starts[owner[a]]
        result["earlier"].iat[chosen[owner[a]]].append({"start": int(passages[a] - offset), "end": int(passages[b] - offset) + PASSAGE})
    return result


def repeated_spans(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``text_hash``, ``text``, ``starts`` and ``ends`` of the repeated stretches, for texts that have some.

    ``rows`` has ``text_hash`` and ``text`` of all documents, ``first`` the least ``first_id`` with each text.
    """
    id_type = first.schema["first_id"].dataType.simpleString()
    texts = rows.where(F.octet_length("text") >= PASSAGE).select("doc_id", "text_hash", F.encode("text", "UTF-8").alias("text"))
    wanted = _shared_anchors(texts.select("text_hash", "text")).groupBy("text_hash").agg(F.collect_set("anchor").alias("wanted"))
    texts = texts.join(wanted.join(first, "text_hash"), "text_hash").where("doc_id = first_id").dropDuplicates(["text_hash", "doc_id"])
    texts = stored(texts.select("text_hash", "doc_id", "text", "wanted"), "texts_with_shared_anchors", DENSE)
    release_shuffles(rows.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = [
                    (i, *piece)
                    for i, (text, hashes) in enumerate(zip(part.column(2), part.column(3), strict=True))
                    for piece in cut_pieces(text.as_py(), hashes.values.to_numpy())
                ]
                row, anchor, start, piece = zip(*rows, strict=True) if rows else ([], [], [], [])
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), pa.array(anchor, pa.int64()), pa.array(start, pa.int32()), pa.array(piece, pa.binary())],
                    ["text_hash", "doc_id", "anchor", "start", "piece"],
                )

    pieces = texts.select("text_hash", "doc_id", "text", "wanted").mapInArrow(
        cut, f"text_hash bigint, doc_id {id_type}, anchor bigint, start int, piece binary"
    )
    pieces = stored(pieces.withColumn("piece_id", F.xxhash64("anchor", "piece")), "pieces", DENSE)
    release_shuffles(rows.sparkSession)
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    found = pieces.groupBy("piece_id", "anchor", "piece").agg(F.min("doc_id").alias("first_id")).groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")
    ).applyInPandas(earlier_passages, f"piece_id bigint, first_id {id_type}, earlier array<struct<start:int,end:int>>")
    found = stored(found, "earlier_passages")
    release_shuffles(rows.sparkSession)
    places = pieces.select("text_hash", "doc_id", "start", F.octet_length("piece").alias("size"), "piece_id").join(found, "piece_id")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    runs = F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.col("earlier"))
    hits = places.select("text_hash", "start", F.inline(runs).alias("a", "b")).groupBy("text_hash").agg(
        F.collect_list(F.col("start") + F.col("a")).alias("starts"), F.collect_list(F.col("start") + F.col("b")).alias("ends")
    )
    return texts.select("text_hash", "text").join(hits, "text_hash")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    Columns: ``doc_id``, ``text_hash``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches removed),
    ``kept`` (the remaining bytes, null where nothing was removed) and ``kept_sha256``. Passages are judged on the input.
    A null text counts as an empty one. Rows without an id keep everything; rows with equal
    ids don't affect each other. Other columns are ignored.
    """
    rows = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    all_rows = stored(rows.select("doc_id", "text_hash", size, F.sha2("text", 256).alias("sha256")), "document_hashes")
    first = stored(all_rows.where("doc_id is not null").groupBy("text_hash").agg(F.min("doc_id").alias("first_id")), "first_documents")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, starts, ends in zip(*batch.columns[1:], strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                steps = np.zeros(data.size + 1, np.int64)
                np.add.at(steps, starts.values.to_numpy(), 1)
                np.subtract.at(steps, ends.values.to_numpy(), 1)
                gone = np.cumsum(steps[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            hashes = [hashlib.sha256(k).hexdigest() for k in kept]
            columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(hashes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["text_hash", "kept", "removed", "spans", "kept_hash"])

    changed = repeated_spans(rows, first).mapInArrow(remove, "text_hash bigint, kept binary, removed bigint, spans bigint, kept_hash string")
    found = all_rows.join(first, "text_hash", "left").join(changed, "text_hash", "left")
    copy = F.coalesce((F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= PASSAGE), F.lit(False))
    own = F.col("removed").isNotNull() & F.col("doc_id").isNotNull()

    def value(of_copy: object, of_changed: str, otherwise: object) -> Column:
        return F.when(copy, of_copy).when(own, F.col(of_changed)).otherwise(otherwise)

    return found.select(
        "doc_id", "text_hash", "n_bytes",
        value(F.col("n_bytes"), "removed", F.lit(0)).cast("bigint").alias("n_removed"),
        value(F.lit(1), "spans", F.lit(0)).cast("bigint").alias("n_spans"),
        value(F.lit(b""), "kept", F.lit(None)).alias("kept"),
        value(F.sha2(F.lit(""), 256), "kept_hash", F.col("sha256")).alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of the rest."""
    return remove_repeats(read_documents(spark, data_dir)).drop("text_hash", "kept")
