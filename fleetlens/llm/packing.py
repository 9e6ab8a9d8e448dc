"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents are tokenised and cut into pieces that fit a sequence. Pieces are then
packed by hierarchical best fit: groups of pieces are packed independently, nearly
full sequences are final, and the underfull rest of all groups is merged and packed
again, each underfull sequence as one item, until one group is left or merging no
longer helps. No task ever holds more than ``GROUP_ITEMS`` items on average.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, stored

CAPACITY = 4096
#: The id that ends each document.
END_OF_DOCUMENT = 1
#: Items packed together by one task.
GROUP_ITEMS = 20_000
#: A sequence with no more free places than this share of its capacity is final.
NEARLY_FULL = 0.005
#: Letters of the words whose ids a Python worker remembers before it sets them aside, with ten more for each word: about
#: 250,000 common words. Words not met again before the next time are forgotten, which bounds its memory to about 100 MB.
REMEMBERED_LETTERS = 5_000_000
#: A word of letters that lower-case one by one, with an optional closing mark.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

#: The vocabulary spells the two UTF-8 bytes of a Latin-1 letter as characters: those that don't print are moved to 256 and up.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
MOVED = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in PRINTED)}
BYTE_LETTERS = {c: "".join(MOVED.get(b, chr(b)) for b in chr(c).encode()) for c in range(128, 256)}


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The vocabulary drops white space and never joins what it separates, so the ids
    of a text are those of its words in order, and each word is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, text: str) -> bytes:
        # str.split() also splits at these four, which are no white space to the vocabulary.
        odd = "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text
        words = text.split(" ") if odd else text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if self.remembered > REMEMBERED_LETTERS:
                self.words, self.older, self.plain, self.remembered = {}, self.words, {}, 0
            self.learn(set(words).difference(self.words))
            return b"".join(map(self.words.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        """Encode new words: plain ones by their lower-case letters and closing mark, others whole; those set aside are taken back."""
        others = []
        self.remembered += sum(map(len, words)) + 10 * len(words)
        for word in words:
            if (ids := self.older.get(word)) is not None:
                self.words[word] = ids
            elif m := PLAIN_WORD.fullmatch(word):
                self.words[word] = self.letters(m[1].lower()) + (self.letters(m[2]) if m[2] else b"")
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.words[word] = _packed(found.ids)

    def letters(self, part: str) -> bytes:
        """Ids of lower-case letters or one mark, straight from the merges."""
        if (ids := self.plain.get(part)) is None:
            found = self.model.tokenize(part if part.isascii() else part.translate(BYTE_LETTERS))
            ids = self.plain[part] = _packed([token.id for token in found])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker and vocabulary, kept from task to task."""
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32`` (checksum of
    the ids) and, with ``keep_ids``, the ``ids`` themselves (little-endian unsigned 32-bit). Every document ends with
    ``END_OF_DOCUMENT``, so a null or empty text gives one piece of one token.
    Repeated rows are separate documents; an empty table gives no pieces.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end, step = struct.pack("<I", END_OF_DOCUMENT), 4 * capacity
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, pieces, ids = [], [], []
                for i, text in enumerate(part.column(1)):
                    found = encoder.encode(text.as_py() or "") + end
                    for piece, at in enumerate(range(0, len(found), step)):
                        rows.append(i)
                        pieces.append(piece)
                        ids.append(found[at : at + step])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array([piece * capacity for piece in pieces], pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(map(crc32, ids), pa.int64()),
                        *([pa.array(ids, pa.binary())] if keep_ids else []),
                    ],
                    names,
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by bin: longest first, each into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}  # by free places
    free: list[int] = []  # the keys of open_bins in order
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(free, lengths[i])
        if at == len(free):
            chosen, left = len(bins), capacity
            bins.append([])
        else:
            left = free[at]
            chosen = open_bins[left].pop()
            if not open_bins[left]:
                del open_bins[left], free[at]
        bins[chosen].append(i)
        if left := left - lengths[i]:
            if left not in open_bins:
                open_bins[left] = []
                insort(free, left)
            open_bins[left].append(chosen)
    return bins


def pack(items: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: its sequence and the place in it, without gaps.

    ``items`` needs a unique long ``item`` and a ``length`` from 1 to ``capacity``; other
    columns are ignored. Items of full length take a sequence each. Groups are dealt by a
    hash of the item and packed in a fixed order, so a repeated task gives the same bins.
    """
    member = "array<struct<item:bigint,length:bigint>>"
    schema = f"bin bigint, length bigint, members {member}"

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "bin"], ascending=[False, True], ignore_index=True)
        members, names = group["members"], group["bin"]
        rows = []
        for chosen in best_fit(group["length"].tolist(), capacity):
            held = [dict(item=m["item"], length=m["length"]) for i in chosen for m in members[i]]
            rows.append((names[chosen[0]], sum(m["length"] for m in held), held))
        return pd.DataFrame(rows, columns=["bin", "length", "members"])

    # A sequence is named after the first item that it got.
    single = F.array(F.struct(F.col("item").cast("bigint").alias("item"), F.col("length").cast("bigint").alias("length")))
    rest = items.select(F.col("item").cast("bigint").alias("bin"), F.col("length").cast("bigint").alias("length"), single.alias("members"))
    full = capacity - int(capacity * NEARLY_FULL)
    finals = [rest.where(F.col("length") >= full)]
    rest = rest.where(F.col("length") < full)
    left, turn = rest.count(), 0
    while left:
        groups = -(-left // group_items)
        packed = stored(
            rest.groupBy(F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)).alias("group"))
            .applyInPandas(pack_group, schema),
            "packed_bins",
        )
        after = packed.where(F.col("length") < full)
        bins = after.count()
        if groups == 1 or bins > 0.98 * left:
            finals.append(packed)
            break
        finals.append(packed.where(F.col("length") >= full))
        rest, left, turn = after, bins, turn + 1

    bins = finals[0]
    for more in finals[1:]:
        bins = bins.unionByName(more)
    before = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("bigint"), lambda total, m: total + m["length"])
    return (
        bins.select(F.col("bin").alias("sequence_id"), "members", F.posexplode("members").alias("at", "member"))
        .select(F.col("member.item").alias("item"), "sequence_id", before.alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of the
    piece's ids), with ``keep_ids`` also ``ids``, then ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, keep_ids)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    pieces = stored(pieces.select(F.monotonically_increasing_id().alias("item"), *kept), "token_pieces")
    return pieces.join(pack(pieces, capacity), "item").select(*kept, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``length`` and the joined ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The packing vocabulary in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of ``docs`` with its place in sequences of ``CAPACITY`` tokens."""
    return pack_documents(docs, tokenizer_path())


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the whole corpus lies in packed training sequences, with checksums instead of ids."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_path(), keep_ids=False)
