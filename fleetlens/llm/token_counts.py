"""Token counts by byte-pair merging with a heap over a linked list of symbols.

Counting needs no token identifiers: a text has as many tokens as it has initial
symbols, minus the merges that the vocabulary's ranks allow. Merges never cross
from a word into the space before the next one, so texts are counted word by word
and each task remembers the words that it has counted.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents

#: The mark that stands for a space in the vocabulary.
SPACE = "▁"
#: Words that a Python worker remembers before it starts afresh, and their greatest length; they bound its memory to about 200 MB.
REMEMBERED_WORDS = 1_500_000
REMEMBERED_LENGTH = 64
#: Marks that close a word and are counted apart from it.
MARKS = ".,!?"
#: A word with the spaces before it, or spaces at the end of a text.
WORD_WITH_SPACES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class Remembered(dict):
    """Results of ``count`` by word; starts afresh when it holds ``REMEMBERED_WORDS``."""

    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


class MergeCounter:
    """Counts the tokens of texts for one sentencepiece BPE vocabulary."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        #: Rank of each mergeable piece; the best score merges first.
        self.ranks = {piece: order[score] for piece, score in pieces.items() if len(piece) > 1}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{model_file}: a piece spans two words, so texts can't be counted word by word")
        self.single = {piece for piece in pieces if len(piece) == 1}
        #: A line feed that no longer piece contains always stays a token of its own.
        self.lines_apart = not any("\n" in piece for piece in self.ranks)
        #: Neighbouring characters within pieces: no token spans any other two.
        self.pairs = {piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        self.counts = Remembered(self.word)
        self.parts = Remembered(self.merge)
        self.marks = {mark: self.merge(mark) for mark in MARKS}

    def merge(self, word: str) -> int:
        """Tokens of one word: its symbols, less one for each merge of the best adjacent pair."""
        ranks, push, pop = self.ranks, heapq.heappush, heapq.heappop
        symbols: list[str | None] = list(word)
        tokens = end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # A pair is one number, its rank before its place: such a heap compares much faster than one of tuples.
        heap = [ranks[pair] * end + i for i in range(end - 1) if (pair := word[i : i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(pop(heap), end)
            left, j = symbols[i], after[i]
            if left is None or j == end or ranks.get(pair := left + symbols[j]) != rank:
                continue  # one of the two has been merged with another neighbour meanwhile
            symbols[i], symbols[j] = pair, None
            tokens -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (joined := pair + symbols[k]) in ranks:
                    push(heap, ranks[joined] * end + i)
            if (h := before[i]) >= 0 and (joined := symbols[h] + pair) in ranks:
                push(heap, ranks[joined] * end + h)
        if not self.single.issuperset(word):
            # A character outside the vocabulary is spelled out in its UTF-8 bytes.
            tokens += sum(len(s.encode()) - 1 for s in symbols if s and len(s) == 1 and s not in self.single)
        return tokens

    def word(self, word: str) -> int:
        """Tokens of a word after a space, or after a line feed that is its first character."""
        # No piece goes from a letter into a closing mark unless the vocabulary has such a pair.
        n, end = 0, len(word)
        while end > 1 and word[end - 1] in MARKS and word[end - 2 : end] not in self.pairs:
            end -= 1
            n += self.marks[word[end]]
        if n:
            return n + self.counts[word[:end]]
        return 1 + self.merge(word[1:]) if word[:1] == "\n" else self.merge(SPACE + word)

    def count(self, text: str) -> int:
        if not text:
            return 0
        if self.lines_apart and not (SPACE in text or "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " "):
            return sum(map(self.counts.__getitem__, text.replace("\n", " \n").split(" ")))
        text = SPACE + text.replace(" ", SPACE)
        lines = text.split("\n") if self.lines_apart else [text]
        return sum(self.parts[word] for line in lines for word in WORD_WITH_SPACES.findall(line)) + len(lines) - 1


_counters: dict[str, MergeCounter] = {}


def _counter(model_file: str) -> MergeCounter:
    """One counter for each worker and vocabulary, kept from task to task."""
    if model_file not in _counters:
        _counters[model_file] = MergeCounter(model_file)
    return _counters[model_file]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    Counts are those of the sentencepiece library for ``model_file`` without begin
    and end tokens. A null text counts as an empty one: no bytes, no tokens.
    Repeated rows give repeated result rows, an empty table an empty result; other
    columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            texts = batch.column(1)
            n = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", F.col("text").cast("string"), size).mapInArrow(
        count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint"
    )


def token_counts_job(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Vocabularies lie in ``tokenizer_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_documents(spark, data_dir), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
