"""Repeatable uniform draws keyed on row content.

``rand()`` and ``sample()`` change with partitioning, so two runs over the same
table, or a rerun after an executor is lost, can disagree. A keyed draw is a
pure function of a seed, a tag and key columns: the first 32 bits of the MD5
of the UTF-8 text ``seed|tag|key1|key2...``, divided by 2^32, giving a value in
[0, 1). Each independent draw uses its own tag; rows that must share a draw
(deliveries of one message) share their key. The expression is built from
JVM functions, so it stays inside whole-stage code generation.

Generated grids need billions of draws. :func:`bulk_uniform` gives the same values there
at a fraction of the time, as it hashes a whole batch of rows at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42
_TWO_POW_32 = 4294967296.0
TICK_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _text(key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def keyed_uniform(tag: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Uniform value in [0, 1) from MD5 of ``seed|tag|keys...``.

    Keys are written as text (numbers in decimal); they must not be null.
    """
    if not keys:
        raise ValueError("keyed_uniform needs at least one key column")
    text = F.concat_ws("|", F.lit(f"{seed}|{tag}"), *[_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


# The constants of MD5 (RFC 1321): a sine table, shifts by step, and the state before the first block.
_SINES = [np.uint32(int(abs(math.sin(i + 1)) * 2**32)) for i in range(64)]
_SHIFTS = [shifts[i % 4] for shifts in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for i in range(16)]
_WORDS = [*range(16), *((5 * i + 1) % 16 for i in range(16)), *((3 * i + 5) % 16 for i in range(16)), *(7 * i % 16 for i in range(16))]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def _first_words(messages: np.ndarray) -> np.ndarray:
    """The first 32 bits, as in hex text, of the MD5 of each row of padded bytes."""
    words = np.ascontiguousarray(messages.view("<u4").T)
    state = [np.full(messages.shape[0], s, np.uint32) for s in _START]
    for block in range(0, words.shape[0], 16):
        a, b, c, d = state
        for i in range(64):
            if i < 16:
                mixed = d ^ (b & (c ^ d))
            elif i < 32:
                mixed = c ^ (d & (b ^ c))
            elif i < 48:
                mixed = b ^ c ^ d
            else:
                mixed = c ^ (b | ~d)
            mixed += a
            mixed += words[block + _WORDS[i]]
            mixed += _SINES[i]
            turned = mixed << np.uint32(_SHIFTS[i])
            mixed >>= np.uint32(32 - _SHIFTS[i])
            turned |= mixed
            turned += b
            a, b, c, d = d, turned, b, c
        state = [old + new for old, new in zip(state, (a, b, c, d), strict=True)]
    return state[0].byteswap()


def _hashed(prefixes: Sequence[bytes], texts: pa.Array) -> list[np.ndarray]:
    """For each prefix, the first 32 bits of the MD5 of it and each text; texts of one length are hashed together."""
    texts = texts.cast(pa.large_string())
    found = [np.zeros(len(texts), np.uint32) for _ in prefixes]
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets or b"", np.int64)[texts.offset :][: len(texts) + 1]
    data, sizes = np.frombuffer(data or b"", np.uint8), np.diff(starts)
    for size in np.unique(sizes).tolist():
        if (sizes == size).all():
            rows, same_size = slice(None), data[starts[0] : starts[-1]].reshape(len(texts), size)
        else:
            rows = np.flatnonzero(sizes == size)
            same_size = data[starts[rows][:, None] + np.arange(size)]
        for prefix, hashes in zip(prefixes, found, strict=True):
            end = len(prefix) + size
            messages = np.zeros((len(same_size), (end + 72) // 64 * 64), np.uint8)
            messages[:, : len(prefix)] = np.frombuffer(prefix, np.uint8)
            messages[:, len(prefix) : end] = same_size
            messages[:, end] = 0x80
            messages[:, -8:] = np.frombuffer((8 * end).to_bytes(8, "little"), np.uint8)
            hashes[rows] = _first_words(messages)
    return found


def _key_text(keys: pa.Array) -> pa.Array:
    """Keys as text; timestamps as :func:`tick_text` writes them, each different one once."""
    if not pa.types.is_timestamp(keys.type):
        return keys.cast(pa.large_string())
    ticks = (keys if keys.type.tz is None else pc.local_timestamp(keys)).dictionary_encode()
    seconds = pc.floor_temporal(ticks.dictionary, unit="second").cast(pa.timestamp("s"))
    return seconds.cast(pa.large_string()).take(ticks.indices)


def bulk_uniform(tags: str | Sequence[str], *keys: Column | str, seed: int = SEED) -> Column:
    """The values of :func:`keyed_uniform`, for tables of very many rows.

    Keys are texts, whole numbers or timestamps, which count as their :func:`tick_text`. A list of
    tags gives a struct with a draw for each; the keys are then sent and written as text only once.
    """
    names = [tags] if isinstance(tags, str) else list(tags)
    prefixes = [f"{seed}|{name}".encode() for name in names]

    @F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in names]))
    def draw(*columns: pa.Array) -> pa.Array:
        nothing, separator = (pa.scalar(text, pa.large_string()) for text in ("", "|"))
        texts = pc.binary_join_element_wise(nothing, *map(_key_text, columns), separator, null_handling="skip")
        return pa.StructArray.from_arrays([pa.array(hashes / _TWO_POW_32) for hashes in _hashed(prefixes, texts)], names)

    drawn = draw(*keys)
    return drawn[tags] if isinstance(tags, str) else drawn


def tick_text(col: Column | str) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss``, the form used in draw keys."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, TICK_TEXT_FORMAT)


def message_uniform(tag: str, msg_id: str = "msg_id", seed: int = SEED) -> Column:
    """Keyed draw on the message id: every delivery of one message draws alike."""
    return keyed_uniform(tag, msg_id, seed=seed)
