"""Sets of word shingles as hashes, and similarity sketches of such sets, for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Words in a shingle.
WIDTH = 5
#: Bytes of text handled at once; keeps the arrays in the processor's cache. One longer text is handled alone.
CHUNK_BYTES = 1 << 20
#: A-Z in lower case, white space as spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: Random numbers from a fixed seed: every executor must hash alike.
_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_FACTORS = _random.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
ROUND_SEEDS = _random.integers(1, 2**63, 4096, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = [np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 2**64))]
    for x in both:
        x[0] = 1
    return np.cumprod(both[0], dtype=np.uint64), np.cumprod(both[1], dtype=np.uint64)


def _word_hashes(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; equal words hash alike wherever they stand."""
    inside = np.concatenate([[False], joined != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(int(joined.size + 1).bit_length(), 21))
    sums = np.zeros(joined.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[joined] * power[: joined.size], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of fewer words than a shingle has one for its whole sequence; without words it has none.
    """
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) < CHUNK_BYTES:
            size += len(texts[last])
            last += 1
        chunk = texts[first:last]
        starts, words = _word_hashes(np.frombuffer(b" ".join(chunk).translate(FOLD), np.uint8))
        begins = np.cumsum([0] + [len(t) + 1 for t in chunk])
        bounds = np.searchsorted(starts, begins)
        padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
        hashes = np.zeros(words.size, np.uint64)
        for k in range(WIDTH):
            hashes += padded[k : k + words.size] * PLACE_FACTORS[k]
        hashes = mix(hashes)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WIDTH:
                yield np.unique(hashes[a : b - WIDTH + 1])
            elif b > a:
                yield mix((words[a:b] * PLACE_FACTORS[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
        first = last


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches: ``size`` coordinates for each non-empty set, equal with the sets' Jaccard similarity.

    Every round throws all elements of a set into hashed bins, and a bin keeps the least
    element of the first round that reaches it. After ``size`` rounds each further round
    fills one bin for certain, so no coordinate stays empty; large sets need one or two rounds.
    """
    lengths = np.array([s.size for s in sets])
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), size), empty, np.uint64)
    open_sets = np.arange(len(sets))
    elements, owner = np.concatenate(sets), np.repeat(open_sets, lengths)
    for turn in range(2 * size):
        h = mix(elements ^ ROUND_SEEDS[turn])
        bins = (h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else np.full(h.size, turn - size, np.uint64)
        # The round stands above the value, so earlier rounds win.
        values = (np.uint64(turn) << np.uint64(52)) | (mix(h) >> np.uint64(12))
        np.minimum.at(out.reshape(-1), owner * size + bins.astype(np.int64), values)
        full = (out[open_sets] != empty).all(axis=1)
        if full.any():
            open_sets = open_sets[~full]
            if not open_sets.size:
                break
            keep = np.isin(owner, open_sets)
            elements, owner = elements[keep], owner[keep]
    return out


def bands(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each group of ``rows`` coordinates, different for each place of the group."""
    groups = sketch.reshape(sketch.shape[0], -1, rows)
    keys = np.broadcast_to(ROUND_SEEDS[: groups.shape[1]], groups.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys ^ groups[:, :, k])
    return keys
