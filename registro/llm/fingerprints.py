"""Vectorised hashing of words, windows and anchors over Arrow columns of texts.

All functions work on numpy arrays inside a task. Texts are taken in chunks of
bounded size, so memory follows the longest text and not the batch.

Two texts that share a stretch of ``width`` symbols (words or bytes) also share an
*anchor* in it: among the ``seed``-symbol grams of the stretch, the one with the
smallest hash. Neighbouring stretches mostly share their anchor, so there is about
one anchor per ``(width - seed) / 2`` symbols, and joining on anchors replaces
joining on every position.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19  # symbols worked on at once; arrays of this size stay in the processor's cache
POSITION_BITS = 24  # a packed gram keeps its position in these low bits, so CHUNK must stay below 2**24

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
IS_BREAK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])  # ASCII punctuation and white space

_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
_POWERS = np.multiply.accumulate(np.full(CHUNK, _BASE, dtype=np.uint64))
_INVERSES = np.multiply.accumulate(np.full(CHUNK, pow(_BASE, -1, 2**64), dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the n + 1 offsets of its texts (null: empty)."""
    column = pa.array([], pa.large_string()) if len(column) == 0 else column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(offsets: np.ndarray, size: int = 4 * CHUNK) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts [i, j) of about ``size`` bytes, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = j


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (a run of bytes that aren't ``breaks``) and the n + 1 word offsets of the texts."""
    values = LOWER_VALUES if lower else BYTE_VALUES
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + CHUNK - 1, side="right"))
        if j == i:  # one word longer than a chunk
            hashes[i], j = _long_word(values, data[at:ends[i]]), i + 1
        else:
            part = data[at:ends[j - 1]]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(values[part] * _POWERS[:len(part)], out=sums[1:])
            begin = starts[i:j] - at
            hashes[i:j] = (sums[ends[i:j] - at] - sums[begin]) * np.where(begin > 0, _INVERSES[begin - 1], np.uint64(1))
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def _long_word(values: np.ndarray, part: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for k in range(0, len(part), CHUNK):
        piece = part[k:k + CHUNK]
        total = (total + scale * int((values[piece] * _POWERS[:len(piece)]).sum(dtype=np.uint64))) & _MASK
        scale = scale * int(_POWERS[-1]) & _MASK
    return np.uint64(total)


def gram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` symbols from every position on, by doubling the length of known grams."""
    if len(symbols) < width:
        return np.zeros(0, dtype=np.uint64)
    done, out, power, gram, size = 0, None, _BASE, symbols, 1
    while True:
        if width & size:
            if out is None:
                out = gram
            else:
                n = len(gram) - done
                out = out[:n] + gram[done:] * np.uint64(pow(_BASE, done, 2**64))
            done += size
        if done == width:
            return out[:len(symbols) - width + 1]
        gram = gram[:len(gram) - size] + gram[size:] * np.uint64(power)
        power, size = power * power & _MASK, 2 * size


def grams_at(data: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """Hash of the ``width`` bytes of ``data`` from each position in ``at`` on."""
    out = np.empty(len(at), dtype=np.uint64)
    for k in range(0, len(data) - width + 1, CHUNK):
        own = np.flatnonzero((at >= k) & (at < k + CHUNK))
        if len(own):
            out[own] = mix(gram_hashes(BYTE_VALUES[data[k:k + CHUNK + width - 1]], width)[at[own] - k])
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class Runs(NamedTuple):
    """Stretches of one text that share an anchor: the first stretch's position, how many
    follow each other, how far the anchor lies behind the first position, the anchor's hash,
    and a hash of all symbols they cover together."""

    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def stretch_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The hash by which stretches of ``width`` symbols are told apart."""
    return mix(gram_hashes(symbols, width))


def anchor_runs(symbols: np.ndarray, width: int, seed: int) -> Runs:
    """All stretches of ``width`` symbols of one text, in runs by anchor.

    A text longer than a chunk is taken in pieces; a run cut between pieces becomes two.
    """
    parts = []
    for at in range(0, max(len(symbols) - width + 1, 0), CHUNK):
        piece = symbols[at:at + CHUNK + width - 1]
        grams = gram_hashes(piece, seed)
        low = np.uint64(2**POSITION_BITS - 1)
        packed = (mix(grams) & ~low) | np.arange(len(grams), dtype=np.uint64)
        chosen = sliding_min(packed, width - seed + 1)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        count = np.diff(first, append=len(chosen))
        whole = gram_hashes(piece, width)
        context = mix(mix(whole[first]) * np.uint64(3) + mix(whole[first + count - 1]) + count.astype(np.uint64))
        place = (chosen[first] & low).astype(np.int64)
        parts.append(Runs(first + at, count, place - first, grams[place], context))
    if not parts:
        none = np.zeros(0, dtype=np.uint64)
        return Runs(*[none.astype(np.int64)] * 3, none, none)
    return Runs(*(np.concatenate(x) for x in zip(*parts)))


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in one of the ranges [start, end)."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0
