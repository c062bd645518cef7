"""Words and shingles of a batch of texts as numpy arrays of 64-bit hashes.

Texts are read straight from Arrow's buffers: no Python string is made per word.
A word is a run of bytes other than the six ASCII white space characters, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, so that temporary arrays stay small.
STRETCH = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * _M1
    x = (x ^ (x >> np.uint64(29))) * _M2
    return x ^ (x >> np.uint64(32))


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The batch in stretches of about STRETCH bytes: first row, lower-case bytes, row offsets.

    Null texts are empty. A text longer than a stretch is one stretch of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STRETCH, "right")) - 1)
        yield row, _LOWER[data[offsets[row] : offsets[end]]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins, its bytes, and where each row's words begin (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def lanes_of(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number (zeros beyond the end)."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))


def prefix_hashes(lanes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the first ``size`` (up to 8) bytes from each start."""
    return mix((lanes[starts] & _MASKS[size]) + np.uint64(size << 57))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each row's words begin (one more entry than rows)."""
    starts, sizes, first = word_spans(data, offsets)
    lanes = lanes_of(data)
    hashes = mix(sizes.astype(np.uint64))
    at, rest, live = starts, sizes, slice(None)
    while len(at):
        hashes[live] = mix(hashes[live] ^ (lanes[at] & _MASKS[np.minimum(rest, 8)])) + _M1
        more = np.flatnonzero(rest > 8)
        live = more if isinstance(live, slice) else live[more]
        at, rest = at[more] + 8, rest[more] - 8
    return hashes, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a row, and where each row's begin.

    A row with fewer words, but not none, has its whole sequence as one shingle.
    """
    n = np.diff(first)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    ends = np.repeat(first[1:], n)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        inside = at + k < ends
        factor = pow(int(_M2), k + 1, 2**64)
        total[inside] += words[at[inside] + k] * np.uint64(factor)
    keep = (at + width <= ends) | (at == np.repeat(first[:-1], n))
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``count`` universal hash permutations of 32-bit values."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 2**32, (count, 1), np.uint32) | np.uint32(1), draw.integers(0, 2**32, (count, 1), np.uint32)


def min_hashes(shingles: np.ndarray, by: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of the shingles under each permutation (all ones without shingles)."""
    low = np.full(len(by[0]), 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 1024):
        np.minimum(low, (by[0] * values[None, k : k + 1024] + by[1]).min(axis=1), out=low)
    return low
