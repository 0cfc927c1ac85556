"""Whole text columns as numpy byte arrays, for models that work on hashed characters and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_ROWS = 1_000_000, 2_000
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(0x41, 0x5B)).astype(np.uint8)
#: An odd multiplier whose powers tell the places of a word's bytes apart, modulo 2**64.
PLACE = np.uint64(0x9E3779B97F4A7C15)
PLACE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive rows and their n + 1 borders, about SLICE_BYTES and at most
    SLICE_ROWS at a time.

    A null text counts as empty.  A longer text makes a slice of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, at + SLICE_ROWS)
        yield data[borders[at]:borders[to]], borders[at:to + 1] - borders[at]
        at = to


def mixed(codes: np.ndarray) -> np.ndarray:
    """64-bit codes with their bits well mixed."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray, borders: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of the texts: a 64-bit hash, first byte, end, and the number of words up to each border.

    Words end at the bytes that ``breaks`` marks, ASCII white space at first, and at the ends
    of texts; A to Z count as lower case.
    """
    inside = np.r_[False, ~breaks[data], False]
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    letters = mixed(np.arange(1, 257, dtype=np.uint64) * PLACE)[LOWER[data]]
    summed = np.r_[np.uint64(0), np.cumsum(letters * powers(PLACE, len(data)), dtype=np.uint64)]
    hashes = mixed((summed[ends] - summed[starts]) * powers(PLACE_INVERSE, len(data) + 1)[starts])
    return hashes, starts, ends, np.searchsorted(starts, borders)
