"""Fingerprints of fixed-length windows over sequences, and the sampled anchors that equal windows share.

A *window* is `length` consecutive units (bytes or words) of one document. Equal windows have equal fingerprints
wherever they stand. Every window also has an *anchor*: the gram of `gram` units inside it with the smallest
fingerprint (the leftmost, if several). Equal windows hold their anchor at the same place, so windows only need to be
compared with windows of the same anchor, and a document of n units has about 2n / (length - gram) anchors.
"""

from __future__ import annotations

import numpy as np

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_POSITION_BITS = np.uint64(24)
#: Units that `anchors` takes at once; longer sequences are cut into overlapping pieces by the caller.
MAX_UNITS = 1 << 24


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each ordered pair of values."""
    x = a * _A
    x ^= x >> np.uint64(32)
    x += b
    x *= _B
    x ^= x >> np.uint64(29)
    x *= _C
    x ^= x >> np.uint64(32)
    return x


def window_fingerprints(units: np.ndarray, lengths: list[int], covers: int = 1) -> list[np.ndarray]:
    """Fingerprints of all windows of each of the given lengths (ascending), by doubling.

    units[i] stands for the `covers` units that begin at i, so len(units) is the number of such starts.
    A sequence shorter than a length gives an empty array.
    """
    spans, result = [(covers, units.astype(np.uint64, copy=False))], []
    for length in lengths:
        while spans[-1][0] * 2 <= length:
            size, values = spans[-1]
            spans.append((size * 2, mix(values[: max(0, len(values) - size)], values[size:])))
        size, values = spans[-1]
        shift = length - size
        result.append(mix(values[: max(0, len(values) - shift)], values[shift:]))
    return result


def byte_units(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that begin at each place, as one number: units for `window_fingerprints(..., covers=8)`."""
    if len(data) < 8:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def anchors(grams: np.ndarray, choices: int) -> np.ndarray:
    """For each window, the place of its anchor, where a window spans `choices` consecutive grams."""
    n = len(grams) - choices + 1
    if n <= 0:
        return np.empty(0, np.int64)
    keys = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= choices:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    least = np.minimum(keys[:n], keys[choices - size :][:n])
    return (least & np.uint64(MAX_UNITS - 1)).astype(np.int64)
