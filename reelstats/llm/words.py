"""Words of UTF-8 texts as arrays: where they stand, and a 64-bit fingerprint of each."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from reelstats.llm.windows import mix

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LONG_WORD = 512


def word_bounds(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; separators tells for each byte value whether it separates words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint for each word, equal for equal words."""
    sizes = ends - starts
    result = sizes.astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    short = np.flatnonzero(sizes <= _LONG_WORD)
    done = 0
    while len(short):
        left = sizes[short] - done
        value = eights[starts[short] + done].astype(np.uint64)
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        result[short] = mix(result[short], value << unused)
        done += 8
        short = short[left > 8]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        digest = blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        result[i] = np.uint64(int.from_bytes(digest, "little"))
    return result
