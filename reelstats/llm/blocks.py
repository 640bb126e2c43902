"""Patched frame-of-reference blocks: a compact binary form for token ids.

Ids are cut into blocks of 256. A block keeps its smallest id and, for each id, the difference to it in as many bits as
most of the block's ids need; what the few larger differences have beyond that goes to the block's list of exceptions.
Layout, little-endian:

    magic "PFR1" | number of ids u64 | number of blocks u32 | start of every block u64, counted from the first block
    block: smallest id u32 | width u8 | number of exceptions u16 | bit planes (width x 32 bytes, lowest bit first)
           | places of exceptions u8 each | their higher bits u32 each
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFR1"
BLOCK = 256
_HEAD, _BLOCK_HEAD = struct.Struct("<4sQI"), struct.Struct("<IBH")
#: The share of a block's ids that its width holds, at least.
PERCENTILE = 90


def encode(ids: np.ndarray) -> bytes:
    """ids: unsigned 32-bit integers, any number."""
    count = -(-len(ids) // BLOCK)
    values = np.zeros((count, BLOCK), np.uint32)
    values.reshape(-1)[: len(ids)] = ids
    if len(ids) % BLOCK:
        values[-1, len(ids) % BLOCK :] = ids[-1]  # filling, which changes neither minimum nor width
    least = values.min(axis=1, keepdims=True) if count else values[:, :1]
    values -= least
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    widths = np.sort(bits, axis=1)[:, -(-BLOCK * PERCENTILE // 100) - 1] if count else np.empty(0, np.uint8)
    planes: dict[int, np.ndarray] = {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        packed = [np.packbits((values[rows] >> np.uint32(b)).astype(np.uint8) & 1, axis=1, bitorder="little") for b in range(width)]
        planes.update(zip(rows.tolist(), np.concatenate(packed, axis=1) if packed else np.empty((len(rows), 0), np.uint8), strict=True))
    over_row, over_place = np.nonzero(bits > widths[:, None])
    high = (values[over_row, over_place] >> widths[over_row]).astype("<u4")
    ends = np.searchsorted(over_row, np.arange(count), "right").tolist()
    blocks, begin = [], 0
    for row, end in enumerate(ends):
        head = _BLOCK_HEAD.pack(int(least[row, 0]), int(widths[row]), end - begin)
        blocks.append(b"".join((head, planes[row].tobytes(), over_place[begin:end].astype(np.uint8).tobytes(), high[begin:end].tobytes())))
        begin = end
    sizes = np.array([len(b) for b in blocks], "<u8")
    return b"".join((_HEAD.pack(MAGIC, len(ids), count), (np.cumsum(sizes) - sizes).astype("<u8").tobytes(), *blocks))


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks first to last (past the end), by default of all."""
    magic, size, count = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a file of token blocks")
    last = count if last is None else last
    body = _HEAD.size + 8 * count
    starts = (np.frombuffer(data, "<u8", count, _HEAD.size) + np.uint64(body)).tolist()
    heads = [_BLOCK_HEAD.unpack_from(data, at) for at in starts[first:last]]
    values = np.zeros((last - first, BLOCK), np.uint32)
    raw = np.frombuffer(data, np.uint8)
    widths = np.array([h[1] for h in heads], np.int64)
    at = np.array(starts[first:last], np.int64) + _BLOCK_HEAD.size
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        for b in range(width):
            plane = raw[at[rows, None] + 32 * b + np.arange(32)]
            values[rows] |= np.unpackbits(plane, axis=1, bitorder="little").astype(np.uint32) << np.uint32(b)
    for row, (least, width, over) in enumerate(heads):
        if over:
            places = int(at[row]) + 32 * width
            values[row, raw[places : places + over]] |= np.frombuffer(data, "<u4", over, places + over) << np.uint32(width)
    values += np.array([h[0] for h in heads], np.uint32)[:, None]
    return values.reshape(-1)[: max(0, min(size, last * BLOCK) - first * BLOCK)]
