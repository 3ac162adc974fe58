"""CRC-32C of many byte records at once.

The checksum is linear: the value of two joined blocks follows from those of
the blocks by one table lookup per byte of the state. Records are cut into
blocks, all blocks are folded together level by level.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0x82F63B78
WORDS = 64  # four-byte words in a block
ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


def _apply(shift: np.ndarray, state: np.ndarray) -> np.ndarray:
    return (shift[0][state & 255] ^ shift[1][(state >> 8) & 255] ^ shift[2][(state >> 16) & 255] ^ shift[3][state >> 24])


def _shifts() -> list[np.ndarray]:
    """Tables that move a state past 1, 2, 4, ... words of zeros."""
    one = _byte_table()
    state = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    for _ in range(4):
        state = (state >> 8) ^ one[state & 255]
    tables = [state]
    while 1 << (len(tables) - 1) < WORDS:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


SHIFTS = _shifts()


def crc32c(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The checksum of every record ``data[start:end]``; records have four bytes or more."""
    size = end - start
    blocks = -(-size // (4 * WORDS))
    last = np.cumsum(blocks)
    padded = np.zeros(int(blocks.sum()) * 4 * WORDS, np.uint8)
    begin = last * 4 * WORDS - size  # records end with a block; zeros before them change nothing
    for to, a, b in zip(begin.tolist(), start.tolist(), end.tolist()):
        padded[to:to + b - a] = data[a:b]
    padded[begin[:, None] + np.arange(4)] ^= 255
    value = _apply(SHIFTS[0], padded.view("<u4").reshape(-1, WORDS))
    for shift in SHIFTS[:-1]:
        value = _apply(shift, value[:, 0::2]) ^ value[:, 1::2]
    value, state = value[:, 0], np.zeros(len(size), np.uint32)
    rows = np.arange(len(size))
    for i in range(int(blocks.max(initial=0))):
        rows = rows[blocks[rows] > i]
        state[rows] = _apply(SHIFTS[-1], state[rows]) ^ value[(last - blocks)[rows] + i]
    return state ^ ONES


def masked(crc: np.ndarray) -> np.ndarray:
    """The checksum rotated and moved, so that a record may hold checksums itself."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
