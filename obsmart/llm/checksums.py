"""CRC-32C of many records at once, and the masked form that record files carry.

A CRC is linear: a block's checksum is the exclusive or of one table entry for
each byte, and two blocks combine by shifting the first past the second. So
numpy can work on all records together.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
BLOCK = 256


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte value adds at each place of a block, and the bits' shift past a block."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(POLYNOMIAL), one >> 1).astype(np.uint32)
    past_byte = lambda v: (v >> np.uint32(8)) ^ one[v & np.uint32(255)]
    places = [one]
    for _ in range(BLOCK - 1):
        places.append(past_byte(places[-1]))
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(BLOCK):
        bits = past_byte(bits)
    return np.concatenate(places[::-1]), bits


_PLACES, _PAST_BLOCK = _tables()


def _shift(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by the images of the 32 single bits."""
    out = np.zeros_like(values)
    for i, image in enumerate(bits):
        out ^= ((values >> np.uint32(i)) & np.uint32(1)) * image
    return out


def crc32c(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """CRC-32C of consecutive records of ``counts`` (1 at least) little-endian 32-bit words each."""
    if not len(counts):
        return np.zeros(0, np.uint32)
    counts = np.asarray(counts, np.int64)
    per = BLOCK // 4
    blocks = -(-counts // per)
    # Zeros before a record change nothing, so each one is filled up in front to whole blocks.
    room = np.zeros(int(blocks.sum()) * per, "<u4")
    ends, room_ends = np.cumsum(counts), np.cumsum(blocks) * per
    room[np.arange(len(words)) + np.repeat(room_ends - ends, counts)] = words
    room[room_ends - counts] ^= np.uint32(0xFFFFFFFF)
    sums = np.empty(len(room) // per, np.uint32)
    places = np.arange(BLOCK, dtype=np.int32) * 256
    for a in range(0, len(sums), 4096):
        octets = room[a * per : (a + 4096) * per].view(np.uint8).reshape(-1, BLOCK)
        sums[a : a + 4096] = np.bitwise_xor.reduce(_PLACES[octets + places], axis=1)
    past = _PAST_BLOCK
    while len(sums) > len(counts):
        odd = (blocks & 1).astype(bool)
        sums = np.insert(sums, (np.cumsum(blocks) - blocks)[odd], 0)
        blocks = (blocks + odd) // 2
        sums = _shift(sums[0::2], past) ^ sums[1::2]
        past = _shift(past, past)
    return sums ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotate and add a constant, so that a checksum of data that holds checksums stays sound."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(MASK_DELTA)
