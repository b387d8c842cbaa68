"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has the following little-endian layout:

    header      minimum (4 bytes); bit width, exception count, high bytes per exception (1 each)
    planes      the low ``width`` bits of each delta from the minimum, 16 bytes per bit plane
    exceptions  for each delta that overflows the width: its position (1 byte) and its high bits

Encoding and decoding are vectorized: each block is a matrix row, with a mask of the bytes it uses.
"""

from __future__ import annotations

import math

import numpy as np

from starsift.llm.words import concat_ranges

BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the concatenated block bytes and the size of each block.

    A partial final block is padded with its last value. Each block uses the smallest bit width that
    fits ``percentile`` percent of its deltas.
    """
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK))
    blocks = padded.astype("<u4", copy=False).reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(1)
    deltas = blocks - headers["base"][:, None]
    rank = max(0, math.ceil(BLOCK * percentile / 100) - 1)
    headers["width"] = _bit_length(np.partition(deltas, rank)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(1)) + 7) // 8

    rows, byte_mask = _layout(headers)
    rows["header"] = headers
    for bit in range(rows["planes"].shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        rows["planes"][:, bit] = np.packbits(byte & 1 << bit % 8, axis=1)
    slots = block_ids, concat_ranges(0, headers["exceptions"])
    rows["exceptions"]["position"][slots] = positions
    rows["exceptions"]["high"][slots] = high_bits[block_ids, positions]
    return rows.view(np.uint8)[byte_mask.ravel()], np.count_nonzero(byte_mask, axis=1)


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks starting at ``offsets``, which must cover all of ``data``."""
    headers = (
        data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    rows, byte_mask = _layout(headers)
    rows.view(np.uint8)[byte_mask.ravel()] = data
    planes = rows["planes"]
    deltas = np.zeros((len(offsets), BLOCK), "<u4")
    for low_bit in range(0, planes.shape[1], 8):
        byte = np.zeros(deltas.shape, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
            byte |= np.unpackbits(planes[:, bit], axis=1) * np.uint8(1 << bit - low_bit)
        deltas |= byte.astype("<u4") << low_bit
    block_ids = np.repeat(np.arange(len(offsets)), headers["exceptions"])
    patches = rows["exceptions"][block_ids, concat_ranges(0, headers["exceptions"])]
    deltas[block_ids, patches["position"]] |= (
        patches["high"] << headers["width"][block_ids]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zeroed rows large enough for any of the blocks, and a mask of the bytes each uses."""
    max_width, max_exceptions = (
        int(headers[name].max(initial=0)) for name in ("width", "exceptions")
    )
    fields = [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (max_width, _PLANE_BYTES)),
        ("exceptions", _EXCEPTION_DTYPE, (max_exceptions,)),
    ]
    slot, byte = np.divmod(
        np.arange(max_exceptions * _EXCEPTION_DTYPE.itemsize), _EXCEPTION_DTYPE.itemsize
    )
    header_column = headers[:, None]
    byte_masks = [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.arange(max_width, dtype=np.uint8).repeat(_PLANE_BYTES)
        < header_column["width"],
        (slot < header_column["exceptions"]) & (byte <= header_column["high_bytes"]),
    ]
    return np.zeros(len(headers), fields), np.hstack(byte_masks)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
