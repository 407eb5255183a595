"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al. 2006).

Each block of 128 values has the following little-endian layout:

====================  ==========================================================================
header, 7 bytes       the block minimum, the bit width, the number of exceptions, and the number
                      of bytes used for each exception's high bits
16 * width bytes      the low ``width`` bits of each value's delta from the minimum, LSB first
1 byte per exception  the positions of the values that need more than ``width`` bits
remaining bytes       the high bits of those exceptions
====================  ==========================================================================
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foldwise.llm.texts import lengths_to_offsets, ranges

BLOCK_VALUES = 128
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)

_BYTES_PER_BIT = BLOCK_VALUES // 8
_WORD_BITS = 32


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and block offsets, including the final end offset.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last
    block is padded with its own minimum.
    """
    n_padding = -len(values) % BLOCK_VALUES
    if n_padding:
        pad_value = values[n_padding - BLOCK_VALUES :].min()
        values = np.append(values, np.full(n_padding, pad_value))
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_VALUES) - 1] - base
    )
    deltas = blocks - base[:, None]
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(deltas > masks), BLOCK_VALUES)
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    deltas &= masks

    headers = np.empty(len(blocks), HEADER)
    headers["base"], headers["width"] = base, widths
    headers["exceptions"] = counts = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = high_bytes = (
        _bit_length(sorted_blocks[:, -1] - base) - widths + 7
    ) // 8
    offsets = lengths_to_offsets(
        HEADER.itemsize + _BYTES_PER_BIT * widths + counts * (1 + high_bytes)
    )
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]
    if not len(blocks):
        return data, offsets

    _sliding_byte_windows(data, HEADER.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]).tolist():
        indices = np.flatnonzero(widths == width)
        payloads = _sliding_byte_windows(data, _BYTES_PER_BIT * width)
        payloads[starts[indices] + HEADER.itemsize] = _pack_bits(deltas[indices], width)
    _, position_offsets, high_offsets = _exception_addresses(headers, starts)
    data[position_offsets] = positions
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_ids] > byte
        data[high_offsets[has_byte] + byte] = (high_bits[has_byte] >> 8 * byte) & 0xFF
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, which may be any subset of blocks."""
    blocks = np.zeros((len(starts), BLOCK_VALUES), np.uint32)
    if not len(starts):
        return blocks.ravel()
    headers = _sliding_byte_windows(data, HEADER.itemsize)[starts].view(HEADER).ravel()
    widths = headers["width"]
    for width in np.unique(widths[widths > 0]).tolist():
        indices = np.flatnonzero(widths == width)
        payloads = _sliding_byte_windows(data, _BYTES_PER_BIT * width)
        blocks[indices] = _unpack_bits(
            payloads[starts[indices] + HEADER.itemsize], width
        )
    block_ids, position_offsets, high_offsets = _exception_addresses(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, data[position_offsets]] |= high_bits << widths[block_ids]
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is the ``size`` bytes starting at offset ``i``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _exception_addresses(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index and the byte offsets of its position and high bits."""
    counts = headers["exceptions"].astype(np.int64)
    exception_starts = (
        starts + HEADER.itemsize + _BYTES_PER_BIT * headers["width"].astype(np.int64)
    )
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ordinals = ranges(np.zeros_like(counts), counts)
    high_offsets = (exception_starts + counts)[block_ids] + ordinals * headers[
        "high_bytes"
    ][block_ids]
    return block_ids, exception_starts[block_ids] + ordinals, high_offsets


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack all blocks in 32 vectorized steps, since every 32 values fill ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * width, _WORD_BITS)
        words[word] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= lane >> _WORD_BITS - shift
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(payloads: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(payloads.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * width, _WORD_BITS)
        np.right_shift(words[word], shift, out=lane)
        if shift + width > _WORD_BITS:
            lane |= words[word + 1] << _WORD_BITS - shift
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, BLOCK_VALUES)
