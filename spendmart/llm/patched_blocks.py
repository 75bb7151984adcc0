"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores ``BLOCK_SIZE`` values as residuals from its minimum, using a bit width that fits most of them::

    header      minimum (4 bytes), width in bits, number of exceptions, bytes per exception (1 byte each)
    low bits    one bit plane of BLOCK_SIZE bits for each bit of the width, least significant first
    exceptions  the positions of the values that don't fit (1 byte each), then their remaining high bits

All numbers are little-endian.
"""

import math

import numpy as np

from spendmart.llm.tasks import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 256

HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte size of each block.

    The last block is padded with its last value. Each block uses the smallest bit width that fits ``percentile``
    percent of its residuals.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1)
    residuals = blocks - minimum[:, None]
    percentile_idx = max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1
    width = _bit_length(
        np.partition(residuals, percentile_idx, axis=1)[:, percentile_idx]
    )
    high_bits = residuals >> width[:, None].astype(np.uint32)
    block_idx, positions = np.nonzero(high_bits)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    exception_bytes = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = (
        HEADER.itemsize
        + width * _PLANE_BYTES
        + exception_counts * (1 + exception_bytes)
    )
    data = np.zeros(sizes.sum(), np.uint8)
    block_starts = sizes_to_offsets(sizes)[:-1]
    headers = np.rec.fromarrays(
        [minimum, width, exception_counts, exception_bytes], HEADER
    )
    _sliding_windows(data, HEADER.itemsize)[block_starts] = np.frombuffer(
        headers.tobytes(), np.uint8
    ).reshape(-1, HEADER.itemsize)
    for bit in range(width.max()):
        planes = np.packbits(
            residuals & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
        _sliding_windows(data, _PLANE_BYTES)[
            _plane_offsets(block_starts[width > bit], bit)
        ] = planes[width > bit]

    exception_starts = _plane_offsets(block_starts, width)
    data[concat_ranges(exception_starts, exception_counts)] = positions
    high_bytes = (
        high_bits[block_idx, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    is_stored = np.arange(4) < exception_bytes[block_idx, None]
    data[
        concat_ranges(
            exception_starts + exception_counts, exception_counts * exception_bytes
        )
    ] = high_bytes[is_stored]
    return data, sizes


def decode_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``block_starts`` in ``data`` and return all their values."""
    headers = _sliding_windows(data, HEADER.itemsize)[block_starts].view(HEADER).ravel()
    width, exception_counts, exception_bytes = (
        headers[name].astype(np.int64) for name in HEADER.names[1:]
    )
    residuals = np.zeros((len(block_starts), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(width.max())):
        planes = np.zeros((len(block_starts), _PLANE_BYTES), np.uint8)
        planes[width > bit] = _sliding_windows(data, _PLANE_BYTES)[
            _plane_offsets(block_starts[width > bit], bit)
        ]
        residuals <<= 1
        residuals |= np.unpackbits(planes, axis=1, bitorder="little")

    exception_starts = _plane_offsets(block_starts, width)
    block_idx = np.repeat(np.arange(len(block_starts)), exception_counts)
    high_bytes = np.zeros((len(block_idx), 4), np.uint8)
    is_stored = np.arange(4) < exception_bytes[block_idx, None]
    high_bytes[is_stored] = data[
        concat_ranges(
            exception_starts + exception_counts, exception_counts * exception_bytes
        )
    ]
    residuals[
        block_idx, data[concat_ranges(exception_starts, exception_counts)]
    ] |= high_bytes.view("<u4").ravel() << width[block_idx].astype(np.uint32)
    return (residuals + headers["minimum"][:, None]).ravel()


def _plane_offsets(block_starts: np.ndarray, plane: int | np.ndarray) -> np.ndarray:
    return block_starts + HEADER.itemsize + plane * _PLANE_BYTES


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view of ``data`` in which row n is the ``size`` bytes starting at offset n."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
