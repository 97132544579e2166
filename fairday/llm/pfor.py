"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers.

Each block stores 128 values as deltas from their minimum, bit-packed at the width needed for a given
percentile. The block layout is:

* a header: minimum (4 bytes, little-endian), width, number of exceptions, bytes per exception patch;
* one 16-byte bit plane for each bit of the width, least significant bit first;
* one exception for each value that exceeds the width: its position (1 byte) and its remaining high bits.

The last block is padded with its last value. Any block can be decoded independently, given its start offset.
"""

import math

import numpy as np

from fairday.llm.batches import sizes_to_offsets

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_EXCEPTION = np.dtype([("position", "u1"), ("patch", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8
_HEADERS, _PLANES, _EXCEPTIONS = range(3)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    width, exception_counts, patch_bytes = (
        headers[name].astype(int) for name in ("width", "exceptions", "patch_bytes")
    )
    header_bytes = np.full(len(headers), _HEADER.itemsize)
    return np.column_stack(
        [header_bytes, width * _PLANE_BYTES, exception_counts * (1 + patch_bytes)]
    )


def _byte_section_ids(headers: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(headers)),
        _section_sizes(headers).ravel(),
    )


def _bit_plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _exception_byte_mask(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(_EXCEPTION.itemsize)
        <= np.repeat(headers["patch_bytes"], headers["exceptions"])[:, None]
    )


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the block offsets: each block's start, followed by the final end offset."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), mode="edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(percentile * BLOCK_VALUES) - 1] - sorted_blocks[:, 0]
    )
    block_indices, positions = np.nonzero(
        deltas > (2 ** widths.astype(np.int64) - 1).astype("<u4")[:, None]
    )

    headers = np.empty(len(blocks), _HEADER)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], widths
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    exceptions = np.empty(len(block_indices), _EXCEPTION)
    exceptions["position"], exceptions["patch"] = (
        positions,
        deltas[block_indices, positions] >> widths[block_indices],
    )

    plane_mask = _bit_plane_mask(headers)
    bit_planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    byte_planes = np.ascontiguousarray(
        deltas.view(np.uint8).reshape(-1, 4).T[: math.ceil(plane_mask.shape[1] / 8)]
    )
    for bit in range(plane_mask.shape[1]):
        bit_planes[:, bit] = np.packbits(
            byte_planes[bit // 8] & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _PLANE_BYTES)

    section_ids = _byte_section_ids(headers)
    data = np.empty(len(section_ids), np.uint8)
    data[section_ids == _HEADERS] = headers.view(np.uint8)
    data[section_ids == _PLANES] = bit_planes[plane_mask].ravel()
    data[section_ids == _EXCEPTIONS] = exceptions.view(np.uint8)[
        _exception_byte_mask(headers).ravel()
    ]
    return data, sizes_to_offsets(_section_sizes(headers).sum(axis=1))


def decode(
    data: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values at positions ``[start, stop)``, reading only the blocks that contain them."""
    block_offsets = block_offsets[
        start // BLOCK_VALUES : math.ceil(stop / BLOCK_VALUES) + 1
    ]
    headers = (
        data[block_offsets[:-1, None] + np.arange(_HEADER.itemsize)]
        .ravel()
        .view(_HEADER)
    )
    data = data[block_offsets[0] : block_offsets[-1]]
    section_ids = _byte_section_ids(headers)

    plane_mask = _bit_plane_mask(headers)
    bit_planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    bit_planes[plane_mask] = data[section_ids == _PLANES].reshape(-1, _PLANE_BYTES)
    byte_planes = np.zeros(
        (math.ceil(plane_mask.shape[1] / 8), len(headers) * BLOCK_VALUES), np.uint8
    )
    for bit in range(plane_mask.shape[1]):
        byte_planes[bit // 8] |= np.unpackbits(
            bit_planes[:, bit].ravel(), bitorder="little"
        ) * np.uint8(1 << bit % 8)
    blocks = np.repeat(headers["minimum"], BLOCK_VALUES).reshape(-1, BLOCK_VALUES)
    for byte_index, byte_plane in enumerate(byte_planes):
        blocks += byte_plane.reshape(blocks.shape).astype("<u4") << 8 * byte_index

    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    exceptions = np.zeros(len(block_indices), _EXCEPTION)
    exceptions.view(np.uint8)[_exception_byte_mask(headers).ravel()] = data[
        section_ids == _EXCEPTIONS
    ]
    blocks[block_indices, exceptions["position"]] += (
        exceptions["patch"] << headers["width"][block_indices]
    )
    return blocks.ravel()[start % BLOCK_VALUES :][: stop - start]
