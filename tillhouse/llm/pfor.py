"""Patched frame-of-reference (PFOR) compression of token ids (Zukowski et al., ICDE 2006).

Each block stores ``IDS_PER_BLOCK`` ids as deltas from the block minimum:

    minimum u32 | width u8 | number of exceptions u8 | bytes per exception u8
    the low ``width`` bits of every delta, as consecutive bit planes
    the u8 position of each exception (a delta that does not fit in ``width`` bits)
    the remaining high bits of each exception
"""

import math

import numpy as np

IDS_PER_BLOCK = 256
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)

_PLANE_BYTES = IDS_PER_BLOCK // 8


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks of ids, returning the bytes and each block's encoded size.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    blocks = ids.reshape(-1, IDS_PER_BLOCK)
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    headers["width"] = _bit_length(
        sorted_deltas[:, math.ceil(IDS_PER_BLOCK * percentile / 100) - 1]
    )
    headers["high_bytes"] = (
        _bit_length(sorted_deltas[:, -1]) - headers["width"] + 7
    ) // 8

    high_bits = deltas >> headers["width"][:, None].astype(np.uint32)
    block_idx, exception_idx = np.nonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    masks = _used_byte_masks(headers)
    _, planes, positions, high_bytes = (
        np.zeros(mask.shape, np.uint8) for mask in masks
    )
    positions[masks[2]] = exception_idx
    high_bytes.view("<u4")[masks[2], 0] = high_bits[block_idx, exception_idx]
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            octets = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(octets & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)

    masks = _hstack_parts(masks)
    padded = _hstack_parts(
        [headers.view(np.uint8).reshape(len(blocks), -1), planes, positions, high_bytes]
    )
    return padded[masks], np.count_nonzero(masks, axis=1)


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ids of one or more blocks at offsets ``starts``. The blocks must fill ``data``."""
    headers = data[starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER)[:, 0]
    masks = _used_byte_masks(headers)
    padded = np.zeros((len(starts), sum(mask[0].size for mask in masks)), np.uint8)
    padded[_hstack_parts(masks)] = data
    parts = np.split(padded, np.cumsum([mask[0].size for mask in masks[:-1]]), axis=1)
    _, planes, positions, high_bytes = (
        part.reshape(mask.shape) for part, mask in zip(parts, masks)
    )

    deltas = np.zeros((len(starts), IDS_PER_BLOCK), np.uint32)
    for low_bit in range(0, planes.shape[1], 8):
        octets = np.zeros(deltas.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
            octets |= np.unpackbits(planes[:, bit].ravel()) * np.uint8(1 << bit % 8)
        deltas |= octets.reshape(deltas.shape).astype(np.uint32) << low_bit
    block_idx = np.nonzero(masks[2])[0]
    high_bits = high_bytes[masks[2]].view("<u4")[:, 0]
    deltas[block_idx, positions[masks[2]]] |= high_bits << headers["width"][block_idx]
    return (deltas + headers["minimum"][:, None]).ravel()


def _used_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask of the non-padding bytes for each of a block's four parts.

    Each part is padded to the same size across all blocks.
    """

    def prefix_mask(field: str) -> np.ndarray:
        return np.arange(headers[field].max()) < headers[field][:, None]

    position_mask = prefix_mask("exceptions")
    plane_mask = np.repeat(prefix_mask("width")[:, :, None], _PLANE_BYTES, axis=2)
    high_byte_mask = position_mask[:, :, None] & (
        np.arange(4) < headers["high_bytes"][:, None, None]
    )
    return [
        np.ones((len(headers), HEADER.itemsize), bool),
        plane_mask,
        position_mask,
        high_byte_mask,
    ]


def _hstack_parts(parts: list[np.ndarray]) -> np.ndarray:
    return np.hstack([part.reshape(len(part), part[0].size) for part in parts])


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
