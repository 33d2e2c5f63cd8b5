"""Fixed-width bit packing for unsigned integers, least significant bit first."""

import numpy as np


def _lane_layout(bit_width: int) -> list[tuple[int, int, int]]:
    """Return the lane, first word and bit offset of each of 64 values packed into ``bit_width`` 64-bit words."""
    return [(lane, *divmod(lane * bit_width, 64)) for lane in range(64)]


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return (count * bit_width + 7) // 8


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values into ``bit_width`` bits each (1 to 64). Raises ValueError if a value does not fit."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} does not fit into {bit_width} bits")
    groups = np.zeros((-(-len(values) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(values)] = values
    words = np.zeros((len(groups), bit_width), "<u8")
    for lane, word, shift in _lane_layout(bit_width)[: len(values)]:
        words[:, word] |= groups[:, lane] << shift
        if shift + bit_width > 64:
            words[:, word + 1] |= groups[:, lane] >> 64 - shift
    return words.tobytes()[: packed_size(len(values), bit_width)]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from bit-packed bytes."""
    num_bytes = packed_size(count, bit_width)
    words = np.zeros((-(-count // 64), bit_width), "<u8")
    words.reshape(-1).view(np.uint8)[:num_bytes] = np.frombuffer(
        packed, np.uint8, num_bytes
    )
    groups = np.zeros((len(words), 64), np.uint64)
    for lane, word, shift in _lane_layout(bit_width)[:count]:
        groups[:, lane] = words[:, word] >> shift
        if shift + bit_width > 64:
            groups[:, lane] |= words[:, word + 1] << 64 - shift
    return groups.reshape(-1)[:count] & np.uint64((1 << bit_width) - 1)
