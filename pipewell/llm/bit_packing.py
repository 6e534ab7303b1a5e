"""Fixed-width bit packing for integers, least significant bit first.

A group of eight ids fills exactly ``bit_width`` bytes. Ids at the same position in their groups therefore have a
constant stride and shift, so NumPy can pack or unpack them in one vectorised operation.
"""

import numpy as np

GROUP_SIZE = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent ``vocabulary_size`` distinct ids."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids of up to 32 bits into a bit stream, zero-padding the last group."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"The id {ids.max()} does not fit in {bit_width} bits.")
    groups = np.pad(ids, (0, -len(ids) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for position in range(GROUP_SIZE):
        byte_offset, shift = divmod(position * bit_width, 8)
        shifted = (
            (groups[:, position].astype("<u8") << np.uint64(shift))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte_index in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte_index] |= shifted[:, byte_index]
    return packed.tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the ids of all complete groups as unsigned 32-bit integers."""
    padded = packed + bytes(bit_width + 8)
    ids = np.empty((len(packed) // bit_width, GROUP_SIZE), "<u4")
    for position in range(GROUP_SIZE):
        byte_offset, shift = divmod(position * bit_width, 8)
        words = np.ndarray(
            len(ids), "<u8", padded, offset=byte_offset, strides=(bit_width,)
        )
        ids[:, position] = words >> np.uint64(shift) & np.uint64((1 << bit_width) - 1)
    return ids.ravel()
