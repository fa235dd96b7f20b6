"""Fixed-width bit packing for integers, least significant bit first.

Eight ``width``-bit values fill exactly ``width`` bytes, so a given slot has the same byte offset
and shift in every group. Packing and unpacking each take eight strided array operations.
"""

import numpy as np

_GROUP = 8


def bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    if not 1 <= vocabulary_size <= 2**31:
        raise ValueError(f"a vocabulary cannot have {vocabulary_size} ids")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``len(ids) * width`` bits, zero-padded to a byte boundary."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << width:
        raise ValueError(f"an id does not fit in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).reshape(-1, _GROUP)
    packed = np.zeros((len(groups), width), np.uint8)
    for slot in range(_GROUP):
        first_byte, shift = divmod(slot * width, 8)
        n_bytes = (shift + width + 7) // 8
        shifted = groups[:, slot].astype("<u8") << np.uint64(shift)
        as_bytes = shifted.view(np.uint8).reshape(-1, 8)
        packed[:, first_byte : first_byte + n_bytes] |= as_bytes[:, :n_bytes]
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``, reading only the groups that contain them."""
    first_group, offset = divmod(start, _GROUP)
    n_groups = (offset + stop - start + _GROUP - 1) // _GROUP
    group_bytes = np.frombuffer(packed, np.uint8)[first_group * width :][
        : n_groups * width
    ]
    # Pad because each value is read as an 8-byte word, which may extend past the last group.
    padded = np.pad(group_bytes, (0, width + 8))
    ids = np.empty((n_groups, _GROUP), np.int32)
    for slot in range(_GROUP):
        first_byte, shift = divmod(slot * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, (width,))
        ids[:, slot] = words >> np.uint64(shift) & np.uint64((1 << width) - 1)
    return ids.ravel()[offset : offset + stop - start]
