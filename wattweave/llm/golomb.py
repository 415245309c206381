"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

Gaps between sorted random numbers are geometrically distributed, so this encoding is within a few percent of the
entropy: about log2(mean gap) + 1.5 bits per value. All remainders are stored first, followed by all unary
quotients. This takes the same space as interleaving them and allows vectorized encoding and decoding.
"""

import math
import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    gaps = np.diff(values, prepend=0)
    mean_gap = values[-1] / len(values) if len(values) else 0
    bit_width = round(math.log2(max(1, mean_gap * math.log(2))))
    remainders = (gaps[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    end_offsets = np.cumsum((gaps >> bit_width) + 1)
    quotients = np.zeros(end_offsets.max(initial=0), np.uint8)
    quotients[end_offsets - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
