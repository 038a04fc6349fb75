"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Deltas between sorted uniform hashes are geometrically distributed, so this encoding is within a few percent of
optimal. The format is a header with the count and divisor exponent, then all remainders in binary, then all
quotients in unary. Storing the two sections separately adds no bits and allows vectorised encoding and decoding.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative 64-bit integers. Duplicates are allowed."""
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = max(round(math.log2(max(deltas.mean(), 1) * math.log(2))), 0)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_bit_indices = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_bit_indices[-1] + 1, np.uint8)
    quotients[stop_bit_indices] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
