"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Integers are encoded in groups of four. Each group has a control byte holding four 2-bit lengths,
least significant bits first. The values are stored little-endian in a separate data stream.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
# Lookup tables indexed by control byte: which of a group's 16 bytes are stored, and their count.
STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)
DATA_SIZES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control and data bytes. The count must be a multiple of ``GROUP_SIZE``."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP_SIZE)
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel().take(_stored_positions(control))


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes from ``encode`` back into integers."""
    buffer = np.zeros(4 * GROUP_SIZE * len(control), np.uint8)
    buffer[_stored_positions(control)] = data
    return buffer.view("<u4")


def _stored_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(STORED_BYTE_MASKS.take(control, axis=0))
