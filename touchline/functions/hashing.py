"""Hashing arrays inside a task."""

from __future__ import annotations

import numpy as np

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed, distinct 64-bit hashes of integers: the output function of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _GOLDEN_RATIO % 2**64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
