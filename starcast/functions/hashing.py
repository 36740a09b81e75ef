"""Hashing NumPy arrays inside tasks."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Map whole numbers one to one to 64 random-looking bits (the SplitMix64 finalizer)."""
    bits = numbers.astype(np.uint64) + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))
