"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys for finding candidate pairs."""

import math
from dataclasses import dataclass
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.hashing import splitmix64
from starcast.llm.batches import (
    Words,
    combine_hashes,
    sorted_distinct,
    sizes_to_offsets,
)

MAX_CHUNK_LENGTH = 8


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing."""
    words = Words.of(pc.ascii_lower(texts))
    window_starts, hashes = words.windows(words.hashes(), shingle_size)
    offsets = sizes_to_offsets(
        np.bincount(words.owners[window_starts], minlength=len(texts))
    )
    return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]


@dataclass(frozen=True)
class MultiIndex:
    """Layout for signatures of ``chunks * chunk_size`` MinHash values, each truncated to ``bits`` bits (at most 15).

    Two signatures with more than ``chunk_errors`` mismatches in every chunk differ in more than :attr:`radius` values.
    By the pigeonhole principle, any pair within the radius has a chunk that matches once some ``chunk_errors``
    positions are omitted. One bucket key per chunk and combination of positions therefore guarantees a shared key.
    """

    chunks: int
    chunk_size: int
    chunk_errors: int = 1
    bits: int = 15

    def __post_init__(self):
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_size
            and 1 <= self.bits <= 15
        ):
            raise ValueError(f"impossible signature layout: {self}")

    @classmethod
    def for_similarity(
        cls, percent: int, max_false_negative_rate: float = 1e-5
    ) -> "MultiIndex":
        """Return the shortest layout that meets ``max_false_negative_rate`` at a Jaccard similarity of ``percent``."""
        chunk_size = min(MAX_CHUNK_LENGTH, max(2, round(95 / max(1, 100 - percent))))
        layouts = (cls(chunks, chunk_size) for chunks in count(1))
        return next(
            layout
            for layout in layouts
            if layout.miss_chance(percent / 100) <= max_false_negative_rate
        )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in signature values, at which a pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        return sum(
            math.comb(self.length, mismatches)
            * (1 - similarity) ** mismatches
            * similarity ** (self.length - mismatches)
            for mismatches in range(self.radius + 1, self.length + 1)
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        is_nonempty = sizes > 0
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        shingles = (splitmix64(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.zeros((len(sets), self.length), np.uint32)
        for i, multiplier in enumerate(
            splitmix64(np.arange(self.length)).astype(np.uint32) | np.uint32(1)
        ):
            min_hashes[is_nonempty, i] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        return (min_hashes % 2**self.bits).astype(np.int16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's 64-bit bucket keys, one per chunk and choice of ``chunk_errors`` omitted positions."""
        hashes = splitmix64(signatures + (np.arange(self.length) << self.bits)).reshape(
            -1, self.chunks, self.chunk_size
        )
        subsets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.hstack(
            [
                combine_hashes(*(hashes[:, :, i] for i in positions))
                for positions in subsets
            ]
        ).view(np.int64)
