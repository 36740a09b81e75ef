"""Vectorized processing of text batches inside Spark tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from starcast.functions.hashing import GOLDEN_RATIO, splitmix64
from starcast.llm.columns import text_or_empty
from starcast.workers import ship_package

# Intermediate arrays are roughly 20x the size of the input text, so batches are processed in chunks of about this size.
MAX_BATCH_BYTES = 2**21

# Limit the Arrow batch size: each batch is copied several times off-heap during transfer to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def map_text_batches(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of full document texts as an Arrow UDF. Nulls are passed as empty strings.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        chunk_ids = (
            np.cumsum(as_numpy(pc.binary_length(texts)), dtype=np.int64) - 1
        ) // MAX_BATCH_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        results = pa.concat_arrays(
            [func(texts[start:end]) for start, end in pairwise(boundaries)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return process_batch(make_valid_utf8(text_or_empty()))


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to NumPy."""
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine arrays of 64-bit hashes element-wise. The result depends on argument order."""
    combined = first.copy()
    for other in others:
        combined *= GOLDEN_RATIO
        combined += other
    return combined


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the same result as ``np.unique`` using a plain sort, which is several times faster on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace into a flat, dictionary-encoded array of words.

    ``ids`` indexes into ``vocabulary``, so word-level features are computed once per distinct word.
    ``owners`` holds the index of the text that each word belongs to.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = as_numpy(encoded.indices)
        text_indices = as_numpy(pc.list_parent_indices(tokens))
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        return cls(encoded.dictionary, ids[is_word], text_indices[is_word], len(texts))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.text_count)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - sizes_to_offsets(self.counts)[self.owners]

    def select(self, text_mask: np.ndarray) -> "Words":
        """Return the words of the texts for which ``text_mask`` is true."""
        word_mask = text_mask[self.owners]
        new_indices = np.cumsum(text_mask) - 1
        return Words(
            self.vocabulary,
            self.ids[word_mask],
            new_indices[self.owners[word_mask]],
            int(text_mask.sum()),
        )

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, a count or flag per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners, as_numpy(vocab_values)[self.ids], self.text_count
        ).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash, which is stable across batches."""
        vocab_bytes = as_numpy(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``width``-word window. A shorter text with words is one window."""
        padded_indices = np.arange(len(hashes)) + self.owners * width
        padded = np.zeros(len(hashes) + (self.text_count + 1) * width, np.uint64)
        padded[padded_indices] = hashes
        window_hashes = combine_hashes(
            *(padded[shift : shift - width] for shift in range(width))
        )
        starts = np.flatnonzero(
            self.places <= np.maximum(self.counts - width, 0)[self.owners]
        )
        return starts, window_hashes[padded_indices[starts]]

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word window that occurs more than once in their text."""
        starts, hashes = self.windows(
            splitmix64(self.owners * len(self.vocabulary) + self.ids), width
        )
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        covered = np.zeros(len(self.ids), bool)
        for shift in range(width):
            covered[repeated_starts + shift] = True
        return covered
