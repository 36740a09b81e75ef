"""Encode texts as bags of passages, with one feature vector per passage."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import Words, as_numpy, sorted_distinct, sizes_to_offsets

PASSAGE_WORDS = 64
REPEAT_NGRAM_SIZE = 5

# Inclusive upper bounds of the word length histogram bins, in characters.
WORD_LENGTH_BINS = (1, 2, 3, 5, 8, 12, 20)

# Word shape features count words with: a letter, a lowercase letter, a leading capital, a digit, a symbol,
# a trailing period, a trailing comma, semicolon or colon, and an exclamation or question mark.
WORD_SHAPE_PATTERNS = (
    r"\pL",
    r"\p{Ll}",
    r"^\p{Lu}",
    r"\d",
    r"[#*$%&|<>=_~^{}@/\\]",
    r"\.$",
    r"[,;:]$",
    r"[!?]",
)

# Style features come first: word length bins, word shapes, three repetition measures and the passage length.
NUM_STYLE_FEATURES = len(WORD_LENGTH_BINS) + 1 + len(WORD_SHAPE_PATTERNS) + 3 + 1
NUM_WORD_BUCKETS = 64
NUM_FEATURES = NUM_STYLE_FEATURES + NUM_WORD_BUCKETS


class Bags(NamedTuple):
    """Feature vectors for a batch of texts, one row per passage, and the passage count of each text."""

    passages: np.ndarray
    sizes: np.ndarray

    @classmethod
    def join(cls, bags: list[np.ndarray]) -> "Bags":
        return cls(np.concatenate(bags), np.array([len(bag) for bag in bags]))

    def split(self) -> list[np.ndarray]:
        return np.split(self.passages, sizes_to_offsets(self.sizes)[1:-1])


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and compute their features.

    Texts are not truncated. A text with no words yields a single zero vector.
    """
    words = Words.of(texts)
    sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    passage_ids = (
        sizes_to_offsets(sizes)[words.owners]
        + words.places * sizes[words.owners] // words.counts[words.owners]
    )
    num_passages = int(sizes.sum())

    def count_per_passage(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[mask], minlength=num_passages)

    def build_histogram(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    length_bins = np.searchsorted(
        WORD_LENGTH_BINS, as_numpy(pc.utf8_length(words.vocabulary))
    )
    word_counts = np.bincount(passage_ids, minlength=num_passages)
    raw_features = np.column_stack(
        [
            build_histogram(length_bins[words.ids], len(WORD_LENGTH_BINS) + 1),
            *(
                count_per_passage(
                    as_numpy(pc.match_substring_regex(words.vocabulary, pattern))[
                        words.ids
                    ]
                )
                for pattern in WORD_SHAPE_PATTERNS
            ),
            count_per_passage(
                (words.ids == np.roll(words.ids, 1)) & (words.places > 0)
            ),
            count_per_passage(words.in_repeated_window(REPEAT_NGRAM_SIZE)),
            np.bincount(
                sorted_distinct(passage_ids << 32 | words.ids) >> 32,
                minlength=num_passages,
            ),
            word_counts * np.log1p(word_counts) / np.log1p(PASSAGE_WORDS),
            build_histogram(
                (words.hashes() % np.uint64(NUM_WORD_BUCKETS)).astype(np.int64),
                NUM_WORD_BUCKETS,
            ),
        ]
    )
    return Bags(
        (raw_features / np.maximum(1, word_counts)[:, None]).astype(np.float32), sizes
    )
