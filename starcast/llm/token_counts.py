"""Exact token counts with a fast path for single-token words.

Most words encode to a single token. Vocabulary membership does not guarantee this, since an entry may be unreachable
through the BPE merges, so every entry is tokenized once up front. Pre-tokens known to produce a single token are
counted with a set lookup, and only the rest go through the merges.
"""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.batches import as_numpy, map_text_batches, sizes_to_offsets
from starcast.llm.tokenization import ChunkTokenizer

# Limits for the per-worker token count cache: number of entries, and chunk length in characters.
MAX_CACHED_CHUNKS = 340_000
MAX_CACHED_CHUNK_LENGTH = 40


class TokenCounter(ChunkTokenizer):
    """Counts tokens, skipping the BPE merges for known single-token words."""

    def __init__(self, path: str):
        super().__init__(path)
        self.whole = self.whole_tokens()

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks, chunk_indices, text_offsets = self.distinct_chunks(texts)
        count_cached = self._count_chunk
        count_uncached = self._count_chunk.__wrapped__
        counts = [
            (count_uncached if len(chunk) > MAX_CACHED_CHUNK_LENGTH else count_cached)(
                chunk
            )
            for chunk in as_numpy(chunks)
        ]
        return pa.array(
            np.diff(
                sizes_to_offsets(np.array(counts, np.int64)[chunk_indices])[
                    text_offsets
                ]
            )
        )

    @cached_property
    def _count_chunk(self) -> Callable[[str], int]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        tokenize = self.tokenizer.model.tokenize
        single_tokens = self.whole
        added_token_pattern = re.compile(
            "|".join(map(re.escape, self.added_tokens)) or "(?!)"
        )

        @lru_cache(MAX_CACHED_CHUNKS)
        def count(chunk: str) -> int:
            normalized = (
                chunk if normalizer is None else normalizer.normalize_str(chunk)
            )
            if (
                pre_tokenizer is None
                or added_token_pattern.search(chunk)
                or added_token_pattern.search(normalized)
            ):
                return len(self.ids(chunk))
            return sum(
                [
                    1 if word in single_tokens else len(tokenize(word))
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
            )

        return count


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, matching the ``tokenizers`` library's count without BOS or EOS tokens.

    A special token's string inside a text counts as that token. Null and empty texts count as 0, and long texts are
    never truncated. Rows are counted independently, with no shuffle. An existing ``n_tokens`` column is replaced.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))
    return docs.withColumn(
        "n_tokens",
        map_text_batches(docs, lambda texts: counter.value.counts(texts), "bigint"),
    )
