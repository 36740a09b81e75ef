"""Run a BPE tokenizer once per distinct word in a batch, rather than once per occurrence.

Texts are split into chunks just before the last whitespace character preceding a word. Common pre-tokenizers never
merge across that boundary, so a text's tokens are the concatenation of its chunks' tokens.
"""

import os
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starcast.llm.batches import as_numpy

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_PROBE_PARTS = (
    " ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "Word",
    "'s",
    "12",
    ".",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(f"give the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(tokenizer_dir, name)


class ChunkTokenizer:
    """A chunk-by-chunk tokenizer, loaded once from a ``tokenizers`` JSON file and broadcast to the workers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if not self._chunks_are_independent():
            raise ValueError(
                f"the tokens of {path} depend on neighbouring words, so it cannot be run word by word"
            )

    def ids(self, text: str) -> list[int]:
        """Return a text's token IDs from the underlying tokenizer, without adding BOS or EOS tokens."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def whole_tokens(self) -> frozenset[str]:
        """Return the vocabulary entries, minus any end-of-word suffix, that encode to one token as a pre-token."""
        model = self.tokenizer.model
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        candidates = {
            entry.removesuffix(suffix)
            for entry in self.tokenizer.get_vocab(with_added_tokens=False)
        }
        return frozenset(
            candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
        )

    def distinct_chunks(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct chunks, each occurrence's dictionary index, and each text's offset into those indices."""
        chunks, text_offsets = self._split(texts)
        encoded = chunks.dictionary_encode()
        return encoded.dictionary, as_numpy(encoded.indices), text_offsets

    @cached_property
    def _may_begin_word(self) -> np.ndarray:
        """Lookup table of the byte values that can start a word.

        The first byte of an added token is excluded because the whitespace before it belongs to the preceding segment.
        """
        allowed = np.arange(256) > 0x20
        allowed[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.encode()[0] for token in self.added_tokens]
        ] = False
        return allowed

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        spaces = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._may_begin_word[data[spaces + 1]]
        # Don't split at a text's last byte: the following byte belongs to the next text.
        is_boundary[bounds - bounds[0] - 1] = False
        is_boundary[bounds - bounds[0]] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(chunk_offsets, bounds - bounds[0])

    def _chunks_are_independent(self) -> bool:
        """Check that chunking preserves token IDs on probes covering adjacent character types and every added token."""
        probes = ["".join(map("".join, product(_PROBE_PARTS, repeat=3)))]
        probes += [
            f"a  {token}  b {token} c\n{token}\nd" for token in self.added_tokens
        ]
        chunks, text_offsets = self._split(pa.array(probes))
        chunked = [
            chunks[start:end].to_pylist() for start, end in pairwise(text_offsets)
        ]
        return all(
            self.ids(probe) == [token for chunk in parts for token in self.ids(chunk)]
            for probe, parts in zip(probes, chunked)
        )
