"""Encode texts to the same token IDs as the ``tokenizers`` library, several times faster for byte-level BPE."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from starcast.llm.batches import as_numpy
from starcast.llm.tokenization import ChunkTokenizer

ID_TYPE = np.dtype("<u4")

# The split regex used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Short chunks whose character classes are stable across Unicode versions: Latin, Greek, Cyrillic, punctuation and Han.
_FAST_PATH_CHUNK_PATTERN = r"^[\t\n\r -~\x{A1}-\x{24F}\x{391}-\x{3C9}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]{1,64}$"

_SEPARATOR, _SEPARATOR_ID = "\0", 2**31


class TokenEncoder(ChunkTokenizer):
    """Encodes chunks with ``tiktoken`` where the result is provably identical, falling back to ``tokenizers``."""

    def __init__(self, path: str):
        super().__init__(path)
        self.ranks = self._byte_ranks()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs as a binary value of packed ``ID_TYPE`` integers."""
        chunks, chunk_indices, text_offsets = self.distinct_chunks(texts)
        use_fast_path = as_numpy(
            pc.match_substring_regex(chunks, _FAST_PATH_CHUNK_PATTERN)
        ) & bool(self.ranks)
        if self.added_tokens:
            use_fast_path &= ~as_numpy(
                pc.match_substring_regex(
                    chunks, "|".join(map(re.escape, self.added_tokens))
                )
            )
        fallback_ids = [
            np.array(self.ids(chunk), ID_TYPE).tobytes()
            for chunk in as_numpy(chunks.filter(~use_fast_path))
        ]
        encoded = pa.concat_arrays(
            [
                pa.array(fallback_ids, pa.binary()),
                self._encode_at_once(chunks.filter(use_fast_path)),
            ]
        )
        positions = (
            np.where(
                use_fast_path,
                len(fallback_ids) + np.cumsum(use_fast_path),
                np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                text_offsets.astype(np.int32), encoded.take(positions[chunk_indices])
            ),
            b"",
        )

    def _encode_at_once(self, chunks: pa.Array) -> pa.Array:
        if not len(chunks):
            return pa.array([], pa.binary())
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(chunks)], chunks), _SEPARATOR
        )[0].as_py()
        ids = self._by_rank.encode_to_numpy(
            f"{_SEPARATOR}{joined}{_SEPARATOR}", allowed_special="all"
        )
        is_separator = ids == _SEPARATOR_ID
        offsets = (
            np.flatnonzero(is_separator) - np.arange(len(chunks) + 1)
        ) * ID_TYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(ids[~is_separator].astype(ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(chunks), buffers)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        special = {_SEPARATOR: _SEPARATOR_ID}
        return tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special,
        )

    def _byte_ranks(self) -> dict[bytes, int]:
        """Map token bytes to ranks, or return an empty dict if merging by lowest ID could differ from the merge list.

        The two are equivalent if the merges produce tokens in ID order and every token encodes to itself.
        """
        config = json.loads(self.tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
        )
        unsupported_options = (
            config["normalizer"],
            model.get("end_of_word_suffix"),
            model.get("continuing_subword_prefix"),
        )
        if (
            not is_byte_level
            or model["type"] != "BPE"
            or model.get("ignore_merges")
            or any(unsupported_options)
        ):
            return {}
        vocabulary = model["vocab"]
        merged_ids = [vocabulary[left + right] for left, right in model["merges"]]
        if merged_ids != sorted(set(merged_ids)) or not len(merged_ids) + 256 == len(
            vocabulary
        ) == len(self.whole_tokens()):
            return {}
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        return {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
