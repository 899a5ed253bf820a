"""Encode and decode whole Arrow batches.

No token spans the boundary from a non-whitespace character to the whitespace after it. Each batch is therefore split
at these boundaries and the chunks are deduplicated. For prose, only a small fraction of the text is left to tokenize.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ballast.llm.batches import (
    to_binary_array,
    concat_ranges,
    lengths_to_offsets,
    get_offsets,
    utf8_bytes,
)
from ballast.llm.tokens.vocabulary import CHARACTER_BYTES

CHUNKS_PER_CALL = 512

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


class TokenBatch(NamedTuple):
    """The flattened token `ids` of a batch of texts, and the `offsets` that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray


class Codec:
    """Wraps a byte-level tokenizer with an id-to-bytes lookup, built by inverting its byte-to-character mapping."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokens = {
            rank: bytes(map(CHARACTER_BYTES.get, token))
            for token, rank in tokenizer.get_vocab().items()
        }
        self._unknown_id = max(tokens) + 1
        self._bytes = pa.array(
            [tokens.get(rank, _UNKNOWN) for rank in range(self._unknown_id + 1)],
            pa.binary(),
        )
        self._lengths = np.diff(get_offsets(self._bytes)).astype(np.int32)

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode each text to token ids, without special tokens."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPACE[data[1:]] & ~_MAY_END_SPACE[data[:-1]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )

        chunk_tokens = self._encode_chunks(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        token_counts = np.diff(chunk_tokens.offsets)[chunk_indices]
        ids = chunk_tokens.ids[
            concat_ranges(chunk_tokens.offsets[chunk_indices], token_counts)
        ]
        return TokenBatch(
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def decode(self, tokens: TokenBatch) -> pa.Array:
        """Return each text's bytes, concatenated without UTF-8 decoding to preserve characters split across tokens."""
        is_known = (tokens.ids >= 0) & (tokens.ids < self._unknown_id)
        token_bytes = self._bytes.take(np.where(is_known, tokens.ids, self._unknown_id))
        data, byte_offsets = utf8_bytes(token_bytes)
        return to_binary_array(data, byte_offsets[tokens.offsets])

    def character_spans(
        self, texts: pa.Array, tokens: TokenBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points.

        A character split across tokens is included in each of their spans.
        """
        data, text_offsets = utf8_bytes(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        byte_offsets = lengths_to_offsets(self._lengths[tokens.ids])
        text_starts = np.repeat(
            char_offsets[text_offsets[:-1]], np.diff(tokens.offsets)
        )
        return (
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
        )

    def _encode_chunks(self, chunks: pa.Array) -> TokenBatch:
        """Tokenize the chunks, concatenating adjacent ones into one call when no token can span their boundary."""
        data, offsets = utf8_bytes(chunks)
        boundaries = offsets[1:-1]
        is_segment_boundary = np.ones(len(offsets), bool)
        is_segment_boundary[1:-1] = (
            ~_IS_SPACE[data[boundaries]] | _MAY_END_SPACE[data[boundaries - 1]]
        )
        is_segment_boundary[::CHUNKS_PER_CALL] = True

        encoded = [np.empty(0, np.int32)]
        for start, end in pairwise(offsets[is_segment_boundary].tolist()):
            segment = data[start:end].tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [segment], add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(encoded)
        return TokenBatch(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )
