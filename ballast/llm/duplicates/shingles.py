"""Compute sets of 64-bit shingle hashes for a batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ballast.llm.batches import concat_ranges, lengths_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Flattened shingle sets: `hashes` concatenates each text's sorted hashes, and `sizes` holds the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(lengths_to_offsets(self.sizes).tolist())
        ]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles after ASCII lowercasing. A shorter text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that one shorter than `width` still fills a single shingle.
    word_counts = np.bincount(words.row, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes[words.index]
    rolling_hashes = padded
    for step in range(1, width):
        rolling_hashes = _mix_bits(rolling_hashes[:-1]) + padded[step:]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    for text_hashes in ShingleSets(hashes, shingle_counts).each():
        text_hashes.sort()
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return ShingleSets(
        hashes[is_first_occurrence],
        np.bincount(row_indices[is_first_occurrence], minlength=len(texts)),
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective, so it adds no collisions."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))
