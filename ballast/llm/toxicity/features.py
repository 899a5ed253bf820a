"""Sparse bag-of-words features for a batch of texts, with prefix stems so a model can handle unseen word forms."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballast.llm.batches import split_words

STEM_LENGTHS = (4, 6)
STEM_MARK = "*"
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


class FeatureCounts(NamedTuple):
    """A sparse matrix in COO format holding the `count` of each `feature` in each `row`, sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    def values(self) -> np.ndarray:
        """Return the sublinear term frequencies, log2(1 + count), used as model input."""
        return np.log2(1.0 + self.count)


def count_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, FeatureCounts]:
    """Count the features in `vocabulary`, or all observed features if it is None.

    Returns the feature names and the counts, whose feature ids index into those names.
    """
    words = split_words(texts)
    terms = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION)).cast(
        pa.string()
    )
    stems = (
        pc.utf8_slice_codeunits(terms, 0, stem_length) for stem_length in STEM_LENGTHS
    )
    feature_names = pa.concat_arrays(
        [terms, *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems)]
    )
    term_lengths = pc.utf8_length(terms).to_numpy()
    is_feature = np.concatenate(
        [term_lengths > stem_length for stem_length in (0, *STEM_LENGTHS)]
    )
    if vocabulary is None:
        vocabulary = feature_names.filter(is_feature).unique()

    feature_ids = np.where(
        is_feature, pc.index_in(feature_names, vocabulary).fill_null(-1).to_numpy(), -1
    )
    features = feature_ids.reshape(1 + len(STEM_LENGTHS), len(terms))[:, words.index]
    num_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (words.row * num_columns + features)[features >= 0], return_counts=True
    )
    return vocabulary, FeatureCounts(*np.divmod(flat_indices, num_columns), counts)
