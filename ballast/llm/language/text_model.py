"""Naive Bayes model that scores a text's likelihood in each language from the hashed byte trigrams of its words."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ballast.functions.expressions import map_lookup
from ballast.llm.batches import to_list_array, split_text_batches, utf8_bytes

BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256
# Fraction of each text assumed to be noise, modelled as a uniform distribution over trigrams.
NOISE_SHARE = 0.05

_SEPARATOR = ord(" ")
_LETTER_OR_SEPARATOR = np.array(
    [code if code > 0x7F or chr(code).isalpha() else _SEPARATOR for code in range(256)],
    np.uint32,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against uniform noise, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's trigram count (`trigrams`) and its summed `log_ratios` for each language."""
        buckets, offsets = trigram_buckets(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages)))
        for language_idx, ratios in enumerate(self.log_ratios):
            scores[counts > 0, language_idx] = np.add.reduceat(
                ratios[buckets], offsets[:-1][counts > 0]
            )
        score_lists = to_list_array(
            scores.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), score_lists], ["trigrams", "log_ratios"]
        )


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every trigram centred on a letter byte, and each text's offset into that array."""
    padding = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts), padding, empty_separator
        )
    )
    codes = _LETTER_OR_SEPARATOR[data]
    positions = np.flatnonzero(codes[1:-1] != _SEPARATOR)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[positions]
    return (trigrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(
        np.intp
    ), np.searchsorted(positions, offsets)


def fit_text_model(
    labelled_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> TextModel:
    """Fit a model on the trigram counts of `labelled_df` (language, text), skipping rows with a null language.

    The model has a fixed size per language and covers the `max_languages` most frequent languages.
    """
    language_counts = (
        labelled_df.dropna(subset="language")
        .groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
    )
    languages = tuple(
        sorted(row.language for row in language_counts.take(max_languages))
    )
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        language_idx = map_lookup(
            "language", {language: i for i, language in enumerate(languages)}
        )
        indexed_df = labelled_df.select(language_idx.alias("language"), "text").dropna()
        partial_counts = indexed_df.mapInArrow(
            partial(_count_trigrams, cells=counts.size), "cell long, count long"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages, np.log((1 - NOISE_SHARE) * BUCKETS * probabilities + NOISE_SHARE)
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(cells, np.int64)
    for batch in split_text_batches(batches):
        buckets, offsets = trigram_buckets(batch["text"])
        buckets += np.repeat(batch["language"].to_numpy() * BUCKETS, np.diff(offsets))
        counts += np.bincount(buckets, minlength=cells)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})
