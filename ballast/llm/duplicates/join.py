"""Near-duplicate detection: find documents whose word shingle sets meet a Jaccard similarity threshold.

1. Documents with identical shingle sets are deduplicated to one representative.
2. `anchors` uses shingle frequencies to determine which documents must be compared.
3. `tiles` builds their inverted indexes, and `divide_skip` finds the pairs with the required overlap.
4. `components` merges the per-tile results into connected components.

The result is exact except for 64-bit shingle hash collisions: no posting list, candidate or group is capped or sampled.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from ballast.functions.expressions import alias_columns, or_zero
from ballast.llm.batches import make_batch_udf
from ballast.llm.duplicates.anchors import prefix_anchors
from ballast.llm.duplicates.components import connected_components
from ballast.llm.duplicates.shingles import shingle_sets
from ballast.llm.duplicates.tiles import search_tiles
from ballast.llm.frames import unpack_row, pack_row, stage_and_release, text_or_empty
from ballast.operators.frames import sum_by
from ballast.operators.joins import skew_join_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.75


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `n_links`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than `shingle_words` yields one shingle.
    Null texts and texts without words never match. The similarity threshold is inclusive. Texts are never
    truncated. Rows with the same id are treated as one document, using the text with the smallest hash.
    Rows with a null id and all other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        *alias_columns(_document_key_columns(id_column, text_column)),
        text_or_empty(text_column).alias("text")
    )
    return _build_duplicate_groups(texts, similarity, shingle_words).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with a null id or no words are never grouped with other documents, so they are retained.
    """
    packed_df = pack_row(
        docs,
        **_document_key_columns(id_column, text_column),
        text=text_or_empty(text_column)
    )
    groups = _build_duplicate_groups(packed_df.drop("row"), similarity, shingle_words)
    canonical_keys = groups.filter(col("doc_id") == col("component_id")).select(
        "doc_id", "version"
    )
    deduped_df = packed_df.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).dropDuplicates(canonical_keys.columns)
    return unpack_row(deduped_df.unionByName(packed_df.filter(isnull("doc_id"))))


def _document_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the document key columns. `version` is a text hash that distinguishes texts with the same id."""
    return {
        "doc_id": col(id_column).cast("long"),
        "version": xxhash64(text_or_empty(text_column)),
    }


def _build_duplicate_groups(
    texts: DataFrame, similarity: float, width: int
) -> DataFrame:
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "The similarity must lie above 0 and up to 1, and a shingle needs at least one word"
        )
    threshold = Fraction(similarity).limit_denominator()
    texts = texts.filter(isnotnull("doc_id"))
    documents = _with_representatives(texts, width)
    num_postings = documents.agg(or_zero(F.sum("n_shingles"))).first()[0]

    distinct_sets = documents.filter(col("doc_id") == col("representative")).drop(
        "representative"
    )
    doc_anchors = stage_and_release(
        prefix_anchors(
            texts.drop("version"), distinct_sets, num_postings, width, threshold
        )
    )
    tile_links = stage_and_release(search_tiles(texts, doc_anchors, width, threshold))

    components = connected_components(
        tile_links.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    link_stats = (
        sum_by(tile_links, ["doc_id"], ["links"])
        .join(components, "doc_id", "left")
        .join(distinct_sets, "doc_id")
    )
    link_stats = link_stats.selectExpr(
        "doc_id AS representative", "copies AS size", "links", "component"
    )
    return skew_join_groups(
        documents, link_stats, ["representative"], "size", col("doc_id"), "left"
    ).select(
        "doc_id",
        "version",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
        (or_zero("links") + col("copies") - 1).alias("n_links"),
    )


def _with_representatives(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles`, and the count (`copies`) and minimum id (`representative`) of identical sets."""
    fingerprint_udf = make_batch_udf(
        partial(_fingerprint_sets, width=width), "n_shingles long, fingerprint binary"
    )
    fingerprints = texts.select(
        "doc_id", "version", fingerprint_udf("text").alias("set")
    ).select("doc_id", "version", "set.*")
    deduped_df = fingerprints.groupBy("doc_id").agg(
        F.min(struct("version", "n_shingles", "fingerprint")).alias("set")
    )
    sets = stage_and_release(deduped_df.select("doc_id", "set.*"))

    groups = sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative"), count("*").alias("copies")
    )
    joined_df = skew_join_groups(
        sets,
        groups.filter(col("copies") > 1),
        ["fingerprint"],
        "copies",
        col("doc_id"),
        "left",
    )
    is_singleton = isnull("copies") | (col("n_shingles") == 0)
    representative_columns = {
        "representative": when(is_singleton, col("doc_id")).otherwise(
            col("representative")
        ),
        "copies": when(is_singleton, 1).otherwise(col("copies")),
    }
    return stage_and_release(
        joined_df.withColumns(representative_columns).drop("fingerprint")
    )


def _fingerprint_sets(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(sets.sizes), fingerprints], ["n_shingles", "fingerprint"]
    )
