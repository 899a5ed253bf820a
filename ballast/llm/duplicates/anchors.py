"""Prefix filtering to group the documents that must be searched together, without enumerating pairs.

Shingles are ordered by ascending frequency. If a document must share T shingles with a match, their rarest shared
shingle cannot be among its T - 1 most frequent; the remaining shingles form its prefix. Each shingle is assigned one
document that contains it as its anchor, which acts as a blocking key. Matching documents therefore always share a
prefix anchor, a near-duplicate cluster has only a few anchors, and a document with no shared prefix shingle has none.

Any ordering and choice of anchors gives the same matches, provided it is consistent across documents. Ordering by
frequency is only an optimisation.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ballast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    run_starts,
    split_text_batches,
)
from ballast.llm.duplicates.shingles import shingle_sets

# Shingles found in at least this many documents of a batch are pre-aggregated before the shuffle. The most frequent are
# broadcast and their postings are never shuffled, so boilerplate text does not cause bucket skew.
MIN_BATCH_DOC_FREQUENCY = 3
MAX_COMMON_SHINGLES = 250_000
BUCKET_POSTINGS = 1_000_000
BUCKETS_PER_TASK = 4

_FREQUENCY_SCHEMA = "doc_id long, frequency long, anchor long"


def prefix_anchors(
    texts: DataFrame,
    sets_df: DataFrame,
    num_postings: int,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Expand each row of `sets_df` (doc_id, n_shingles) into one row per `anchor` of its prefix.

    `texts` (doc_id, text) contains all documents, and `num_postings` is the total size of their shingle sets.
    """
    common = _common_shingles(texts, width)
    buckets = num_postings // BUCKET_POSTINGS + 1
    packed_df = texts.mapInArrow(
        partial(_pack_postings, width=width, common=common, buckets=buckets),
        "bucket long, hashes binary, ids binary",
    )
    num_partitions = max(
        buckets // BUCKETS_PER_TASK, texts.sparkSession.sparkContext.defaultParallelism
    )
    rare_df = (
        packed_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket, _FREQUENCY_SCHEMA)
    )
    common_df = texts.mapInArrow(
        partial(_common_postings, width=width, common=common), _FREQUENCY_SCHEMA
    )

    shared_counts_df = (
        rare_df.unionByName(common_df).groupBy("doc_id", "frequency", "anchor").count()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("frequency"), "anchor")
    cumulative_df = shared_counts_df.select(
        "doc_id", "anchor", F.sum("count").over(frequency_window).alias("reach")
    )
    in_prefix = (
        col("reach") * similarity.denominator
        >= col("n_shingles") * similarity.numerator
    )
    return (
        cumulative_df.join(sets_df, "doc_id").filter(in_prefix).drop("reach").distinct()
    )


def _common_shingles(texts: DataFrame, width: int) -> pa.Table:
    batch_counts_df = texts.mapInArrow(
        partial(_count_repeated_shingles, width=width),
        "shingle long, frequency long, anchor long",
    )
    totals_df = batch_counts_df.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency"), F.min("anchor").alias("anchor")
    )
    return (
        totals_df.orderBy(desc("frequency"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .combine_chunks()
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's postings as parallel arrays of shingle hashes and document ids."""
    for batch in split_text_batches(batches):
        sets = shingle_sets(batch["text"], width)
        yield sets.hashes.view(np.int64), np.repeat(
            batch["doc_id"].to_numpy(), sets.sizes
        )


def _build_inverted_index(
    shingles: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their frequencies and minimum document ids, and the concatenated posting lists."""
    order = np.argsort(shingles)
    shingles, ids = shingles[order], ids[order]
    starts = run_starts(shingles)
    return (
        shingles[starts],
        np.diff(starts, append=len(ids)),
        np.minimum.reduceat(ids, starts),
        ids,
    )


def _count_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for postings in _iter_postings(batches, width):
        shingles, frequencies, anchors, _ = _build_inverted_index(*postings)
        counts = pa.record_batch(
            {"shingle": shingles, "frequency": frequencies, "anchor": anchors}
        )
        yield counts.filter(frequencies >= MIN_BATCH_DOC_FREQUENCY)


def _common_postings(
    batches: Iterator[pa.RecordBatch], width: int, common: pa.Table
) -> Iterator[pa.RecordBatch]:
    for shingles, ids in _iter_postings(batches, width):
        matches = pa.table(
            {"doc_id": ids, "place": pc.index_in(shingles, common["shingle"])}
        ).drop_null()
        yield from common.take(matches["place"]).set_column(
            0, "doc_id", matches["doc_id"]
        ).to_batches()


def _pack_postings(
    batches: Iterator[pa.RecordBatch], width: int, common: pa.Table, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack rare postings into one row per batch and bucket. Within a bucket, 32-bit hashes suffice for ordering."""
    for shingles, ids in _iter_postings(batches, width):
        is_rare = ~pc.is_in(shingles, common["shingle"]).to_numpy(zero_copy_only=False)
        shingles, ids = shingles[is_rare], ids[is_rare]
        bucket_ids = (shingles >> 32) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        unique_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        offsets = lengths_to_offsets(bucket_sizes)
        hashes = to_binary_array(shingles[order].astype(np.uint32), 4 * offsets)
        yield pa.record_batch(
            {
                "bucket": unique_buckets,
                "hashes": hashes,
                "ids": to_binary_array(ids[order], 8 * offsets),
            }
        )


def _count_bucket(packed: pa.Table) -> pa.Table:
    """Return the frequency and anchor for every posting whose shingle occurs more than once."""
    shingles = np.frombuffer(b"".join(packed["hashes"].to_pylist()), np.uint32)
    _, frequencies, anchors, ids = _build_inverted_index(
        shingles, np.frombuffer(b"".join(packed["ids"].to_pylist()), np.int64)
    )
    frequency = np.repeat(frequencies, frequencies)
    anchor = np.repeat(anchors, frequencies)
    return pa.table({"doc_id": ids, "frequency": frequency, "anchor": anchor}).filter(
        frequency > 1
    )
