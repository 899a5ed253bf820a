"""Pairwise comparison of documents that share an anchor, in tiles of bounded size.

The documents of a large anchor group are hash-partitioned into blocks, and each pair of blocks is a tile. A tile emits
one row per matched document rather than per pair, so its output is no larger than its input.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ballast.llm.batches import split_text_batches
from ballast.llm.duplicates.divide_skip import InvertedIndex
from ballast.llm.duplicates.shingles import shingle_sets
from ballast.operators.joins import skew_join_groups

BLOCK_DOCUMENTS = 1_024
BLOCK_SHINGLES = 500_000
_RESULT_BATCH_ROWS = 10_000


class TileDocument(NamedTuple):
    """A document in a tile, representing `copies` documents. `earlier` lists the smaller anchors it is also searched under."""

    tile: dict[str, int]
    block: int
    doc_id: int
    copies: int
    earlier: list[int]
    shingles: np.ndarray


def search_tiles(
    texts: DataFrame, doc_anchors: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return `doc_id`, `links` (match count) and `root` (minimum connected id) for each matched document within each tile.

    `texts` has columns doc_id, version and text; `doc_anchors` has doc_id, version, copies, n_shingles and anchor.
    """
    num_blocks = ceil(
        greatest(count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    anchor_stats = doc_anchors.groupBy("anchor").agg(
        count("*").alias("members"), num_blocks.alias("blocks")
    )
    routes = (
        skew_join_groups(
            doc_anchors,
            anchor_stats.filter(col("members") > 1),
            ["anchor"],
            "members",
            col("doc_id"),
        )
        .groupBy("doc_id", "version", "copies")
        .agg(collect_list(struct("anchor", "blocks")).alias("routes"))
    )
    routed_df = texts.join(routes, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )

    block = pmod(xxhash64("doc_id"), "blocks")
    tile = struct(
        "anchor",
        least(block, "other").alias("low"),
        greatest(block, "other").alias("high"),
    )
    earlier_anchors = F.filter("routes.anchor", lambda anchor: anchor < col("anchor"))
    tile_docs = (
        routed_df.select("*", inline("routes"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            tile.alias("tile"),
            block.alias("block"),
            "doc_id",
            "copies",
            earlier_anchors.alias("earlier"),
            "text",
        )
    )
    sorted_df = tile_docs.repartition("tile").sortWithinPartitions(
        "tile.anchor", "tile", "doc_id"
    )
    search = partial(_search_partition, width=width, similarity=similarity)
    return sorted_df.mapInArrow(search, "doc_id long, root long, links long")


def _search_partition(
    batches: Iterator[pa.RecordBatch], width: int, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    def to_tile_documents(batch: pa.RecordBatch) -> Iterator[TileDocument]:
        columns = batch.drop_columns("text").to_pydict().values()
        return map(TileDocument, *columns, shingle_sets(batch["text"], width).each())

    tiles = groupby(
        chain.from_iterable(map(to_tile_documents, split_text_batches(batches))),
        attrgetter("tile"),
    )
    results = chain.from_iterable(
        _search_tile(list(docs), similarity) for _, docs in tiles
    )
    while rows := list(islice(results, _RESULT_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)


def _search_tile(
    docs: Sequence[TileDocument], similarity: Fraction
) -> Iterator[dict[str, int]]:
    """Compare each pair only once: under its smallest shared anchor, in the tile for its two blocks."""
    index = InvertedIndex([doc.shingles for doc in docs])
    sizes = np.array([len(doc.shingles) for doc in docs])
    copies = np.array([doc.copies for doc in docs])
    blocks = np.array([doc.block for doc in docs])
    positions_by_anchor = defaultdict(list)
    for position, doc in enumerate(docs):
        for anchor in doc.earlier:
            positions_by_anchor[anchor].append(position)
    anchor_postings = {
        anchor: np.array(positions) for anchor, positions in positions_by_anchor.items()
    }

    overlap_ratio = similarity / (1 + similarity)
    roots = np.arange(len(docs))
    link_counts = np.zeros(len(docs), np.int64)
    for query_idx, doc in enumerate(docs[:-1]):
        min_overlap = -(
            -(sizes + sizes[query_idx])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        other_block = doc.tile["low"] + doc.tile["high"] - doc.block
        candidate_mask = (blocks == other_block) & (
            min_overlap <= np.minimum(sizes, sizes[query_idx])
        )
        candidate_mask[: query_idx + 1] = False
        for anchor in doc.earlier:
            candidate_mask[anchor_postings[anchor]] = False

        matches = index.search(query_idx, candidate_mask, min_overlap)
        link_counts[matches] += doc.copies
        link_counts[query_idx] += copies[matches].sum()
        if (roots[matches] != roots[query_idx]).any():
            roots_to_merge = roots[np.append(matches, query_idx)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    for position in np.flatnonzero(link_counts):
        yield {
            "doc_id": docs[position].doc_id,
            "root": docs[roots[position]].doc_id,
            "links": link_counts[position],
        }
