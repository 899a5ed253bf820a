"""Tests for the Jaccard similarity join, compared against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pytest

from ballast.llm import queries
from ballast.llm.duplicates import anchors, divide_skip, tiles
from ballast.llm.duplicates.components import connected_components
from ballast.llm.duplicates.join import drop_near_duplicates, near_duplicate_groups
from ballast.llm.equivalent_sql import NEAR_DUPLICATES
from tests.comparison import assert_same_rows
from tests.limits import tight_limits
from tests.llm.corpus import (
    index_by_id,
    make_documents,
    make_documents_from_texts,
    run_corpus_sql,
    with_extra_columns,
)


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def brute_force_components(texts):
    """Return the distinct shingle count, component ID and link count for each text."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
        for tokens in tokenized
    ]
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingles), components, link_counts, strict=True))


def make_near_duplicate_texts():
    """Generate texts with a common passage, a chain of overlapping texts, and edited copies near the threshold."""
    rng = random.Random(4)
    texts = [
        words(9_000, 12) + " " + words(10_000 + 40 * i, rng.randrange(30))
        for i in range(60)
    ]
    texts += [words(5_000 + 4 * i, 40) for i in range(25)]
    for base, length, copies in ((0, 60, 90), (200, 25, 12), (400, 300, 6)):
        for _ in range(copies):
            edited = words(base, length).split()
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(length)] = rng.choice(["", "x", "y z"])
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return texts


def test_near_duplicates_query_matches_sql(spark, medium_data):
    assert_same_rows(
        queries.near_duplicates(spark, medium_data),
        run_corpus_sql(NEAR_DUPLICATES, medium_data),
    )


def test_splitting_skewed_groups_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", 15)
    monkeypatch.setattr(anchors, "BUCKET_POSTINGS", 500)
    monkeypatch.setattr(anchors, "MAX_COMMON_SHINGLES", 20)
    texts = make_near_duplicate_texts()
    with tight_limits(spark, task_rows=10):
        actual = (
            near_duplicate_groups(make_documents_from_texts(spark, texts))
            .orderBy("doc_id")
            .collect()
        )
    assert [tuple(row)[1:] for row in actual] == brute_force_components(texts)


@pytest.mark.parametrize("window", [1, 7, 256])
def test_divide_skip_matches_brute_force_overlap_search(monkeypatch, window):
    monkeypatch.setattr(divide_skip, "MERGE_WINDOW", window)
    rng = np.random.default_rng(window)
    sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 60)) % 80).astype(np.uint64)
        for _ in range(120)
    ]
    index = divide_skip.InvertedIndex(sets)
    for query, members in enumerate(sets):
        candidate_mask = (rng.random(len(sets)) < rng.random()) & (
            np.arange(len(sets)) != query
        )
        min_overlaps = rng.integers(1, 12) + rng.integers(0, 3, len(sets))
        overlaps = np.array([len(np.intersect1d(members, other)) for other in sets])
        expected = np.flatnonzero(candidate_mask & (overlaps >= min_overlaps))
        assert (
            index.search(query, candidate_mask, min_overlaps).tolist()
            == expected.tolist()
        )


def test_handles_edge_case_texts(spark):
    on_threshold = [words(0, 7), words(0, 8)]
    below_threshold = [words(50, 6), words(50, 7)]
    short = ["One  two", "\tONE\x0btwo\n", "one two three", "É", "é", "a\u00a0b", "a b"]
    very_long = [
        words(1_000, 150_000),
        words(21_000, 150_000),
        "again " * 100_000,
        "again " * 5,
    ]
    texts = [None, None, "", " \n", *short, *on_threshold, *below_threshold, *very_long]
    docs = with_extra_columns(
        make_documents_from_texts(spark, texts),
        "version",
        "anchor",
        "n_shingles",
        "component_id",
    )
    actual = near_duplicate_groups(docs.union(docs)).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in actual] == brute_force_components(texts)
    assert [row.n_links for row in actual[11:15]] == [1, 1, 0, 0]


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, words(0, 40)),
        (2, words(1, 40)),
        (2, words(1, 40)),
        (5, "first"),
        (5, "second"),
        (None, words(0, 40)),
    ]
    docs = with_extra_columns(
        make_documents(spark, [*rows, (7, None), (8, None)]), "row", "version", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = index_by_id(deduplicated_df)
    assert actual.keys() == {2, 5, 7, 8, None}
    assert (actual[2].text, actual[2].row, actual[2].version, actual[7].text) == (
        words(1, 40),
        "row",
        "version",
        None,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark, [])).isEmpty()


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_groups(make_documents_from_texts(spark, []), similarity=0)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
    ]
    edges_df = spark.sql("VALUES " + ", ".join(f"({a}L, {b}L)" for a, b in edges))
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 130), 150], 100
    )
    assert dict(connected_components(edges_df).collect()) == expected
