"""Tests for source mixing, using hand-computed targets and a sort-based reference for the sampling cutoff."""

import re
from collections import Counter, defaultdict

import pytest

from ballast.llm import queries
from ballast.llm.mixing import MixConfig, allocate_words, mix_documents
from ballast.operators.selection import sampling_hash
from tests.comparison import assert_same_rows
from tests.limits import tight_limits
from tests.llm.corpus import (
    index_by_id,
    make_documents,
    get_physical_plan,
    read_table_rows,
    with_extra_columns,
)


def make_text(word_count):
    return "\t" + " ".join(f"w{i}" for i in range(word_count))


def test_redistributes_small_source_shortfall_by_weight(spark):
    """With 1,000 words weighted 5:2:1:5, source B is capped at 3 * 10 words, then the null source at 3 * 190."""
    sizes = {"B": [4, 6], "a": [7] * 100, "\N{GRINNING FACE}": [100], None: [90, 100]}
    rows = list(
        enumerate(
            (make_text(size), source)
            for source, doc_sizes in sizes.items()
            for size in doc_sizes
        )
    )
    docs = make_documents(
        spark, [(doc_id, text, None, source) for doc_id, (text, source) in rows]
    )
    with tight_limits(spark, task_rows=10):
        allocations = index_by_id(allocate_words(docs, queries.RECIPE))

    targets = {"B": 30, "a": 800 / 3, "\N{GRINNING FACE}": 400 / 3, None: 570}
    remaining_words = {
        source: round(target) % sum(sizes[source]) for source, target in targets.items()
    }
    for document in docs.orderBy(sampling_hash(["doc_id", "text"])).collect():
        row, source = allocations[document.doc_id], document.source
        extra_words = min(row.size, remaining_words[source])
        remaining_words[source] -= extra_words
        assert (row.source_size, row.target) == (
            sum(sizes[source]),
            pytest.approx(targets[source]),
        )
        assert (
            row.taken == round(row.target) // row.source_size * row.size + extra_words
        )


def test_mixed_word_counts_match_allocation(spark):
    rows = [
        (0, make_text(200_000), None, "long"),
        (1, None, None, "blank"),
        (2, " \n", None, "short"),
    ]
    rows += [
        (3, make_text(9), None, "unwanted"),
        *((i, make_text(9_000 + i), None, "short") for i in range(4, 10)),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "size", "draw", "row", "epoch", "taken"
    )
    config = MixConfig({"long": 1, "short": 1, "blank": 1})
    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == docs.columns

    word_counts = Counter()
    for row in mixed_df.collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and row.size == "size"
            and 0 <= row.epoch < 3
        )
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == {
        doc_id: row.taken
        for doc_id, row in index_by_id(allocate_words(docs, config)).items()
        if row.taken
    }
    assert (word_counts[0], word_counts.total(), word_counts[3]) == (
        127_024,
        254_048,
        0,
    )


def test_duplicate_rows_with_null_ids_split_allocation_evenly(spark):
    docs = make_documents(spark, [(None, make_text(10))] * 3)
    assert [
        row.taken
        for row in allocate_words(docs, MixConfig([1], total_share=0.55)).collect()
    ] == [5, 5, 5]


def test_handles_empty_input_and_null_text(spark):
    assert mix_documents(make_documents(spark, []), queries.RECIPE).isEmpty()
    assert allocate_words(
        make_documents(spark, [(1, None)]), queries.RECIPE
    ).collect() == [(1, 0, 0, 0.0, 0)]


@pytest.mark.parametrize("weights", [[], {}, [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)


def test_source_mix_query_meets_targets_regardless_of_partitioning(spark, medium_data):
    allocations_df = queries.source_mix(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(allocations_df))
    repartitioned_df = queries.read_corpus_table(
        spark, medium_data, "documents"
    ).repartition(5, "lang")
    assert_same_rows(allocate_words(repartitioned_df, queries.RECIPE), allocations_df)

    rows_by_id = index_by_id(allocations_df)
    rows_by_source = defaultdict(list)
    for document in read_table_rows(medium_data, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert (
            row.size == len(document["text"].encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
        rows_by_source[document["source"]].append(row)
    assert all(
        abs(sum(row.taken for row in rows) - rows[0].target) <= 0.5
        for rows in rows_by_source.values()
    )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(row.size for row in rows_by_id.values())
    )
