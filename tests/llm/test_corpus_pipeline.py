"""End-to-end tests of the pipeline stages on real documents combined with synthetic edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from ballast.llm.frames import SMALL_BATCH_CONF
from ballast.llm.queries import read_corpus_table
from ballast.sources.scratch import materialize
from ballast.sources.tables import table_path
from tests.limits import tight_limits
from tests.llm.corpus import make_documents, read_table_rows, with_extra_columns

NO_TEXT, NO_LANGUAGE, ORIGINAL, NEAR_COPY = range(-4, 0)


@pytest.fixture(scope="module")
def stages(spark, small_data):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    base_doc = max(
        read_table_rows(small_data, "documents"),
        key=lambda row: len(set(row["text"].split())),
    )
    reversed_text = " ".join(reversed(base_doc["text"].split()))
    synthetic_rows = [
        (NO_TEXT, None, "en"),
        (NO_LANGUAGE, "0101 ### 42", "en"),
        (ORIGINAL, f"jo [at] example [dot] com; {reversed_text}", None, "!first"),
        (ORIGINAL, f"jo [at] example [dot] com; {reversed_text}", None, "!first"),
        (NEAR_COPY, reversed_text, base_doc["lang"], None),
    ]
    docs = read_corpus_table(spark, small_data, "documents").unionByName(
        make_documents(spark, synthetic_rows)
    )
    results = {"input": docs}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            apply_stage(spark, with_extra_columns(docs, "row", "epoch"), small_data)
        )
    return results


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_document_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_language_id_drops_only_unidentified_documents(stages):
    assert ids(stages["input"]) - ids(stages["language_id"]) == {
        NO_TEXT: 1,
        NO_LANGUAGE: 1,
    }


def test_removes_exact_and_near_duplicates(stages):
    id_counts = ids(stages["near_duplicates"])
    assert (id_counts[ORIGINAL], id_counts[NEAR_COPY]) == (1, 0)
    assert (
        stages["near_duplicates"].select("text").distinct().count() == id_counts.total()
    )


def test_redacts_personal_data_without_dropping_documents(stages):
    rows_by_id = {row.doc_id: row for row in stages["personal_data"].collect()}
    assert rows_by_id.keys() == ids(stages["near_duplicates"]).keys()
    assert rows_by_id[ORIGINAL].text.startswith("[EMAIL]; ")
    assert all(
        "@" not in row.text and row.n_chars == len(row.text)
        for row in rows_by_id.values()
    )


def test_source_mix_resamples_and_preserves_total_word_count(stages):
    before, after = (stages[name].collect() for name in ("personal_data", "source_mix"))
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (before, after)
    )
    assert abs(words_after - words_before) <= len({row.source for row in before}) / 2
    assert max(ids(stages["source_mix"]).values()) > 1 and len(
        ids(stages["source_mix"])
    ) < len(before)


def test_every_mixed_row_is_encoded(stages):
    assert ids(stages["byte_bpe"]) == ids(stages["source_mix"])
    assert all(
        row.decodes_back and len(row.packed_ids) == 4 * row.n_tokens > 0
        for row in stages["byte_bpe"].collect()
    )


def test_stage_limits_batch_size_without_modifying_caller_session(spark):
    with tight_limits(spark, task_rows=7):
        original_conf = spark.conf.getAll
        redacted_df = corpus_pipeline.redact(
            spark, make_documents(spark, [(1, "jo@example.com")]), ""
        )
        assert (spark.conf.getAll, redacted_df.sparkSession.conf.getAll) == (
            original_conf,
            original_conf | SMALL_BATCH_CONF,
        )
    assert redacted_df.first().text == "[EMAIL]"


def test_empty_input_produces_empty_output(spark, tmp_path, stages):
    make_documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.dtypes == stages["byte_bpe"].dtypes
