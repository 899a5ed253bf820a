"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql.functions import col, when

from ballast.llm import queries
from ballast.llm.language import metadata
from ballast.llm.language.identification import identify_languages, keep_identified
from ballast.llm.language.text_model import fit_text_model
from tests.limits import tight_limits
from tests.llm.corpus import (
    index_by_id,
    make_documents,
    make_documents_from_texts,
    with_extra_columns,
)

# Both training texts have the same length and contain 'hotel', so that word favours neither language.
GERMAN = "hotel wird zwölf"
FRENCH = "hotel avec façon"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    training_df = make_documents(spark, [(0, GERMAN, "de"), (1, FRENCH, "fr")])
    return fit_text_model(training_df.withColumnRenamed("lang", "language"))


def evaluate(spark, column_fn, values):
    return [
        row[0]
        for row in make_documents_from_texts(spark, values)
        .orderBy("doc_id")
        .select(column_fn(col("text")))
        .collect()
    ]


def test_identifies_language_when_declaration_is_missing_or_wrong(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data, "documents").withColumn(
        "truth", col("lang")
    )
    fold = col("doc_id") % 7
    noisy_df = docs.withColumn(
        "lang", when(col("doc_id") % 70 == 0, "en").when(fold > 2, col("lang"))
    )
    held_out = identify_languages(noisy_df).filter(fold <= 2).collect()
    assert sum(row.language == row.truth for row in held_out) > 0.98 * len(held_out)


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    cases = [
        (EITHER, None, "http://tie.org", "de"),
        (EITHER, "FR-ca", "http://declared.net", "fr"),
        (EITHER, "de", "http://declared.info", "de"),
        (EITHER, None, "http://suffix.fr/page", "fr"),
        (EITHER, None, "https://paris.example.com:8080/a", "fr"),
        (EITHER, None, "https://BERLIN.example.com/a", "de"),
        (EITHER, None, "https://new.maison.com/", "fr"),
        (GERMAN * 5, "fr", "https://one.page.lu", "de"),
    ]
    text_by_host = {
        "paris.example.com": FRENCH,
        "berlin.example.com": GERMAN,
        "www.maison.com": FRENCH,
        "haus.com": GERMAN,
    }
    host_rows = [
        (text, None, f"http://{host}/{i}")
        for host, text in text_by_host.items()
        for i in range(12)
    ]
    docs = make_documents(
        spark, [(i, *row[:3]) for i, row in enumerate([*cases, *host_rows])]
    )
    with tight_limits(spark, task_rows=5):
        actual = index_by_id(identify_languages(docs, model))
    assert [actual[i].language for i in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert actual[0].confidence == pytest.approx(0.5, abs=0.02)
    assert actual[1].confidence == pytest.approx(0.9, abs=0.01)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3"),
        (3, "完全に別の言語"),
        (4, GERMAN * 100_000),
        (5, FRENCH),
        (None, FRENCH),
    ]
    docs = with_extra_columns(
        make_documents(spark, [*rows, rows[5]]), "row", "host", "vote", "Language"
    )
    actual = identify_languages(docs, model).collect()
    expected_languages = {
        0: "zxx",
        1: "zxx",
        2: "zxx",
        3: "und",
        4: "de",
        5: "fr",
        None: "fr",
    }
    assert ({row.doc_id: row.language for row in actual}, len(actual)) == (
        expected_languages,
        8,
    )
    assert all(
        (row.confidence == 0) == (row.language in ("zxx", "und")) and row.host == "host"
        for row in actual
    )

    filtered_df = keep_identified(docs, ["fr"], model=model)
    assert filtered_df.columns == docs.columns
    assert [(row.text, row.lang, row.Language) for row in filtered_df.collect()] == [
        (FRENCH, "fr", "Language")
    ] * 3


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, model):
    assert identify_languages(make_documents_from_texts(spark, [EITHER]), model).select(
        "language", "confidence"
    ).first() == ("de", 0.5)
    assert keep_identified(
        make_documents_from_texts(spark, [EITHER]), model=model
    ).isEmpty()


def test_handles_input_without_declared_languages(spark):
    assert identify_languages(make_documents_from_texts(spark, [])).isEmpty()
    assert keep_identified(make_documents_from_texts(spark, ["words", "123"])).select(
        "text", "lang"
    ).collect() == [("words", "und")]


def test_extracts_language_from_html_and_domain_from_url(spark):
    language_by_html = {
        "<HTML class=x LANG='de-AT'><p lang=fr>": "de-AT",
        '<html lang=""><meta content="es_MX" property="og:locale">': "es_MX",
        '<meta http-equiv="Content-Language" content=fr>': "fr",
        '<html data-lang="en"><p lang="fr">': None,
        None: None,
    }
    assert evaluate(spark, metadata.markup_language, language_by_html) == list(
        language_by_html.values()
    )
    domain_by_url = {
        "https://me@WWW.Shop.co.uk:80/a?b": "shop.co.uk",
        "a.b.example.com/x": "example.com",
        "src7": "src7",
    }
    assert evaluate(
        spark,
        lambda url: metadata.extract_domain(metadata.extract_host(url)),
        domain_by_url,
    ) == list(domain_by_url.values())


def test_corpus_languages_query_labels_all_documents_and_pages(spark, medium_data):
    rows = queries.corpus_languages(spark, medium_data).collect()
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        table_rows = [row for row in rows if row[key] is not None]
        assert (
            len(table_rows)
            == queries.read_corpus_table(spark, medium_data, table).count()
        )
        assert sum(
            row.keep and row.language == row.declared_language for row in table_rows
        ) > 0.97 * len(table_rows)
