"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from ballast.llm.duplicates.join import near_duplicate_groups
from ballast.llm.language.identification import MIN_CONFIDENCE, identify_languages
from ballast.llm.language.metadata import markup_language
from ballast.llm.licenses.scan import scan_licenses
from ballast.llm.mixing import MixConfig, allocate_words
from ballast.llm.pages.extraction import extract_main_text
from ballast.llm.privacy.identifiers import IDENTIFIER_KINDS
from ballast.llm.privacy.personal_data import find_personal_data
from ballast.llm.search.inner_product import top_inner_products
from ballast.llm.search.learned_index import build_index, nearest_neighbours
from ballast.llm.tokens.encoding import pack_tokens
from ballast.llm.toxicity.severity import fit_severity_from_flags, score_severity
from ballast.sources.scratch import materialize
from ballast.sources.tables import table_path

RECIPE = MixConfig(weights=(5, 2, 1), total_share=1.0, max_epochs=3)
NEIGHBOUR_QUERY_EVERY = 100
INNER_PRODUCT_QUERY_EVERY = 50
INNER_PRODUCT_MATCHES = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the plain identifiers, plus all spans including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return scanned.select(
        "doc_id",
        *map(count_plain_spans, IDENTIFIER_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(scanned.spans).alias("spans"),
        (size(scanned.spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % NEIGHBOUR_QUERY_EVERY == 0),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 3, using a model trained on the toxicity flags in `labels`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity_from_flags(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_severity(docs, model).drop("text", "grade_probabilities")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    packed = pack_tokens(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return packed.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def inner_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by integer inner product for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % INNER_PRODUCT_QUERY_EVERY == 0)
    return top_inner_products(queries, embeddings, INNER_PRODUCT_MATCHES)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page with one model. Each row has either a doc_id or a page_id.

    The inputs are the main text, markup language and URL for pages, and `text`, `lang` and `source` for documents.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    pages = pages.select(
        "page_id",
        "text",
        markup_language(col("html")).alias("lang"),
        col("url").alias("source"),
    )
    return identify_languages(
        docs.unionByName(materialize(pages), allowMissingColumns=True)
    ).select(
        "doc_id",
        "page_id",
        col("lang").alias("declared_language"),
        "text_language",
        "language",
        "confidence",
        (col("confidence") >= MIN_CONFIDENCE).alias("keep"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The base columns report all 'phrase' rule matches, even suppressed ones."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.kind == "phrase")
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", scanned.labels)).alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 5, 2 and 1 assigned round-robin."""
    return allocate_words(read_corpus_table(spark, data_dir, "documents"), RECIPE)
