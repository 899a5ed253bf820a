"""From raw documents to training tokens: identify languages, drop near duplicates, redact, mix and encode.

Each stage takes a session, the output of the previous stage, and the data folder. All but the last return the
`documents` table schema. Handling of nulls, empty texts, ties and duplicate rows is documented on the operator that
each stage calls. Extra columns are ignored, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from ballast.llm.duplicates.join import drop_near_duplicates
from ballast.llm.frames import SMALL_BATCH_CONF, with_small_batches, stage_and_release
from ballast.llm.language.identification import keep_identified
from ballast.llm.mixing import mix_documents
from ballast.llm.privacy.personal_data import redact_personal_data
from ballast.llm.queries import RECIPE, read_corpus_table
from ballast.llm.tokens.encoding import pack_tokens
from ballast.session import build_session, overriding

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be confidently identified, and correct `lang` in the rest."""
    return keep_identified(_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(_documents(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII), including obfuscated forms, with placeholders."""
    return _recompute_n_chars(redact_personal_data(_documents(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their original ID."""
    return _recompute_n_chars(mix_documents(_documents(docs), RECIPE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token IDs. `decodes_back` flags whether they round-trip to the same text."""
    packed_df = pack_tokens(_documents(docs))
    decodes_back = (
        col("decoded_bytes") == coalesce("text", lit("")).cast("binary")
    ).alias("decodes_back")
    return packed_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "packed_ids", decodes_back
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with overriding(spark, SMALL_BATCH_CONF):
        for _, apply_stage in STAGES:
            docs = stage_and_release(apply_stage(spark, docs, sf_dir))
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    return with_small_batches(docs.select(*DOCUMENT_COLUMNS))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the encoded documents, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
