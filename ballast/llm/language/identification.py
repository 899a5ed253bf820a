"""Language identification by Bayesian evidence fusion.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The first two factors give each row a soft vote. Votes are summed by host, registered domain, top-level domain (TLD)
and corpus. Each level is smoothed towards its parent, and a country-code TLD also towards that country's
language. A row's own vote is excluded from its prior (leave-one-out) to avoid double counting.

Texts are read in full, once each for fitting, voting and prediction. Only aggregates are shuffled if the host table
can be broadcast; otherwise, skewed hosts are salted. A null declared language adds no evidence, and rows without an
address share one host. Duplicate rows each vote, ties are broken alphabetically by language code, and empty input
returns no rows. Other columns pass through unless a result column has the same name.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    greatest,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)

from ballast.functions.expressions import is_true, or_zero
from ballast.llm.batches import make_batch_udf
from ballast.llm.frames import unpack_row, pack_row, let, text_or_empty
from ballast.llm.language.metadata import (
    country_language,
    extract_domain,
    extract_host,
    primary_language,
    extract_tld,
)
from ballast.llm.language.text_model import TextModel, fit_text_model
from ballast.operators.joins import skew_join_groups
from ballast.sources.scratch import materialize

# ISO 639 codes for "no linguistic content" and "undetermined".
NO_LANGUAGE = "zxx"
UNDETERMINED = "und"

# Each byte appears in three trigrams, so unweighted likelihoods would count it three times.
TEXT_WEIGHT = 1 / 3
DECLARED_ACCURACY = 0.9
# Weight of the parent level's prior, as a pseudo-count of votes.
SMOOTHING_VOTES = 10.0
MIN_CONFIDENCE = 0.65

_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    docs: DataFrame,
    model: TextModel | None = None,
    text_column: str = "text",
    declared_column: str = "lang",
    address_column: str = "source",
) -> DataFrame:
    """Add the most probable `language`, its posterior as `confidence`, and the text-only prediction `text_language`.

    The address is a URL or a source name. If `model` is omitted, one is fitted using the declared languages as labels.
    A text that is null or has no letters gets `NO_LANGUAGE`, and one that is more likely to be noise than any known
    language gets `UNDETERMINED`; both have confidence 0.
    """
    evidence_df, model = _with_evidence(
        docs, model, text_column, declared_column, address_column
    )
    predictions = _predict_language(evidence_df, model.languages)
    return unpack_row(
        predictions,
        **{name: col(name) for name in ("language", "confidence", "text_language")},
    )


def keep_identified(
    docs: DataFrame,
    languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    model: TextModel | None = None,
    text_column: str = "text",
    declared_column: str = "lang",
    address_column: str = "source",
) -> DataFrame:
    """Keep rows confidently identified as one of `languages`, and overwrite the declared language with the prediction.

    By default, all of the model's languages are allowed. If it has none, because no row declares a language, there
    is no evidence to filter on, so all texts with letters are kept as `UNDETERMINED`.
    """
    evidence_df, model = _with_evidence(
        docs, model, text_column, declared_column, address_column
    )
    language = col("language")
    if languages is None and not model.languages:
        is_accepted = language == UNDETERMINED
    else:
        allowed_languages = model.languages if languages is None else languages
        is_accepted = language.isin(*allowed_languages) & (
            col("confidence") >= min_confidence
        )
    return unpack_row(
        _predict_language(evidence_df, model.languages).filter(is_accepted),
        **{declared_column: language},
    )


def _with_evidence(
    docs: DataFrame,
    model: TextModel | None,
    text_column: str,
    declared_column: str,
    address_column: str,
) -> tuple[DataFrame, TextModel]:
    """Add `host`, the text model scores (`fit`), and a `vote` that sums to 1 or is null for unrecognised text."""
    declared_language = primary_language(text_or_empty(declared_column))
    host = extract_host(text_or_empty(address_column))
    packed_df = pack_row(
        docs, text=text_or_empty(text_column), language=declared_language, host=host
    )
    model = model or fit_text_model(packed_df.select("language", "text"))
    score_udf = make_batch_udf(model.score, "trigrams long, log_ratios array<double>")
    scored_df = packed_df.select(
        "row", "host", "language", score_udf("text").alias("fit")
    )

    num_other_languages = max(len(model.languages) - 1, 1)
    declared_log_odds = math.log(
        DECLARED_ACCURACY / (1 - DECLARED_ACCURACY) * num_other_languages
    )
    logits = zip_with(
        "fit.log_ratios",
        _one_hot(col("language"), model.languages),
        lambda log_ratio, is_declared: TEXT_WEIGHT * log_ratio
        + declared_log_odds * is_declared,
    )
    odds = let(
        logits,
        lambda xs: let(
            array_max(xs), lambda max_logit: transform(xs, lambda x: exp(x - max_logit))
        ),
    )
    vote = when(array_max("fit.log_ratios") > 0, _normalised(odds))
    return scored_df.select("row", "host", "fit", vote.alias("vote")), model


def _predict_language(evidence_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    def aggregate_votes(df: DataFrame, level: str, vote_column: str) -> DataFrame:
        vote_totals = _sum_votes(vote_column, languages).alias(f"{level}_votes")
        return df.groupBy(level).agg(vote_totals, F.count("*").alias(f"{level}_size"))

    hosts = aggregate_votes(evidence_df.select("host", "vote"), "host", "vote")
    hosts = materialize(
        hosts.withColumns(
            {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
        )
    )
    corpus_votes = hosts.agg(_sum_votes("host_votes", languages)).first()[0]
    level_votes = hosts
    for level in ("domain", "suffix"):
        level_votes = skew_join_groups(
            level_votes,
            aggregate_votes(hosts, level, "host_votes"),
            [level],
            f"{level}_size",
            col("host"),
        )
    joined_df = skew_join_groups(
        evidence_df, level_votes, ["host"], "host_size", col("row").cast("string")
    )

    posterior = _normalised(
        zip_with(
            "vote", _prior(corpus_votes, languages), lambda vote, prior: vote * prior
        )
    )
    fallback_language = when(col("fit.trigrams") == 0, NO_LANGUAGE).when(
        isnull("vote"), UNDETERMINED
    )
    return joined_df.withColumn("posterior", posterior).select(
        "row",
        fallback_language.otherwise(
            _argmax_language(col("posterior"), languages)
        ).alias("language"),
        or_zero(array_max("posterior")).alias("confidence"),
        fallback_language.otherwise(
            _argmax_language(col("fit.log_ratios"), languages)
        ).alias("text_language"),
    )


def _prior(corpus_votes: Sequence[float], languages: Sequence[str]) -> Column:
    """Estimate P(language | host) from all other rows' votes, smoothed hierarchically from corpus to host."""

    def exclude_own_vote(votes: Column) -> Column:
        return zip_with(
            votes, "vote", lambda total, own_vote: greatest(total - own_vote, lit(0.0))
        )

    def smooth(counts: Column, parent_prior: Column, weight: float) -> Column:
        return _normalised(
            zip_with(counts, parent_prior, lambda count, prob: count + weight * prob)
        )

    corpus_counts = lit(list(corpus_votes)).cast("array<double>")
    prior = _normalised(
        transform(exclude_own_vote(corpus_counts), lambda count: count + 1)
    )
    prior = smooth(_one_hot(country_language(col("suffix")), languages), prior, 1.0)
    for level in _LEVELS:
        prior = smooth(exclude_own_vote(col(f"{level}_votes")), prior, SMOOTHING_VOTES)
    return prior


def _language_codes(languages: Sequence[str]) -> Column:
    return lit(list(languages)).cast("array<string>")


def _one_hot(language: Column, languages: Sequence[str]) -> Column:
    """One-hot encode `language` over `languages`."""
    return let(
        language,
        lambda target: transform(
            _language_codes(languages), lambda code: is_true(code == target).cast("int")
        ),
    )


def _sum_votes(vote_column: str, languages: Sequence[str]) -> Column:
    return array(
        *(or_zero(F.sum(col(vote_column)[i])) for i in range(len(languages)))
    ).cast("array<double>")


def _normalised(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _argmax_language(scores: Column, languages: Sequence[str]) -> Column:
    return get(
        _language_codes(languages),
        array_position(scores, array_max(scores)).cast("int") - 1,
    )
