"""Mix corpus sources to target weights using only DataFrame operations.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, the source's
documents are ordered by a sampling hash, a distributed running total of their sizes is computed, and the cutoff is
placed at the exact word that exhausts the budget. Only hashes and sizes are sorted: the result is one cutoff row per
source, which the full documents are then compared against.

A document's size is its word count, split on ASCII whitespace. Null or blank texts have size 0 and are never sampled.
A null source is treated as a separate source. Duplicate rows all count, and rows with the same id and text share a
hash. If the cutoff falls on such a tie, the remaining words are split equally among them, rounded down. Results are
deterministic regardless of partitioning. Empty input returns no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    least,
    lit,
    nullifzero,
    regexp_count,
    regexp_substr,
    sequence,
    when,
)

from ballast.functions.expressions import map_lookup, alias_columns, or_zero
from ballast.llm.frames import unpack_row, pack_row, text_or_empty
from ballast.operators.frames import sum_by
from ballast.operators.joins import skew_join_groups
from ballast.operators.ranks import number_rows, running_total
from ballast.operators.selection import SEED, sampling_hash
from ballast.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Source keys are never null, and sort by code point with the null source last.
_NAMED_SOURCE, _NULL_SOURCE = "a", "b"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a corpus mix.

    `weights` is either a mapping from source name to weight, where missing sources get 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The target size is `total_share` times the corpus word
    count. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def allocate_words(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's `doc_id` and `size`, its source's `source_size` and `target`, and its allocated words, `taken`.

    `taken` is the total across all epochs. Other input columns are ignored.
    """
    sampling_cols = _sampling_columns(config, id_column, text_column, source_column)
    doc_stats = materialize(
        docs.select(col(id_column).alias("doc_id"), *alias_columns(sampling_cols))
    )
    return _with_allocated_words(
        doc_stats, _compute_source_cutoffs(doc_stats, config)
    ).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mix planned by `allocate_words`, emitting each full row once per zero-based `epoch` that samples it.

    In its last epoch, the document at a source's cutoff is truncated after the last word that fits the budget.
    """
    packed = pack_row(
        docs, **_sampling_columns(config, id_column, text_column, source_column)
    )
    allocated = _with_allocated_words(
        packed, _compute_source_cutoffs(materialize(packed.drop("row")), config)
    )
    epochs = when(
        col("taken") > 0,
        sequence(lit(0), _safe_int_divide(col("taken") - 1, "size").cast("int")),
    )
    exploded = allocated.withColumn("epoch", explode(epochs))

    text = col("row")[text_column]
    remaining_words = col("taken") - col("epoch") * col("size")
    prefix = regexp_substr(
        text,
        format_string(
            f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{%d}}+",
            remaining_words,
        ),
    )
    truncated_text = when(remaining_words < col("size"), prefix).otherwise(text)
    return unpack_row(exploded, **{text_column: truncated_text}, epoch=col("epoch"))


def _sampling_columns(
    config: MixConfig, id_column: str, text_column: str, source_column: str
) -> dict[str, Column]:
    source_key = concat(lit(_NAMED_SOURCE), col(source_column).cast("string"))
    return {
        "source_key": coalesce(source_key, lit(_NULL_SOURCE)),
        "draw": sampling_hash([id_column, text_column], config.seed),
        "size": regexp_count(
            text_or_empty(text_column), lit(f"[^{_WHITESPACE_CHARS}]+")
        ).cast("long"),
    }


def _safe_int_divide(dividend: Column, divisor: str) -> Column:
    """Divide as integers to avoid floating-point precision loss. Return 0 if the divisor is 0."""
    return or_zero(call_function("div", dividend, nullifzero(divisor)))


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        keys = (
            _NULL_SOURCE if name is None else _NAMED_SOURCE + name
            for name in config.weights
        )
        weight_by_key = dict(
            zip(keys, map(float, config.weights.values()), strict=True)
        )
        return sources.withColumn(
            "weight", or_zero(map_lookup("source_key", weight_by_key))
        )
    weight_index = ((col("source_no") - 1) % len(config.weights)).cast("int")
    numbered = number_rows(sources, ["source_key"], "source_no")
    return numbered.select(
        *sources.columns,
        get(lit([*map(float, config.weights)]), weight_index).alias("weight"),
    )


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-source word targets by water-filling, iterating until no more sources hit their epoch cap."""
    sizes = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    sources = materialize(_with_weights(sizes, config))
    capacity = col("source_size") * config.max_epochs
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (capacity <= weight * words_per_weight) & (weight > 0)
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            or_zero(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = (
            total_words * config.total_share - capped_words
        ) / uncapped_weight
        prev_capped_count = capped_count


def _compute_source_cutoffs(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs` and its cutoff: `cut_words` of the `cut_size` words at hash `cut_draw`."""
    budget = F.round("target").cast("long")
    sources = _compute_source_targets(doc_stats, config).withColumn(
        "epochs", _safe_int_divide(budget, "source_size")
    )
    sources = sources.withColumn("rest", budget - col("epochs") * col("source_size"))

    sizes_by_hash = materialize(sum_by(doc_stats, ["source_key", "draw"], ["size"]))
    cumulative_sizes = running_total(
        sizes_by_hash, ["draw"], "size", "through", by=["source_key"]
    )
    cut_words = col("rest") - (col("through") - col("size"))
    cutoffs = (
        skew_join_groups(
            cumulative_sizes, sources, ["source_key"], "source_rows", col("draw")
        )
        .filter(cut_words.between(1, col("size")))
        .select(
            "source_key",
            *alias_columns(
                {
                    "cut_draw": col("draw"),
                    "cut_size": col("size"),
                    "cut_words": cut_words,
                }
            ),
        )
    )
    return sources.join(cutoffs, "source_key", "left")


def _with_allocated_words(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    size = col("size")
    row_hash = col("draw")
    cutoff_hash = col("cut_draw")
    words_at_cutoff = _safe_int_divide(col("cut_words") * size, "cut_size")
    partial_epoch_words = (
        when(row_hash < cutoff_hash, size)
        .when(row_hash == cutoff_hash, words_at_cutoff)
        .otherwise(0)
    )
    joined = skew_join_groups(df, cutoffs, ["source_key"], "source_rows", row_hash)
    return joined.withColumn("taken", col("epochs") * size + partial_epoch_words)
