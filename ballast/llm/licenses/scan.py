"""Scanning texts for licence statements, in one pass of SQL functions without a shuffle.

A text's words are first intersected with the keywords of all rules. Only the rules whose keywords are all there
are run, so most texts meet no regular expression of a rule at all.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from ballast.functions.expressions import alias_columns, or_zero
from ballast.llm.frames import unpack_row, pack_row, let, text_or_empty
from ballast.llm.licenses.rules import Rule, standard_rules

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_CHUNK_SIZE = 256

_RULE_SCHEMA = "priority int, label string, kind string, confidence double, keywords array<array<string>>, pattern string"
_MATCHES_SCHEMA = "array<struct<start long, end long, priority int, label string, kind string, confidence double>>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, all `matches` of the rules, the `detections` among them, and their `labels` and best `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. A match has its
    `start` and exclusive `end` in words from 0, and its rule's priority, label, kind and confidence. A match that
    lies within another is suppressed. Of two that coincide or partly overlap, that of the earlier rule stays.

    Texts of any length are scanned whole. One that is null or states no licence has no labels and the score 0.
    Repeated rows give repeated results, and an empty table gives no rows. Other columns pass through, unless a
    result takes their name.
    """
    rules = standard_rules() if rules is None else rules
    lowered = translate(text_or_empty(text_column), _UPPER_CASE, _UPPER_CASE.lower())
    keywords = sorted(
        {word for rule in rules for choices in rule.keywords for word in choices}
    )
    rows = (
        pack_row(docs, words=regexp_extract_all(lowered, lit(WORD_PATTERN), 0))
        .withColumn(
            "keywords",
            array_intersect("words", _large_literal(keywords, "array<string>")),
        )
        .withColumn(
            "rules",
            when(
                size("keywords") > 0, _filter_rules_by_keywords(rules, col("keywords"))
            ),
        )
        .withColumn(
            "matches",
            when(size("rules") > 0, _find_matches()).otherwise(_empty_matches()),
        )
        .withColumn(
            "detections",
            F.filter(
                _resolve_overlaps(col("matches")), lambda match: match.label.isNotNull()
            ),
        )
    )
    return unpack_row(
        rows,
        n_words=size("words").cast("long"),
        matches=col("matches"),
        detections=col("detections"),
        labels=sort_array(array_distinct("detections.label")),
        score=or_zero(array_max("detections.confidence")),
    )


def _large_literal(value: list, data_type: str) -> Column:
    """A large constant, which reaches the JVM as one literal."""
    return from_json(lit(json.dumps(value)), data_type)


def _empty_matches() -> Column:
    return array().cast(_MATCHES_SCHEMA)


def _filter_rules_by_keywords(rules: Sequence[Rule], present: Column) -> Column:
    """The rules that the keywords `present` in a text admit."""
    table = [
        {
            **vars(rule),
            "priority": priority,
            "keywords": rule.keywords,
            "pattern": rule.pattern,
        }
        for priority, rule in enumerate(rules)
    ]
    return F.filter(
        _large_literal(table, f"array<struct<{_RULE_SCHEMA}>>"),
        lambda rule: forall(
            rule.keywords, lambda choices: arrays_overlap(choices, present)
        ),
    )


def _find_matches() -> Column:
    """All matches of a row's `rules`: by start, then the longest first, then by priority.

    Each word is followed by its number, so that a match tells its own place and no text is counted twice.
    """

    def sortable(rule: Column, found: Column) -> Column:
        end = substring_index(found, ":", -1).cast("long") + 1
        start = end - size(split(found, " ")) + 1
        facts = {
            name: rule[name] for name in ("priority", "label", "kind", "confidence")
        }
        match = struct(*alias_columns({"start": start, "end": end, **facts}))
        return struct(
            *alias_columns({"start": start, "shortness": -end, "match": match})
        )

    def run_rules(text: Column) -> Column:
        def run(rule: Column) -> Column:
            return transform(
                regexp_extract_all(text, rule.pattern, 0),
                lambda found: sortable(rule, found),
            )

        return flatten(transform("rules", run))

    numbered = transform(
        "words",
        lambda word, number: concat(lit(" "), word, lit(":"), number.cast("string")),
    )
    return sort_array(let(array_join(numbered, ""), run_rules))["match"]


def _resolve_overlaps(matches: Column) -> Column:
    """Sweep ordered matches from left to right, holding each against the last one that has stayed so far.

    Appending to an array copies it. So matches are swept in runs, and the long array grows only once per run.
    """

    def state(settled: Column, last: Column) -> Column:
        return struct(settled.alias("settled"), last.alias("last"))

    def step(so_far: Column, match: Column) -> Column:
        last = so_far["last"]
        outranks = (match.end > last.end) & (match.priority < last.priority)
        return (
            when(
                match.start >= last.end,
                state(concat(so_far.settled, array(last)), match),
            )
            .when(outranks, state(so_far.settled, match))
            .otherwise(so_far)
        )

    def sweep_run(before: Column, first: Column) -> Column:
        run = F.slice(matches, first, _MATCH_CHUNK_SIZE)
        start = state(_empty_matches(), before["last"])
        return aggregate(
            run,
            start,
            step,
            lambda end: state(concat(before.settled, end.settled), end["last"]),
        )

    firsts = sequence(lit(1), size(matches), lit(_MATCH_CHUNK_SIZE))
    start = state(_empty_matches(), get(matches, 0))
    swept = aggregate(
        firsts, start, sweep_run, lambda end: concat(end.settled, array(end["last"]))
    )
    return when(size(matches) > 0, swept).otherwise(_empty_matches())
