"""Tests for the license scan, using hand-written notices and a reference that runs every rule on every text."""

import random
import re

import pytest

from ballast.llm import queries
from ballast.llm.licenses.rules import Rule, parse_rules, standard_rules
from ballast.llm.licenses.scan import WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    index_by_id,
    make_documents_from_texts,
    get_physical_plan,
    read_table_rows,
    with_extra_columns,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_NOTICES = {
    "Released under the MIT Licence.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "Licensed under the Apache License, Version 2.0. All rights reserved.": [
        "all-rights-reserved",
        "apache-2",
    ],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "Dual licence: GPLv3 or BSD 3-Clause": ["bsd-3-clause", "gpl-3"],
    "Photo: CC BY-NC-SA 4.0; text: CC-BY-NC": ["cc-by-nc", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "Namensnennung - Weitergabe unter gleichen Bedingungen": ["cc-by-sa"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy": [
        "mit"
    ],
    "This is not licensed under the GNU General Public License, version 2.": [],
    "It is compatible with the MIT license, but not in the public domain.": [],
    "Er kam mit dem Apache an, cc by mail, to submit license plates.": [],
}


def tokenize(text):
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def make_license_notice(rule, choose):
    """Generate a synthetic notice from a rule's signature, using `choose` to pick alternatives and optional parts."""
    text = (
        rule.signature.replace("<", "(")
        .replace(">", ")")
        .replace("_", "word")
        .replace(r"\d", "4")
    )
    text = re.sub(r"\[(\w+)]", lambda match: f"({'|'.join(match[1])})", text)
    text = re.sub(r"([\w ])\?", r"(\1)?", re.sub(r"\{0,\d}\?", "?", text))
    while "(" in text:
        text = re.sub(
            r"\(([^()]*)\)(\??)",
            lambda match: choose(match[1].split("|") + [""] * len(match[2])),
            text,
        )
    return text


@pytest.fixture(scope="module")
def scanned_notices(spark):
    return scan_licenses(make_documents_from_texts(spark, LICENSE_NOTICES)).collect()


def test_notices_get_their_most_specific_labels(scanned_notices):
    assert {row.text: row.labels for row in scanned_notices} == LICENSE_NOTICES
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0 for row in scanned_notices
    )


def test_keyword_prefilter_preserves_all_matches(scanned_notices):
    for row in scanned_notices:
        text = "".join(f" {word}:{i}" for i, word in enumerate(tokenize(row.text)))
        expected = [
            priority
            for priority, rule in enumerate(standard_rules())
            for _ in re.finditer(rule.pattern, text)
        ]
        assert sorted(match.priority for match in row.matches) == expected


def test_every_standard_rule_requires_its_keywords():
    assert len(standard_rules()) > 200
    for rule in standard_rules():
        required = rule.signature
        while "(" in required:
            required = re.sub(r"\([^()]*\)", "group", required)
        assert len(re.findall(r">(?![?*{])", required)) == len(rule.keywords), rule
        assert "|" not in re.sub("<[^>]*>", "", required), rule


def test_every_standard_rule_matches_and_labels_its_generated_notices(spark):
    rules = standard_rules()
    choose = random.Random(0).choice
    cases = sorted(
        {
            (priority, make_license_notice(rule, choose))
            for priority, rule in enumerate(rules)
            for _ in range(8)
        }
    )
    actual = index_by_id(
        scan_licenses(
            make_documents_from_texts(
                spark, [f"Note: {notice}. Thanks!" for _, notice in cases]
            )
        )
    )
    failures = [
        (notice, actual[i].labels)
        for i, (priority, notice) in enumerate(cases)
        if priority not in [match.priority for match in actual[i].matches]
        or actual[i].labels != list(filter(None, [rules[priority].label]))
    ]
    assert not failures


def test_overlap_resolution_is_consistent_across_many_matches(spark):
    rules = list(parse_rules("inner <b>\nright <c> d\nouter a <b> c"))
    detections = scan_licenses(
        make_documents_from_texts(spark, ["a b c d " * 50_000]), rules
    ).select("detections")
    starts, labels = detections.select("detections.start", "detections.label").first()
    assert (starts, set(labels)) == (list(range(2, 200_000, 4)), {"right"})


def test_resolves_overlaps_by_containment_then_priority_then_position(spark):
    rules = list(
        parse_rules("inner <b>\nright <c> d\nouter a <b> c\ntwin a <b> c\nlate <d> e")
    )
    actual = index_by_id(
        scan_licenses(
            make_documents_from_texts(spark, ["x a b c", "x a b c d e", "b, d e"]),
            rules,
        )
    )
    spans = [
        [(match.label, match.start, match.end) for match in actual[i].detections]
        for i in range(3)
    ]
    assert spans == [
        [("outer", 1, 4)],
        [("right", 3, 5)],
        [("inner", 0, 1), ("late", 1, 3)],
    ]


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        Rule("mit", "name", 1.0, "mit license")


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "_!",
        "cc by nc " * 2_000,
        "word " * 200_000 + "CC_BY_NC",
        "cc by ncé, cc\u00a0by nc",
    ]
    docs = with_extra_columns(
        make_documents_from_texts(spark, texts), "words", "rules", "row", "score"
    )
    scanned_df = scan_licenses(docs.union(docs))
    assert scanned_df.count() == 12
    actual = index_by_id(scanned_df.distinct())
    assert [actual[i].n_words for i in range(6)] == [0, 0, 0, 6_000, 200_003, 5]
    assert [len(actual[i].detections) for i in range(6)] == [0, 0, 0, 2_000, 1, 0]
    assert (actual[4].detections[0].start, actual[4].words, actual[0].score) == (
        200_000,
        "words",
        0,
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_license_labels_query_matches_reference_without_udfs_or_shuffles(
    spark, medium_data
):
    result_df = queries.license_labels(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    actual = index_by_id(result_df)
    for document in read_table_rows(medium_data, "documents"):
        words, row = tokenize(document["text"]), actual.pop(document["doc_id"])
        label_by_offset = {
            offset: label
            for phrase, label in LICENSE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        assert tuple(row)[1:6] == (
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(sorted(set(label_by_offset.values()))),
        )
        assert set(label_by_offset.values()) <= set(row.labels.split(","))
    assert not actual
