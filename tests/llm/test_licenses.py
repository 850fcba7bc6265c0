import re
from random import Random

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from cinderwatch.llm import queries
from cinderwatch.llm.license_signatures import SIGNATURES, Signature
from cinderwatch.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, lower_ascii

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "See https://creativecommons.org/licenses/by-nc-sa/3.0/": "cc-by-nc-sa",
    "the GNU Lesser General Public\nLicense": "lgpl",
    "the GNU General Public License, version 3. ALL RIGHTS RESERVED": "gpl-3.0,reserved",
    "Alle Rechte vorbehalten. Tous droits réservés.": "reserved",
    "This photo is not in the public domain.": "",
    "Er kam mit dem Zug; please submit licenses, and add 250 cc by mouth.": "",
}


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def scan_brute_force(text, signatures):
    """Return detections as (first_word, last_word, priority), using pairwise overlap checks and no prefilter."""
    normalized = f" {' '.join(split_license_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            priority,
        )
        for priority, signature in enumerate(signatures)
        for match in re.finditer(f" ({signature.pattern})(?= )", normalized)
    ]

    def subsumes(other, match):
        return (
            other[0] <= match[0]
            and match[1] <= other[1]
            and (other[:2] != match[:2] or other[2] < match[2])
        )

    def overlaps_with_higher_priority(other, match):
        return other[0] <= match[1] and match[0] <= other[1] and other[2] < match[2]

    outermost = [
        match
        for match in matches
        if not any(subsumes(other, match) for other in matches)
    ]
    resolved = [
        match
        for match in outermost
        if not any(overlaps_with_higher_priority(other, match) for other in outermost)
    ]
    return sorted(match for match in resolved if signatures[match[2]].label)


def assert_scan_matches_brute_force(spark, texts, signatures):
    for row in scan_licenses(documents(spark, texts), signatures).collect():
        assert [
            (m.first_word, m.last_word, m.priority) for m in row.detections
        ] == scan_brute_force(row.text, signatures)


def test_detects_common_notices_without_false_positives(spark):
    scanned = scan_licenses(documents(spark, NOTICES)).collect()
    assert {row.text: row.labels for row in scanned} == NOTICES
    assert all(
        (row.score >= 0.8) if row.labels else (row.score == 0) for row in scanned
    )


def test_prefilter_has_no_false_negatives(spark):
    fast_settings = settings(database=None, phases=[Phase.generate])
    strategies = (
        st.from_regex(signature.pattern, fullmatch=True) for signature in SIGNATURES
    )
    examples = [
        find(strategy, bool, settings=fast_settings, random=Random(1))
        for strategy in strategies
    ]
    assert len(examples) > 300
    for signature, example in zip(SIGNATURES, examples):
        assert signature.keywords and {*signature.keywords} <= {
            *split_license_words(example)
        }, signature
        assert example == " ".join(split_license_words(example))
    assert_scan_matches_brute_force(spark, [*examples, ". ".join(examples)], SIGNATURES)


def test_overlaps_resolve_by_containment_and_priority(spark):
    patterns = [
        "a b",
        "b c( a)?",
        "c",
        "(a|b) b",
        "a c c",
        "b( a)+",
        "c (a|b|c) (a|b|c) c",
        "b b",
    ]
    signatures = [
        Signature(None if pattern == "a c c" else pattern, pattern, 1.0)
        for pattern in patterns
    ]
    rng = Random(2)
    assert_scan_matches_brute_force(
        spark, [" ".join(rng.choices("abc", k=size)) for size in range(150)], signatures
    )


def test_detects_base_phrases_in_sample_and_edge_case_rows(
    spark, medium_data, tmp_path
):
    edge_cases = [
        "CC-BY_cc\nby",
        "acc by cc bye",
        "cc by écc by",
        "general public lİcense",
        "cc by " * 20_000,
    ]
    sample_texts = [
        text for _, text, *_ in collect_rows(queries.documents(spark, medium_data))
    ]
    docs_df = documents(
        spark,
        [
            *NOTICES,
            *edge_cases,
            LONG_TEXT + " all rights reserved",
            *sample_texts,
            *EDGE_CASE_ROWS,
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        words = split_license_words(text)
        phrases = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        matches = {
            start: BASE_LABELS[phrase]
            for start, phrase in phrases
            if phrase in BASE_LABELS
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted({*matches.values()})),
        )

    result = collect_rows(queries.license_labels(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in result],
        [build_expected_row(*row[:2]) for row in collect_rows(docs_df)],
    )
    assert all(
        {*base.split(",")} <= {"", *labels.split(",")} and 0 <= score <= 1
        for *_, base, labels, score in result
    )


def test_scan_uses_no_shuffle_or_python_udf(spark, small_data, capsys):
    queries.license_labels(spark, small_data).explain()
    assert not re.search("Exchange|Python", capsys.readouterr().out)
    assert scan_licenses(documents(spark, [])).collect() == []
