"""License detection from a prioritised list of signatures, using only column expressions.

A signature's regex runs only on texts that contain its keywords, so most texts skip all of them.
Each match is an interval of word positions. Nested matches are suppressed first, then any that
overlap a higher-priority match, so "lesser general public license" is not also detected as
"general public license". There is no shuffle, and no step is quadratic in the matches per text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.columns import (
    nested_literal,
    let,
    lower_ascii,
    or_empty,
    named_struct,
    with_struct_fields,
)
from cinderwatch.llm.license_signatures import SIGNATURES, Signature

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<priority:int,label:string,pattern:string,confidence:double,keywords:array<string>>"


def _prefilter_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules whose keywords all appear in `words`. Lower `priority` values take precedence."""
    rules = [
        vars(signature) | {"priority": index, "keywords": signature.keywords}
        for index, signature in enumerate(signatures)
    ]
    keywords = nested_literal(
        sorted({word for rule in rules for word in rule["keywords"]}), "array<string>"
    )

    def filter_rules(found_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda keyword: F.array_contains(found_keywords, keyword),
            )

        return F.filter(nested_literal(rules, f"array<{_RULE_TYPE}>"), has_all_keywords)

    return let(F.array_intersect(words, keywords), filter_rules)


def _find_matches(padded_text: Column, rule: Column) -> Column:
    """Return a rule's matches as word intervals, by marking them with angle brackets (which no word contains)."""

    def extract_intervals(marked_words: Column) -> Column:
        def find_positions(bracket: str) -> Column:
            return F.array_compact(
                F.transform(
                    marked_words,
                    lambda word, index: F.when(word.contains(bracket), index),
                )
            )

        def build_match(first: Column, last: Column) -> Column:
            # This field order makes a match sort after all matches that contain it.
            rule_fields = {
                name: rule[name]
                for name in ("priority", "label", "pattern", "confidence")
            }
            return named_struct(
                first_word=first, shortness=first - last, **rule_fields, last_word=last
            )

        return F.zip_with(find_positions("<"), find_positions(">"), build_match)

    whole_word_pattern = F.concat(F.lit(" ("), rule["pattern"], F.lit(")(?= )"))
    return let(
        F.split(
            F.trim(F.regexp_replace(padded_text, whole_word_pattern, F.lit(" <$1>"))),
            " ",
        ),
        extract_intervals,
    )


def _running_maximum(values: Column) -> Column:
    """Compute the running maximum with a stride-doubling prefix scan, since array appends are not O(1)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda value, index: F.greatest(value, F.get(acc, index - stride))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in an earlier one. Input must be sorted; equal intervals keep the highest priority."""

    def keep_outermost(max_ends: Column) -> Column:
        return F.filter(
            matches,
            lambda match, index: (index == 0)
            | (match["last_word"] > F.get(max_ends, index - 1)),
        )

    return let(_running_maximum(matches["last_word"]), keep_outermost)


def _resolve_overlaps(matches: Column, n_rules: Column) -> Column:
    """Keep the outermost matches that do not overlap a higher-priority match.

    Each rule's matches are disjoint, so overlapping matches are fewer than `n_rules` array positions apart.
    """

    def should_keep(match: Column, index: Column) -> Column:
        def is_suppressed_by(other_index: Column) -> Column:
            other = F.get(matches, other_index)
            overlaps = (other["first_word"] <= match["last_word"]) & (
                match["first_word"] <= other["last_word"]
            )
            return (
                other.isNotNull() & overlaps & (other["priority"] < match["priority"])
            )

        return ~F.exists(F.sequence(index - n_rules, index + n_rules), is_suppressed_by)

    return F.filter(matches, should_keep)


def join_labels(matches: Column) -> Column:
    """Return the distinct labels in `matches` as a sorted, comma-separated string."""
    return F.concat_ws(",", F.sort_array(F.array_distinct(matches["label"])))


def _scan_words(words: Column, rules: Column) -> Column:
    def find_all_matches(padded_text: Column) -> Column:
        sorted_matches = F.sort_array(
            F.flatten(F.transform(rules, lambda rule: _find_matches(padded_text, rule)))
        )
        return F.transform(sorted_matches, lambda match: match.dropFields("shortness"))

    def build_summary(matches: Column) -> Column:
        resolved_matches = let(
            _drop_nested_matches(matches),
            lambda outermost: _resolve_overlaps(outermost, F.size(rules)),
        )
        return let(
            F.filter(resolved_matches, lambda match: match["label"].isNotNull()),
            lambda detections: named_struct(
                n_words=F.size(words).cast("long"),
                matches=matches,
                detections=detections,
                labels=join_labels(detections),
                score=F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)),
            ),
        )

    return let(
        let(F.concat_ws(" ", F.lit(""), words, F.lit("")), find_all_matches),
        build_summary,
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add `n_words`, all `matches`, the `detections` left after suppression, their `labels` and a `score`.

    The full `text` is tokenised into runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased. Each match has zero-based `first_word` and `last_word` positions, plus its
    signature's `priority`, `label`, `pattern` and `confidence`. If two signatures match the same words,
    the earlier one in `signatures` takes precedence. `score` is the maximum detection confidence.

    Null or empty text gives no words, no matches, empty `labels` and score 0. Rows are scanned independently.
    """

    def scan(words: Column) -> Column:
        return let(
            _prefilter_rules(words, signatures), lambda rules: _scan_words(words, rules)
        )

    return with_struct_fields(
        docs,
        let(
            F.regexp_extract_all(
                lower_ascii(or_empty(F.col("text"))), F.lit(_WORD_PATTERN), 0
            ),
            scan,
        ),
    )
