"""Heuristic quality filters: a table of thresholds compiled into a single column expression.

The rule types follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher" (2021). The expression needs no UDF or shuffle and runs in O(n log n) for a text of
n words, so it works for batch tables, streams and very long texts.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.columns import let, or_empty, named_struct, with_struct_fields


@dataclass(frozen=True)
class Threshold:
    """A text passes if its `measure`, a count or a ratio, is between `low` and `high` inclusive."""

    measure: str
    low: float = -math.inf
    high: float = math.inf


THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.2),
    Threshold("letter_word_ratio", low=0.7),
    Threshold("capital_word_ratio", high=0.5),
    Threshold("stop_word_ratio", low=0.03),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
    Threshold("repeat_word_ratio", high=0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Stop words for English, German, French and Spanish. Other languages need their own list.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Must be a power of two.
REPEAT_WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"\A\s*+[-*•‣◦▪]"
_ELLIPSIS_LINE_PATTERN = r"[.…](?<=\.\.\.|…)\s*+\z"
# These two patterns match a word together with its leading space.
_LETTERLESS_WORD_PATTERN = r" [^ \p{L}]++(?= )"
_UPPERCASE_WORD_PATTERN = r" [^ \p{L}]*+\p{Lu}{2}[^ \p{Ll}]*+(?= )"


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting the windows so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first window has no previous start; `least` ignores the null, so that window counts in full.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n_words: acc + n_words)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda window, start: named_struct(window=window, start=start)
        )
    )
    return let(let(sorted_windows, find_duplicate_starts), count_covered_words)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling its width. Incomplete windows are null."""
    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1

    def double_width(half_hashes: Column) -> Column:
        return F.transform(
            half_hashes,
            lambda h, i: h.bitwiseXOR(
                F.shiftleft(F.get(half_hashes, i + width), width)
            ),
        )

    while width < REPEAT_WINDOW_WORDS:
        hashes, width = let(hashes, double_width), 2 * width
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate n-grams. Hashes are only a prefilter that skips the exact count for most texts."""

    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW_WORDS)),
        )

    n_windows = F.size(words) - REPEAT_WINDOW_WORDS + 1
    all_distinct = F.size(F.array_distinct(_window_hashes(words))) == n_windows + 1
    windows = F.transform(F.sequence(F.lit(0), n_windows - 1), build_window)
    return (
        F.when(n_windows < 2, 0)
        .when(all_distinct, 0)
        .otherwise(_count_words_in_duplicate_windows(windows))
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def is_stop_word(word: Column) -> Column:
        return (F.length(word) <= max(map(len, stop_words), default=0)) & F.lower(
            word
        ).isin(sorted(stop_words))

    padded_text = F.concat_ws(" ", F.lit(""), words, F.lit(""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(padded_text) - F.size(words) - 1,
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_letter_words": F.size(words)
        - F.regexp_count(padded_text, F.lit(_LETTERLESS_WORD_PATTERN)),
        "n_capital_words": F.regexp_count(padded_text, F.lit(_UPPERCASE_WORD_PATTERN)),
        "n_stop_words": F.size(F.filter(words, is_stop_word)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
        ),
    }
    return named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }

    def check_rule(rule: Threshold) -> Column:
        return F.when(
            ~ratios.get(rule.measure, counts[rule.measure]).between(
                rule.low, rule.high
            ),
            rule.measure,
        )

    failed_rules = F.concat_ws(",", *map(check_rule, thresholds))
    result = counts
    for name, value in {
        **ratios,
        "failed_rules": failed_rules,
        "kept": failed_rules == "",
    }.items():
        result = result.withField(name, value)
    return result


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts and `RATIOS` computed over the full `text`, a comma-separated `failed_rules`, and `kept`.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are
    ignored; `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words
    covered by an 8-gram that occurs more than once, including its first occurrence.

    A null text is treated as empty: all its counts and ratios are 0, so the default thresholds reject it.
    Thresholds are inclusive. Each row is evaluated independently.
    """
    text = or_empty(F.col("text"))
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: _compute_counts(text, words, lines, stop_words)
        ),
    )
    return with_struct_fields(
        docs,
        let(counts, lambda doc_counts: _evaluate_thresholds(doc_counts, thresholds)),
    )
