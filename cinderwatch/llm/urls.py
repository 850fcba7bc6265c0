"""Allow and block rules for URLs, applied through Bloom filter cascades instead of a join.

A URL can only match a rule on a key made of a host suffix and a path prefix. A first pass over all
such keys in the corpus eliminates false positives from the cascades. Applying the rules is then a
projection: pages are not shuffled, so even a host with a third of the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.llm.bloom import MAX_CASCADE_BYTES, build_cascade
from cinderwatch.llm.columns import (
    nested_literal,
    let,
    lower_ascii,
    or_empty,
    named_struct,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

# A URL is probed once for each combination of host depth and path length that the rules use.
MAX_RULE_SHAPES = 4096

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = nested_literal(
        rows, "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return named_struct(host=lower_ascii(host), path=path)


def _rule_keys(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = or_empty(F.col("path"))
    verdict = F.col("verdict")
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    error = F.raise_error(
        F.concat_ws(" ", F.lit("Malformed URL rule:"), verdict, host, path)
    )
    return rules.where((F.col("host") != "") & verdict.isNotNull()).select(
        F.when(is_valid, F.concat(host, path)).otherwise(error).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _url_keys(shapes: Sequence[dict]) -> Column:
    """Return the distinct lookup keys of `host` and `path` for the given rule shapes."""

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(host_suffix, F.left("path", shape["path_length"]))

    return F.array_distinct(
        F.transform(
            nested_literal(shapes, "array<struct<labels:int,path_length:int>>"),
            build_key,
        )
    )


def _longest_key(keys: Column) -> Column:
    def to_sort_key(key: Column) -> Column:
        return named_struct(
            length=F.length(key),
            host_length=F.length(F.substring_index(key, "/", 1)),
            key=key,
        )

    return F.array_max(F.transform(keys, to_sort_key))["key"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the `rule` that decides it (like `example.com/en/`) and its `verdict`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule fits its host and
    all subdomains if the URL's path starts with its own. The longest rule wins, at equal length the
    one with the longer host, and of repeated rules the one that blocks. Without a rule, `rule` is
    null and the verdict is `default`. Rules without a host or verdict are ignored, a null path fits
    every path, and a path that does not start with a slash is an error.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lower-cased, and the path on to
    `?` or `#`. Both are empty for a null URL or one without `://`. Every row is judged on its own.
    `pages` is read twice and must hold the same URLs both times.
    """
    rule_keys = _rule_keys(rules)
    shapes = (
        rule_keys.select("labels", "path_length")
        .distinct()
        .limit(MAX_RULE_SHAPES + 1)
        .collect()
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"Rules may use at most {MAX_RULE_SHAPES} combinations of host depth and path length."
        )
    parsed = with_struct_fields(pages, _parse_host_and_path(F.col("url")))
    keys = _url_keys([row.asDict() for row in shapes])

    universe = parsed.select(F.explode(keys).alias("key"))
    rule_filter = build_cascade(
        rule_keys, universe, pages.count() * len(shapes), max_bytes
    )
    block_filter = build_cascade(
        rule_keys.where(F.col("verdict") == BLOCK),
        rule_keys,
        rule_keys.count(),
        max_bytes,
    )

    def resolve_verdict(rule: Column) -> Column:
        verdict = (
            F.when(rule.isNull(), default)
            .when(block_filter.contains(rule), BLOCK)
            .otherwise(ALLOW)
        )
        return named_struct(rule=rule, verdict=verdict)

    return with_struct_fields(
        parsed, let(_longest_key(F.filter(keys, rule_filter.contains)), resolve_verdict)
    )
