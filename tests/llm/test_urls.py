import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinderwatch.llm import queries, queries_sql
from cinderwatch.llm.bloom import build_cascade
from cinderwatch.llm.urls import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tests.awkward_tables import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

HOSTS = "com COM. a.com example.com badexample.com WWW.Example.com a.www.example.com example.com:80 É.net org".split()
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/es/a/b",
    "/fr/?x",
    "?/en/",
    "#/es/",
    "/x?to=http://a.net/es/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "://net/fr/\n",
    "http:///en/",
    "http://a.net/es/" + "x/" * 100_000,
]


def pages(spark, urls):
    rows = [(page_id or None, url) for page_id, url in enumerate(urls)]
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(50_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 10 == 0
    cascade = build_cascade(universe_df.where(is_member), universe_df, 50_000)
    assert (
        universe_df.where(
            cascade.filters[0].may_contain(F.col("key")) != is_member
        ).count()
        > 1000
    )
    assert universe_df.where(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert len(cascade.filters) > 3 and cascade.size_in_bytes < 2 * 5000
    with pytest.raises(ValueError, match="larger cascade"):
        build_cascade(universe_df.where(is_member), universe_df, 50_000, max_bytes=1000)


def test_url_verdicts_match_reference_sql(spark, small_data, run_sql, tmp_path):
    sample_urls = [
        url
        for (url,) in collect_rows(
            spark.read.parquet(queries.table_path(small_data, "pages")).select("url")
        )
    ]
    pages_df = pages(
        spark,
        [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
        + EDGE_CASE_URLS * 2
        + sample_urls,
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        run_sql(queries_sql.URL_VERDICTS, pages=pages_df),
    )


def test_url_rules_handle_ties_duplicates_and_nulls(spark, capsys):
    rules = [
        (ALLOW, "b.org", "/abc"),
        (BLOCK, "A.b.org", "/a"),
        (ALLOW, "c.org", None),
        (BLOCK, "c.org", ""),
    ]
    rules += [(BLOCK, None, "/"), (None, "org", "/")]
    urls = ["http://a.b.org/abcd", "http://b.org/abcd", "http://c.org", "http://d.org/"]
    verdicts_df = apply_url_rules(
        pages(spark, urls), build_rule_table(spark, rules), default=BLOCK
    )
    expected = [
        ("a.b.org/a", BLOCK),
        ("b.org/abc", ALLOW),
        ("c.org", BLOCK),
        (None, BLOCK),
    ]
    assert collect_rows(verdicts_df.select("rule", "verdict")) == expected
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python", capsys.readouterr().out)


def test_url_rules_accept_empty_inputs_and_reject_malformed_rule(spark):
    unmatched_df = apply_url_rules(
        pages(spark, ["http://a.org/"]), build_rule_table(spark, [])
    )
    assert collect_rows(unmatched_df.select("rule", "verdict")) == [(None, ALLOW)]
    assert (
        apply_url_rules(
            pages(spark, []), build_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="Malformed URL rule"):
        apply_url_rules(
            pages(spark, []), build_rule_table(spark, [(BLOCK, "a.org", "no-slash")])
        )
