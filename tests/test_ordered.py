"""Tests for the ordered and timeline operators against Python reference loops, with and without hot keys."""

import statistics
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.operators import skew, timelines
from cinderwatch.operators.ordered import SLICE, KeyOrder
from cinderwatch.operators.quantiles import compute_exact_medians
from cinderwatch.operators.skew import join_lookup
from tests.awkward_tables import at, create_df
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "key string, ts timestamp_ntz, id bigint, value bigint"


@pytest.fixture(params=["plain", "split"])
def is_split(request):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")
    return request.param == "split"


@pytest.fixture(scope="module")
def events():
    """Return skewed events: a third share one hot key, and half of those also share a timestamp."""
    rng = Random(4)
    keys_and_times = [("hot", at(50))] * 100 + [
        ("hot", at(rng.randrange(100))) for _ in range(100)
    ]
    keys_and_times += [
        (f"k{rng.randrange(60)}", at(rng.randrange(100))) for _ in range(400)
    ]
    return [
        (key, ts, n, rng.randrange(100))
        for n, (key, ts) in enumerate(rng.sample(keys_and_times, 600))
    ]


def get_sorted_events_for_key(events, key):
    return sorted(event for event in events if event[0] == key)


def test_window_operations_match_python_reference(spark, events, is_split):
    df = create_df(spark, SCHEMA, events)
    value_col = F.col("value")
    sparse_col = F.when(value_col > 95, value_col)
    order = KeyOrder(df, ["key"], ["ts", "id"])
    assert order.is_sliced == is_split
    df = order.with_next(order.with_previous(df, "value"), "value")
    df = order.with_upcoming(
        order.with_latest(df, latest=sparse_col), upcoming=sparse_col
    )
    df = order.with_totals(
        order.with_running_sums(
            order.with_max_before(df, top=value_col), sum=value_col
        ),
        all=value_col,
    )

    expected = []
    for event in events:
        preceding = [
            other[3]
            for other in get_sorted_events_for_key(events, event[0])
            if other < event
        ]
        current, *following = [
            other[3]
            for other in get_sorted_events_for_key(events, event[0])
            if other >= event
        ]
        latest, upcoming = (
            next((v for v in [current, *values] if v > 95), None)
            for values in (preceding[::-1], following)
        )
        lag_and_lead = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        sums = sum([*preceding, current]), sum([*preceding, current, *following])
        expected.append(
            (
                event[2],
                *lag_and_lead,
                latest,
                upcoming,
                max(preceding, default=None),
                *sums,
            )
        )
    result_df = df.select(
        "id", "previous.value", "next.value", "latest", "upcoming", "top", "sum", "all"
    )
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_even_within_single_timestamp(spark, events, split_hot_keys):
    df = create_df(spark, SCHEMA, events)
    slice_sizes_df = (
        KeyOrder(df, ["key"], ["ts", "id"]).with_slice(df).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(events) / 10


def test_hot_key_threshold_is_capped_regardless_of_table_size(
    spark, split_hot_keys, monkeypatch
):
    df = spark.range(200_000).selectExpr("IF(id < 1000, 0, id) AS key")
    assert skew.find_hot_keys(df, ["key"]) is None
    monkeypatch.setattr(skew, "MAX_UNSPLIT_ROWS", 500)
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert (
        len(hot_keys.sizes) == 1
        and df.where(hot_keys.holds() & (F.col("key") == 0)).count() == 1000
    )


@pytest.mark.parametrize("include_now", [False, True])
def test_trailing_sums_match_python_reference(spark, events, is_split, include_now):
    def is_in_window(age_seconds):
        return 0 <= age_seconds < 10 if include_now else 0 < age_seconds <= 10

    result_df = timelines.with_trailing_sums(
        create_df(spark, SCHEMA, events),
        ["key"],
        "id",
        10,
        {"total": F.col("value")},
        include_now,
        F.col("value") > 20,
    )
    expected = [
        (
            key,
            ts,
            n,
            value,
            sum(
                e[3]
                for e in get_sorted_events_for_key(events, key)
                if is_in_window((ts - e[1]).total_seconds())
            ),
        )
        for key, ts, n, value in events
        if value > 20
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(
    spark, events, split_hot_keys, no_broadcasts, how
):
    df = create_df(spark, SCHEMA, events).repartition(12, "id")
    lookup_df = create_df(
        spark,
        "key string, size int",
        [(key, len(key)) for key in ("hot", "k1", "k22", "unused")],
    )
    joined_df = join_lookup(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert not joined_df.sameSemantics(df.join(lookup_df, "key", how))


def test_medians_are_exact(spark, events, is_split):
    values_by_key = {
        key: [float(event[3]) for event in get_sorted_events_for_key(events, key)]
        for key, *_ in events
    }
    assert_same_rows(
        compute_exact_medians(create_df(spark, SCHEMA, events), ["key"], "value", "id"),
        [
            (key, statistics.median(values), len(values))
            for key, values in values_by_key.items()
        ],
    )


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    spans = [(0, 100), (20, 21), (110, 110), (120.000001, 121)]
    schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, n bigint"
    df = create_df(
        spark, schema, [(None, at(start), at(end), 1) for start, end in spans]
    )
    assert_same_rows(
        timelines.merge_spans(df, ["key"], 10, n=F.sum),
        [(None, at(0), at(110), 3), (None, at(120.000001), at(121), 1)],
    )
    assert_same_rows(
        timelines.with_merged_span_bounds(df, ["key"], 10).select(
            "started_at", "ended_at"
        ),
        [(at(0), at(110))] * 3 + [(at(120.000001), at(121))],
    )


@pytest.mark.parametrize(
    "on_grid", [datetime(1969, 12, 31, 23, 59, 45), datetime(2025, 3, 9, 2, 30)]
)
def test_grid_arithmetic_is_exact_before_epoch_and_in_dst_gap(spark, on_grid):
    just_after = on_grid + timedelta(microseconds=1)
    df = create_df(spark, "ts timestamp_ntz", [(on_grid,), (just_after,)])
    ceiling = clock.step_to_timestamp(clock.step_at_or_after("ts", 15), 15)
    assert collect_rows(
        df.select(
            clock.floor_to("ts", 15), ceiling, clock.from_micros(clock.to_micros("ts"))
        )
    ) == [
        (on_grid, on_grid, on_grid),
        (on_grid, on_grid + timedelta(seconds=15), just_after),
    ]
