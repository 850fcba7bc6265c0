"""Tests for approximate queries against exact results."""

import pytest
from cinderwatch.operators.sketches import active_devices, build_hourly_device_sketches
from tests.compare import connect, collect_rows


def pair_with_exact_rows(result_df, data_dir, sql):
    """Return (estimated, exact) values for each result row, using the first two columns as the join key."""
    with connect(data_dir) as connection:
        exact_by_key = {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}
    estimated_rows = collect_rows(result_df)
    assert len(estimated_rows) == len(exact_by_key) > 0
    return [(row[2:], exact_by_key[row[:2]]) for row in estimated_rows]


def assert_quantiles(estimates, quantiles, values):
    values = sorted(values or [])
    for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        within_tolerance = any(
            abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1
            for rank in ranks
        )
        assert within_tolerance if values else estimate is None


def assert_counts(estimates, exact_counts):
    for estimate, count in zip(estimates, exact_counts, strict=True):
        assert abs(estimate - count) <= max(2, 0.05 * count)
        assert (estimate == 0) == (count == 0)


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_device_estimates_are_within_tolerance_for_large_fleet(spark):
    readings_df = spark.range(600_000).selectExpr(
        "CAST(id % 200000 AS STRING) AS device_id",
        "make_timestamp_ntz(2025, 1, 1, id % 7, 0, 0) AS ts",
        "20D AS temperature",
        "50D AS humidity",
        "IF(id % 4 = 0, 1D, 0D) AS smoke",
    )
    total_row = (
        active_devices(build_hourly_device_sketches(readings_df))
        .where("grain = 'all'")
        .first()
    )
    assert_counts(total_row[2:], [200_000, 50_000])
