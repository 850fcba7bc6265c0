"""Tests for graph operators on graphs too large for a single task."""

from random import Random

import pytest
from pyspark.sql import functions as F

from cinderwatch.operators.components import connected_components
from cinderwatch.operators.regions import RegionIndex
from cinderwatch.operators.warning_zones import compute_hops_from_risk
from cinderwatch.plans import alarms_sql
from cinderwatch.plans.common import devices, readings
from tests import awkward_tables
from tests.awkward_tables import at, create_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize("chunk_links", [8, 10_000])
def test_connected_components_of_long_path_star_and_random_edges(spark, chunk_links):
    rng = Random(2)
    path = rng.sample(range(2**60, 2**60 + 1000), 120)
    edges = [*zip(path, path[1:]), *((-1, -n) for n in range(2, 80)), (7, 7)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(70)]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged_component = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged_component, merged_component))

    edges_df = create_df(
        spark,
        "a bigint, b bigint, place int",
        [(*edge, rng.randrange(50)) for edge in edges],
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        labels = collect_rows(connected_components(edges_df, ["place"], chunk_links))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(labels) == len(expected)
    assert {
        node: {other for other, c in labels if c == component}
        for node, component in labels
    } == expected


@pytest.fixture(scope="module")
def crowded_site(spark, tmp_path_factory):
    """Write a single-site dataset with colocated devices, scattered devices and one distant outlier."""
    rng = Random(3)
    positions = [(0.0, 0.0)] * 20 + [
        (5.0 * rng.randint(-12, 12), 5.0 * rng.randint(-6, 6)) for _ in range(40)
    ]
    device_rows = [
        (f"d{n}", "site", x, y, None)
        for n, (x, y) in enumerate([*positions, (9e9, 0.0)])
    ]
    risk_readings = [
        (n, rng.choice(device_rows)[0], at(150 * rng.randrange(400)), 20.0, 50.0, 0.9)
        for n in range(90)
    ]
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    awkward_tables.write(
        data_dir, {"devices": device_rows, "sensor_readings": risk_readings}
    )
    return data_dir


def test_hops_are_independent_of_spatial_partitioning(spark, crowded_site):
    hops_df = compute_hops_from_risk(
        readings(spark, crowded_site), devices(spark, crowded_site), links_per_patch=30
    )
    assert_matches_sql(hops_df, crowded_site, alarms_sql.WARNING_ZONE_HOPS)


def test_hop_search_scales_to_many_iterations(spark):
    devices_df = create_df(
        spark, "devices", [(str(n), "tunnel", 20.0 * n, 0.0, None) for n in range(28)]
    )
    risk_readings_df = create_df(
        spark, "sensor_readings", [(1, "0", at(0), 20.0, 50.0, 0.9)]
    )
    hops_df = compute_hops_from_risk(risk_readings_df, devices_df, links_per_patch=1)
    assert_same_rows(
        hops_df.select("device_id", "hops"), [(str(n), n) for n in range(28)]
    )


@pytest.fixture(scope="module")
def dense_site(spark, tmp_path_factory):
    """Write a dataset with four dense device clusters, some only partly within range of each other."""
    rng = Random(5)
    clusters = [(0, 0, 14), (30, 8, 6), (58, 8, 0.5), (-60, -10, 10)]
    positions = [
        (x + rng.uniform(-r, r), y + rng.uniform(-r, r))
        for x, y, r in clusters
        for _ in range(90)
    ]
    device_rows = [(f"d{n}", "site", x, y, None) for n, (x, y) in enumerate(positions)]
    risk_readings = [
        (n, rng.choice(device_rows)[0], at(50 * rng.randrange(280)), 20.0, 50.0, 0.9)
        for n in range(150)
    ]
    risk_readings.append((999, "d0", at(90_000), 20.0, 50.0, 0.9))
    data_dir = str(tmp_path_factory.mktemp("dense"))
    awkward_tables.write(
        data_dir, {"devices": device_rows, "sensor_readings": risk_readings}
    )
    return data_dir


@pytest.mark.parametrize("radius, most_rows", [(12.5, 150_000), (25, 600_000)])
def test_region_index_avoids_all_pairs_join_for_dense_cluster(spark, radius, most_rows):
    distance = radius * F.sqrt(F.rand(1))
    angle = 6.2832 * F.rand(2)
    positions_df = spark.range(4000).select(
        F.lit("site").alias("location"), distance.alias("d"), angle.alias("a")
    )
    positions_df = positions_df.selectExpr(
        "location", "d * cos(a) AS x_m", "d * sin(a) AS y_m"
    )
    assert RegionIndex(positions_df, 25.0).around(positions_df).count() < most_rows
