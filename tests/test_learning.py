"""Tests for the ML models, using NumPy reference fits and accuracy on held-out data."""

import math

import numpy as np
import pytest

from cinderwatch.batch import training
from cinderwatch.functions.clock import HOUR
from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.learning import alarm_confirmer, device_models, fire_model, forecast
from cinderwatch.learning.climate import CLIMATE_FEATURES, ClimateClusterModel
from cinderwatch.learning.logistic import LogisticModel
from cinderwatch.plans import learning
from cinderwatch.plans.common import readings
from cinderwatch.plans.common_sql import PLAUSIBLE_PREDICATE, RISK_PREDICATE
from tests.awkward_tables import at, create_df
from tests.compare import assert_matches_sql, assert_same_rows, connect

LABELED_READINGS_SQL = f"FROM sensor_readings JOIN reading_verdicts USING (reading_id) WHERE {PLAUSIBLE_PREDICATE} AND is_fire IS NOT NULL"


def query_to_pandas(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def fit_logistic_newton(train_pdf):
    """Fit an unregularized logistic regression and return a function that predicts probabilities."""

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(MEASUREMENTS)]])

    x, weights = build_design_matrix(train_pdf), np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (train_pdf.is_fire.to_numpy(float) - p)
        )
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


@pytest.mark.parametrize(
    "verdicts, probability", [([], 1 / 2), ([(1, True), (2, True)], 3 / 4)]
)
def test_empty_or_single_class_labels_yield_constant_model_that_is_not_retrained(
    spark, tmp_path, verdicts, probability
):
    readings_df = create_df(
        spark, "sensor_readings", [(n, "a", at(n), 20.0 * n, 50.0, 0.1) for n in (1, 2)]
    )
    for label_rows in (verdicts, [(1, False)]):
        training.ensure_fire_model(
            readings_df, create_df(spark, "reading_verdicts", label_rows), str(tmp_path)
        )
        model = LogisticModel.load(spark, str(tmp_path))
        assert_same_rows(readings_df.select(model.probability()), [(probability,)] * 2)


def test_quality_report_compares_model_with_rule_baseline(spark):
    schema = "temperature double, humidity double, smoke double, is_fire boolean"
    labeled_df = create_df(
        spark,
        schema,
        [(20.0, 50.0, 0.9, True), (20.0, 50.0, 0.1, True), (20.0, 50.0, 0.1, False)],
    )
    report = (
        fire_model.quality_report(labeled_df, LogisticModel({}, 0.0)).first().asDict()
    )
    expected_metrics = {
        "model_precision": 2 / 3,
        "model_recall": 1,
        "rule_precision": 1,
        "rule_recall": 1 / 2,
    }
    assert report == pytest.approx(
        {"cases": 3, "model_log_loss": math.log(2), **expected_metrics}
    )


def test_confirmer_keeps_fires_and_removes_false_alarms(spark, medium_data):
    result_df = learning.learned_alarm_confirmer(spark, medium_data)
    holdout_sql = f"SELECT reading_id, device_id, is_fire {LABELED_READINGS_SQL} AND {RISK_PREDICATE} AND reading_id % 5 = 0"
    assert_matches_sql(
        result_df.drop("fire_score", "confirmed"), medium_data, holdout_sql
    )
    report = alarm_confirmer.build_quality_report(result_df).first()
    assert report.fires_kept >= 0.8 * report.fires
    assert report.false_alarms_removed >= 0.5 * report.false_alarms


def test_alarm_features_use_only_30_minute_lookback_window(spark):
    devices_df = create_df(
        spark, "devices", [(device_id, "site", None, None, None) for device_id in "ab"]
    )

    def build_features(*extra_rows):
        rows = [
            (1, "a", at(0), 50.0, 20.0, 0.9),
            (2, "b", at(-60), 50.0, 20.0, 0.9),
            *extra_rows,
        ]
        verdicts_df = create_df(
            spark, "reading_verdicts", [(1, not extra_rows), (2, not extra_rows)]
        )
        features_df = alarm_confirmer.build_alarm_features(
            create_df(spark, "sensor_readings", rows), verdicts_df, devices_df
        )
        return features_df.where("reading_id = 1").select(*alarm_confirmer.FEATURES)

    excluded_readings = [
        ("a", 1),
        ("b", 1),
        ("a", -1801),
        ("b", -1801),
        ("elsewhere", -5),
    ]
    assert_same_rows(
        build_features(
            *(
                (9 + n, d, at(s), 99.0, 5.0, 1.0)
                for n, (d, s) in enumerate(excluded_readings)
            )
        ),
        build_features(),
    )


def test_constant_humidity_yields_null_calibration_regardless_of_partitioning(spark):
    rows = [
        (n, f"d{n % 20}", at(n), 20.0, 40.01 + n % 20 * 1.37, n % 7 / 100)
        for n in range(1000)
    ]
    fits_df = device_models.fit_humidity_response(
        create_df(spark, "sensor_readings", rows).repartition(7)
    )
    assert_same_rows(fits_df, [(f"d{n}", 50, None, None, None) for n in range(20)])


def _compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in np.unique(labels)
    )


def _assign_to_nearest_centroid(points, labels):
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in cluster_ids]
    )
    return cluster_ids[((points[:, None] - centroids) ** 2).sum(2).argmin(1)]


def test_climate_cluster_inertia_is_close_to_best_kmeans_restart(spark, medium_data):
    result_df = learning.device_climate_clusters(spark, medium_data)
    mean_exprs = ", ".join(f"avg({name}) AS mean_{name}" for name in MEASUREMENTS)
    sql = f"""SELECT device_id, {mean_exprs} FROM sensor_readings WHERE {PLAUSIBLE_PREDICATE} AND NOT {RISK_PREDICATE}
        GROUP BY device_id HAVING count(*) >= 24"""
    assert_matches_sql(result_df.drop("cluster_no"), medium_data, sql)

    devices_pdf = result_df.toPandas()
    points = devices_pdf[list(CLIMATE_FEATURES)].to_numpy()
    labels = devices_pdf.cluster_no.to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(300):
        trial_labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(2)
            .argmin(1)
        )
        for _ in range(20):
            trial_labels = _assign_to_nearest_centroid(points, trial_labels)
        best_inertia = min(best_inertia, _compute_inertia(points, trial_labels))
    assert set(labels) == set(range(5))
    assert _compute_inertia(points, labels) <= 1.3 * best_inertia
    assert (_assign_to_nearest_centroid(points, labels) == labels).mean() >= 0.98


@pytest.mark.parametrize("temperatures", [[], [20.0] * 3, [20.0, 20.0, 21.0, 90.0]])
def test_fewer_than_k_distinct_climates_get_one_cluster_each(
    spark, tmp_path, temperatures
):
    climates_df = create_df(
        spark,
        ", ".join(f"{name} double" for name in CLIMATE_FEATURES),
        [(t, 50.0, 0.1) for t in temperatures],
    )
    ClimateClusterModel.fit(climates_df).save(spark, str(tmp_path))
    clusters_df = climates_df.select(
        ClimateClusterModel.load(spark, str(tmp_path)).nearest()
    ).distinct()
    assert_same_rows(
        clusters_df, [(cluster_id,) for cluster_id in range(len(set(temperatures)))]
    )


def test_forecast_halves_error_of_median_baseline(spark, medium_data):
    sql = """
        WITH levels AS (
            SELECT device_id, date_trunc('hour', ts) AS hour_start, median(temperature) AS actual,
                hour_start > (SELECT max(ts) FROM sensor_readings) - INTERVAL 24 HOUR AS is_test
            FROM sensor_readings WHERE temperature BETWEEN -40 AND 200 GROUP BY device_id, hour_start)
        SELECT device_id, hour_start, actual, usual FROM levels
        JOIN (SELECT device_id, median(actual) AS usual FROM levels WHERE NOT is_test
            GROUP BY device_id HAVING count(*) >= 24) USING (device_id)
        WHERE is_test"""
    result_df = learning.temperature_forecast(spark, medium_data)
    assert_matches_sql(
        result_df.drop("forecast"),
        medium_data,
        f"SELECT * EXCLUDE (usual) FROM ({sql})",
    )
    forecasts_pdf = result_df.toPandas()
    baseline_pdf = query_to_pandas(medium_data, sql)
    median_abs_error = (
        (forecasts_pdf.forecast - forecasts_pdf.actual).abs().median(skipna=False)
    )
    assert (
        median_abs_error
        <= (baseline_pdf.usual - baseline_pdf.actual).abs().median() / 2
    )


def test_forecast_ignores_past_outlier_and_holdout_day(spark):
    levels = [
        500.0 if hour == 5 or hour >= 48 else 20 + hour % 24 / 10 for hour in range(72)
    ]
    schema = "device_id string, hour_start timestamp_ntz, level double"
    history_df = create_df(
        spark,
        schema,
        [("a", at(hour * HOUR), level) for hour, level in enumerate(levels)],
    )
    assert_same_rows(
        forecast.backtest(history_df, at(71 * HOUR)).select("hour_start", "forecast"),
        [(at(hour * HOUR), 20 + hour % 24 / 10) for hour in range(48, 72)],
    )
