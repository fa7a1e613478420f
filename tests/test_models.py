"""Test approximate aggregates against exact values, and trained models against held-out data."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    call,
    column,
    create_database,
    failure,
    frame,
    log,
    read_text,
    rows,
)
from vigilake.models import (
    anomaly,
    baselines,
    classifier,
    peers,
    queries,
    sequences,
    sketches,
)
from vigilake.models.features import build_user_day_features
from vigilake.sources.tables import read_log

DAY = 86400


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def tables(data_dir):
    return create_database(data_dir)


def roc_area(labeled_scores):
    """Return the ROC AUC: the probability that a compromised case outscores a clean one."""
    positives, negatives = (
        np.array([s for s, label in labeled_scores if label is v])
        for v in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_daily_estimates_are_within_five_percent(spark, data_dir, tables):
    exact = tables.sql(
        """
        SELECT event_time::DATE AS day, count(*), count(DISTINCT user_name),
            count(DISTINCT ip_address), count(DISTINCT nullif(resource_id, 'unknown')),
            (SELECT count(DISTINCT user_name) FROM access_logs w
                WHERE w.event_time::DATE BETWEEN day - 6 AND day)
        FROM access_logs WHERE event_time IS NOT NULL GROUP BY day ORDER BY day"""
    ).fetchall()
    estimated = rows(queries.approx_daily_overview(spark, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_daily_estimates_count_empty_strings_but_not_nulls():
    calls = log(call(0, ""), call(DAY, "bo"), call(7 * DAY, None, None), call(None))
    metrics = [row[1:] for row in rows(sketches.daily_overview(calls))]
    assert metrics == [(1, 1, 1, 0, 1), (1, 1, 1, 0, 2), (1, 0, 0, 0, 1)]


def test_top_sources_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 400_000, F.col("id")
    address = (
        F.when(row_id % 10 == 1, "heavy")
        .when(row_id % 1000 == 2, "just enough")
        .when(row_id % 2500 == 3, "too few")
        .otherwise(row_id.cast("string"))
    )
    calls = spark.range(total).select(
        address.alias("ip_address"), F.lit("fail").alias("status")
    )
    assert rows(sketches.top_failure_sources(calls)) == [
        ("heavy", pytest.approx(40_000, abs=total / 2000), total),
        ("just enough", pytest.approx(400, abs=total / 2000), total),
    ]
    assert rows(sketches.top_failure_sources(log(call(0)))) == []


def test_gap_quantile_rank_error_is_within_one_percent(spark, data_dir, tables):
    exact = tables.sql(
        """
        SELECT event_time::DATE, list(gap ORDER BY gap)
        FROM (
            SELECT *, epoch(event_time - lag(event_time)
                OVER (PARTITION BY user_name ORDER BY event_time)) AS gap
            FROM (SELECT DISTINCT user_name, event_time FROM access_logs WHERE status = 'fail'))
        WHERE gap IS NOT NULL AND user_name IS NOT NULL GROUP BY 1 ORDER BY 1"""
    ).fetchall()
    estimated = rows(queries.approx_gap_quantiles(spark, data_dir))
    for (day, count, *quantiles), (expected_day, gaps) in zip(
        estimated, exact, strict=True
    ):
        assert (day, count) == (expected_day, len(gaps))
        for quantile, value in zip((0.1, 0.5, 0.9), quantiles):
            rank_errors = [
                abs(rank - quantile * count)
                for rank, gap in enumerate(gaps, 1)
                if gap == value
            ]
            assert min(rank_errors) <= 0.01 * count + 1


def test_constant_baseline_has_zero_standard_deviation():
    calls = log(*(call(day * DAY) for day in [*range(8), 7, 7]))
    assert [row[2:] for row in rows(baselines.daily_baseline(calls))] == [
        (3, 1.0, 0.0, None)
    ]


def test_forecast_mae_is_at_most_half_of_constant_baseline(spark, data_dir, tables):
    hours, call_counts, forecast = zip(
        *rows(queries.hourly_volume_forecast(spark, data_dir))
    )
    hourly_counts = tables.sql("""
        SELECT date_trunc('hour', event_time), count(*) FROM access_logs
        WHERE lower(user_name) <> 'admin' GROUP BY 1""")
    exact = dict(hourly_counts.fetchall())
    assert len(hours) == 168 and list(call_counts) == [
        exact.get(hour, 0) for hour in hours
    ]
    baseline = np.mean(
        [exact.get(hours[0] - timedelta(hours=n + 1), 0) for n in range(21 * 24)]
    )
    assert (
        np.abs(np.subtract(call_counts, forecast)).mean()
        <= np.abs(call_counts - baseline).mean() / 2
    )


def test_old_outlier_rows_do_not_change_forecast(spark, data_dir):
    calls = read_log(spark, data_dir)
    outliers = log(*(call(-days * DAY) for days in (9, 365, 20_156)))
    expected, actual = (
        rows(baselines.forecast_last_week(df)) for df in (calls, calls.union(outliers))
    )
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_held_out_week_does_not_leak_into_forecast():
    training_calls = [call(hour * 3600) for hour in range(0, 14 * 24, 5)]
    quiet_week = [call(20 * DAY)]
    busy_week = [call(hour * 3600) for hour in range(14 * 24, 21 * 24)]
    forecasts = [
        baselines.forecast_last_week(log(*training_calls, *week))
        for week in (quiet_week, busy_week)
    ]
    assert rows(forecasts[0].drop("calls")) == rows(forecasts[1].drop("calls"))
    assert (
        column(baselines.forecast_last_week(log(*busy_week)), "forecast") == [0.0] * 168
    )
    assert (
        rows(baselines.forecast_last_week(log(call(0, "Admin"), call(0, None)))) == []
    )


def test_user_clusters_are_compact_and_distances_are_exact(
    spark, data_dir, tables, tmp_path
):
    result = queries.user_behaviour_clusters(spark, data_dir, str(tmp_path))
    users, call_counts, clusters, distances = zip(*rows(result))
    counts = tables.sql("SELECT user_name, action FROM access_logs").df().value_counts()
    counts = counts.unstack(fill_value=0).sort_index()
    counts = counts[counts.sum(axis=1) >= 20]
    assert (list(users), list(call_counts)) == (
        list(counts.index),
        list(counts.sum(axis=1)),
    )

    profiles, clusters = counts.to_numpy() / np.array(call_counts)[:, None], np.array(
        clusters
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (
        np.square(distances).sum()
        <= np.square(profiles - profiles.mean(axis=0)).sum() / 2
    )
    saved_centroids = spark.read.parquet(str(tmp_path / "mean_profiles"))
    assert column(saved_centroids, "mean_share") == pytest.approx(
        sorted(centroids[centroids > 0])
    )


def test_each_action_has_its_own_feature_dimension(spark, tmp_path):
    """Two groups of users differ only in two of 600 actions."""
    calls = spark.range(120 * 700).selectExpr(
        "string(id div 700) AS user_name",
        "format_string('%03d', if(id % 700 < 600, id % 700, 256 << int(id div 42000))) AS action",
    )
    result = peers.cluster_users(calls, str(tmp_path))
    assert column(result.groupBy("cluster").count(), "count") == [60, 60]
    assert max(column(result, "distance")) < 1e-6


def test_identical_profiles_share_a_cluster(tmp_path):
    user_actions = {"ana": "abcdefg", "bo": "abcdefg" * 2, "cy": "aaaaaaa", "idle": "a"}
    calls = log(
        *(
            call(0, user, action=action)
            for user in user_actions
            for action in user_actions[user]
        )
    )
    ana, bo, cy = rows(peers.cluster_users(calls, str(tmp_path), least_calls=5))
    assert ana[2] == bo[2] != cy[2]
    assert [ana[3], bo[3], cy[3]] == pytest.approx([0, 0, 0], abs=1e-7)


def test_anomaly_scores_detect_compromised_days_without_labels(spark, data_dir, tables):
    scored = rows(queries.user_day_anomaly_scores(spark, data_dir))
    exact = tables.sql(
        """
        SELECT user_name, event_time::DATE, count(*), count(*) FILTER (status = 'fail'),
            count(DISTINCT ip_address), count(DISTINCT action)
        FROM access_logs WHERE user_name IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""
    )
    assert [row[:-1] for row in scored] == sorted(exact.fetchall())
    scores = {row[:2]: row[-1] for row in scored}
    cases = tables.sql(
        "SELECT (user_name, case_date), compromised FROM case_labels"
    ).fetchall()
    assert (
        roc_area(
            [
                (scores[user_day], label)
                for user_day, label in cases
                if user_day in scores
            ]
        )
        >= 0.75
    )


def test_saved_anomaly_model_scores_later_days(tmp_path):
    training_calls = log(*(call(day * DAY) for day in range(9)), *[failure(0)] * 3)
    anomaly.train(build_user_day_features(training_calls), str(tmp_path / "model"))
    later_calls = log(call(50 * DAY, "calm"), *[failure(50 * DAY, "wild")] * 500)
    scored = anomaly.score(
        build_user_day_features(later_calls), str(tmp_path / "model")
    )
    scores = dict(rows(scored, "user_name", "score"))
    assert scores["calm"] == 0 and 0 < scores["wild"] < math.inf


def test_classifier_ranks_held_out_cases(spark, data_dir, tables, tmp_path):
    scored = rows(queries.compromise_classifier(spark, data_dir, str(tmp_path)))
    held_out = tables.sql(
        """
        SELECT case_id, user_name, case_date,
            (SELECT count(*) FROM access_logs l
                WHERE l.user_name = c.user_name AND event_time::DATE = case_date), compromised
        FROM case_labels c QUALIFY case_date > max(case_date) OVER () - 7 ORDER BY 1"""
    ).fetchall()
    assert [row[:-1] for row in scored] == [row[:-1] for row in held_out]
    auc = roc_area([(row[-1], case[-1]) for row, case in zip(scored, held_out)])
    assert auc >= 0.85
    assert json.loads(read_text(tmp_path / "quality"))["roc_area"] == pytest.approx(auc)


def test_held_out_labels_and_later_calls_do_not_leak(tmp_path):
    def predict_probabilities(label, *later_calls):
        case_specs = {
            1: (0, False),
            2: (1, True),
            3: (10, label),
            4: (10, None),
            5: (11, label),
        }
        cases = [
            (n, "ana", START.date() + timedelta(day), v)
            for n, (day, v) in case_specs.items()
        ]
        calls = log(call(0), failure(DAY), failure(10 * DAY), *later_calls)
        scored = classifier.score_newest_cases(
            calls, frame(cases, "case_labels"), str(tmp_path)
        )
        return [
            probability for _, probability in rows(scored, "case_id", "probability")
        ]

    baseline = predict_probabilities(True)
    assert baseline[0] == baseline[1] > baseline[2]
    assert predict_probabilities(False, failure(12 * DAY)) == baseline


def test_markov_chain_scores_unseen_transitions():
    def count_transitions(actions):
        calls = [
            call(index * 5000, action=action) for index, action in enumerate(actions)
        ]
        return sequences.count_daily_transitions(log(*calls))

    model = sequences.fit_markov_chain(count_transitions("aab"))
    ((*_, transitions, mean, maximum),) = rows(
        sequences.score(count_transitions("abazb"), model)
    )
    surprisals = -np.log([2 / 4, 1 / 2, 1 / 4, 1 / 2])
    assert (transitions, mean, maximum) == pytest.approx(
        (4, surprisals.mean(), surprisals.max())
    )
