"""Baseline, approximate and model-based queries over the tables in `data_dir`.

Trained models are saved under `out`, which defaults to a path in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilake.models import anomaly, baselines, classifier, peers, sequences, sketches
from vigilake.models.features import build_user_day_features
from vigilake.sources.tables import read_log, read_table
from vigilake.workspace import materialize, scratch_path


def user_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's daily call count with their trailing 7-day baseline."""
    return baselines.daily_baseline(read_log(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly call counts with a forecast from the preceding weeks."""
    return baselines.forecast_last_week(read_log(spark, data_dir))


def approx_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users, IP addresses and targets, and rolling 7-day users."""
    return sketches.daily_overview(read_log(spark, data_dir))


def approx_top_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses estimated to account for at least 0.1% of all failures."""
    return sketches.top_failure_sources(read_log(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time between a user's consecutive failures."""
    return sketches.failure_gap_quantiles(read_log(spark, data_dir))


def similar_access_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs that access mostly the same resources and could share a narrow role."""
    return peers.find_similar_users(read_log(spark, data_dir))


def user_behaviour_clusters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster users into five peer groups by their action distribution."""
    out = out or scratch_path(spark, "peer-groups")
    return peers.cluster_users(read_log(spark, data_dir), out)


def user_day_anomaly_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train an anomaly detection model and score each user-day."""
    model_path = f"{out or scratch_path(spark, 'anomaly')}/model"
    features = materialize(build_user_day_features(read_log(spark, data_dir)))
    anomaly.train(features, model_path)
    return anomaly.score(features, model_path).select(
        "user_name", "event_date", "calls", "failures", "addresses", "actions", "score"
    )


def compromise_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the latest week's cases with a classifier trained on earlier labelled cases."""
    out = out or scratch_path(spark, "classifier")
    cases = read_table(spark, data_dir, "case_labels")
    return classifier.score_newest_cases(read_log(spark, data_dir), cases, out)


def action_sequence_surprise(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each user-day by the surprisal of its action sequence."""
    out = out or scratch_path(spark, "sequences")
    return sequences.score_daily_surprisal(read_log(spark, data_dir), out)
