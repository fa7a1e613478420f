"""Account compromise classifier, trained on the daily activity of analyst-labeled cases."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import event_date, all_not_null
from vigilake.models.features import FEATURES, build_user_day_features
from vigilake.operators.joins import lookup_join, prefilter_by_keys
from vigilake.sources.folders import validate_overwrite_path
from vigilake.workspace import checkpoint, materialize

logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 7

_REGULARIZATION = 0.01
_PRIOR_WEIGHT = 0.5


def score_newest_cases(
    log_df: DataFrame,
    cases_df: DataFrame,
    output_dir: str,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Train on older cases and score those from the last `held_out_days` days.

    Saves the model to `output_dir`/model and its holdout metrics to `output_dir`/quality.
    """
    case_features = checkpoint(
        with_case_features(log_df, cases_df), newest=F.max("case_date")
    )
    is_held_out = (
        F.datediff(F.lit(case_features.metrics["newest"]), "case_date") < held_out_days
    )
    train(case_features.frame.where(~is_held_out), f"{output_dir}/model")
    scored_df = materialize(
        score(case_features.frame.where(is_held_out), f"{output_dir}/model")
    )
    report_quality(scored_df, f"{output_dir}/quality")
    return scored_df.select("case_id", "user_name", "case_date", "calls", "probability")


def with_case_features(log_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Join each case to the `FEATURES` for its user and date, all 0 if there were no calls."""
    case_keys = checkpoint(
        cases_df.select("user_name", F.col("case_date").alias("event_date")).distinct()
    )
    features_df = build_user_day_features(
        prefilter_by_keys(log_df.select("*", event_date()), case_keys)
    )
    features_df = features_df.join(case_keys.frame, ["user_name", "event_date"], "semi")
    lookup_df = features_df.withColumnRenamed("event_date", "case_date")
    return lookup_join(cases_df, lookup_df, ["user_name", "case_date"], "left").fillna(
        0, FEATURES
    )


def train(features_df: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labeled cases and save it to `path`.

    One all-zero example per class, with weight 0.5, is added as a prior so that the model stays
    uncertain instead of failing when there are few labels or only one class.
    """
    examples_df = features_df.where(all_not_null("compromised")).select(
        *FEATURES,
        F.col("compromised").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior_df = features_df.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0) for _ in FEATURES), F.col("id").cast("double"), F.lit(_PRIOR_WEIGHT)
    )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION, weightCol="weight", tol=1e-4
    )
    model = estimator.fit(_with_feature_vector(examples_df.union(prior_df)))
    model.write().overwrite().save(
        validate_overwrite_path(features_df.sparkSession, path)
    )


def score(features_df: DataFrame, path: str) -> DataFrame:
    """Add the compromise `probability` to rows of `FEATURES`, using the model saved at `path`."""
    predictions_df = LogisticRegressionModel.load(path).transform(
        _with_feature_vector(features_df)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions_df.select(*features_df.columns, probability.alias("probability"))


def report_quality(scored_df: DataFrame, path: str) -> None:
    """Log and save the label counts of `scored_df`, and its ROC AUC if both classes are present."""
    label = F.col("compromised")
    num_compromised, num_clean = scored_df.agg(
        F.count_if(label), F.count_if(~label)
    ).first()
    auc = None
    if num_compromised and num_clean:
        labeled_df = scored_df.where(all_not_null("compromised")).withColumn(
            "label", label.cast("double")
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(labeled_df)
    logger.info(
        "Held-out cases: %d compromised, %d clean, ROC area %s",
        num_compromised,
        num_clean,
        auc,
    )
    scored_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_compromised).alias("compromised_cases"),
        F.lit(num_clean).alias("clean_cases"),
        F.lit(auc).cast("double").alias("roc_area"),
    ).write.json(
        validate_overwrite_path(scored_df.sparkSession, path), mode="overwrite"
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a `features` vector with the log1p and a nonzero indicator of each count."""
    counts = [F.col(name) for name in FEATURES]
    values = [*map(F.log1p, counts), *(F.signum(count) for count in counts)]
    return df.withColumn("features", array_to_vector(F.array(*values)))
