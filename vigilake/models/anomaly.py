"""Unsupervised anomaly scoring of user-days by the upper-tail probabilities of their counts.

The model is each feature's empirical tail distribution: the fraction of user-days at or above each
level. The score is the sum over all features of the surprisal, or negative log, of that fraction
(based on Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions", 2022).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.models.features import FEATURES
from vigilake.sources.tables import write_table

MODEL_SCHEMA = "feature string, level bigint, surprise double"

# Counts are binned into log-scale levels, which caps the model at 252 rows per feature.
_LEVELS_PER_DOUBLING = 4


def train(features_df: DataFrame, path: str) -> None:
    """Fit tail distributions to the output of `build_user_day_features` and save them to `path`."""
    levels_df = features_df.select(
        *(_quantize_feature(name).alias(name) for name in FEATURES)
    )
    histogram_df = (
        levels_df.unpivot([], None, "feature", "level")
        .groupBy("feature", "level")
        .count()
    )
    feature_window = Window.partitionBy("feature")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("level")))
    surprisal = F.log(F.sum("count").over(feature_window) / tail_count)
    write_table(
        histogram_df.select("feature", "level", surprisal.alias("surprise")), path
    )


def score(features_df: DataFrame, path: str) -> DataFrame:
    """Add `score` to the output of `build_user_day_features`, using the model saved at `path`.

    A level not seen in training falls back to the nearest lower level.
    """
    total = F.lit(0.0)
    for name, surprisals in _load_model(features_df.sparkSession, path).items():
        lookup = F.expr(
            f"array({', '.join(f'{surprisal!r}D' for surprisal in surprisals)})"
        )
        total += lookup[F.least(_quantize_feature(name), F.lit(len(surprisals) - 1))]
    return features_df.withColumn("score", total)


def _quantize_feature(feature: str) -> Column:
    return F.floor(F.log2(F.col(feature) + 1) * _LEVELS_PER_DOUBLING)


def _load_model(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """Load each feature's surprisal lookup table, indexed by level from 0 to the highest seen."""
    lookups: dict[str, list[float]] = {}
    for feature, level, surprisal in sorted(
        spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    ):
        lookup = lookups.setdefault(feature, [])
        lookup.extend((lookup[-1:] or [0.0]) * (level - len(lookup)))
        lookup.append(surprisal)
    return lookups
