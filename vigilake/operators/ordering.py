"""Global sorting, row numbering and ranking without moving all data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import lookup_join
from vigilake.workspace import materialize


def sort_evenly(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df`, breaking ties by input partition so a skewed key can span several partitions."""
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.orderBy(*order_by, "_origin").drop("_origin")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers, ordered by `order_by`.

    Rows are numbered within each sorted partition, and only one summary row per partition is
    collected to compute offsets. The sorted rows are materialized first, since sorting again
    could produce different partition boundaries.
    """
    sorted_df = materialize(
        sort_evenly(df, order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_part")
    ]
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias(output_col))


def with_rank(df: DataFrame, score_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add `output_col` with the descending rank by non-null `score_cols`, with gaps after ties."""
    numbered = with_row_number(
        df, [F.desc(score_col) for score_col in score_cols], output_col
    )
    ranks = numbered.groupBy(*score_cols).agg(F.min(output_col).alias(output_col))
    return lookup_join(numbered.drop(output_col), ranks, score_cols).select(
        *df.columns, output_col
    )
