"""Read input tables and write results as Parquet or text."""

from pyspark.sql import DataFrame, SparkSession

from vigilake import schemas
from vigilake.functions.calls import event_date
from vigilake.sources.deliveries import Deliveries
from vigilake.sources.folders import validate_overwrite_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_logs")


def get_delivery_tracker(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> Deliveries:
    """Return an input table's tracker for the incremental job that writes to `output_dir`."""
    return Deliveries(
        spark,
        table_path(data_dir, name),
        schemas.TABLE_SCHEMAS[name],
        f"{output_dir}/deliveries",
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.parquet(validate_overwrite_path(df.sparkSession, path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_by_date(df: DataFrame, path: str) -> DataFrame:
    """Like `write_table`, but partition by `event_date`, with null dates in their own partition.

    Rebalancing produces evenly sized files and splits skewed dates across multiple tasks.
    """
    dated_df = df.select("*", event_date())
    (
        dated_df.hint("rebalance", "event_date")
        .write.partitionBy("event_date")
        .option("partitionOverwriteMode", "static")
        .parquet(validate_overwrite_path(df.sparkSession, path), mode="overwrite")
    )
    return df.sparkSession.read.schema(dated_df.schema).parquet(path).drop("event_date")


def write_text(lines_df: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column as text, overwriting `path`."""
    lines_df.write.mode("overwrite").text(
        validate_overwrite_path(lines_df.sparkSession, path)
    )
