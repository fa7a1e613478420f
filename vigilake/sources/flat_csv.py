"""CSV readers and writers for the flattened log and inventory passed from parsing to detection."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.delimited import (
    format_csv_line,
    format_boolean,
    parse_boolean,
    parse_port,
)
from vigilake.functions.text import empty_to_null
from vigilake.functions.times import format_plain_time, parse_plain_time
from vigilake.schemas import LOG_COLUMNS, RESOURCE_COLUMNS
from vigilake.sources.folders import validate_overwrite_path

LOG_HEADER = ("timestamp", "user", "ip_address", "action", "resource_id", "status")

_BOOLEAN_COLUMNS = ("public_access", "encryption", "monitoring_enabled")
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROWS_PER_PARTITION = 1 << 33


def write_log_csv(log_df: DataFrame, path: str) -> int:
    """Write the access log as CSV, overwriting `path`, and return the row count."""
    formatted_df = log_df.withColumn(
        "event_time", format_plain_time(F.col("event_time"))
    )
    return _write(formatted_df.select(*LOG_COLUMNS).toDF(*LOG_HEADER), path)


def write_resource_csv(resources_df: DataFrame, path: str) -> int:
    """Write the inventory as CSV, overwriting `path`, and return the row count."""
    formatted_df = resources_df.withColumns(
        {name: format_boolean(F.col(name)) for name in _BOOLEAN_COLUMNS}
    )
    return _write(formatted_df.select(*RESOURCE_COLUMNS), path)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an access log written by `write_log_csv`."""
    return decode_log(_read_csv(spark, path, LOG_HEADER)).select(*LOG_COLUMNS)


def read_resource_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an inventory written by `write_resource_csv`."""
    return decode_resources(_read_csv(spark, path, RESOURCE_COLUMNS))


def decode_log(raw_df: DataFrame) -> DataFrame:
    """Parse `LOG_HEADER` strings into log columns, keeping the unparsed timestamp in `raw_time`."""
    renamed_df = raw_df.withColumnsRenamed(
        {"timestamp": "raw_time", "user": "user_name"}
    )
    return renamed_df.withColumn("event_time", parse_plain_time(F.col("raw_time")))


def decode_resources(raw_df: DataFrame) -> DataFrame:
    """Parse the inventory's boolean and port columns from strings. Invalid values become null."""
    boolean_cols = {name: parse_boolean(F.col(name)) for name in _BOOLEAN_COLUMNS}
    return raw_df.withColumns(
        {**boolean_cols, "port_open": parse_port(F.col("port_open"))}
    )


def _write(df: DataFrame, path: str) -> int:
    """Write CSV with the text writer, since Spark's CSV writer converts LF in values to CRLF."""
    spark = df.sparkSession
    header = ",".join(df.columns)
    observation = Observation()
    line = format_csv_line(*(F.col(name).cast("string") for name in df.columns))
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    options = {"lineSep": "\r\n", "maxRecordsPerFile": "0"}
    lines_df = df.observe(observation, F.count("*").alias("rows")).select(
        F.concat_ws("\r\n", F.when(is_first_row, header), line)
    )
    lines_df.write.mode("overwrite").options(**options).text(
        validate_overwrite_path(spark, path)
    )
    if not observation.get["rows"]:
        header_df = spark.range(1, numPartitions=1).select(F.lit(header))
        header_df.write.mode("overwrite").options(**options).text(path)
    return observation.get["rows"]


def _read_csv(spark: SparkSession, path: str, header: tuple[str, ...]) -> DataFrame:
    """Read CSV files as string columns, preserving line breaks in quoted values.

    This requires multiLine, which reads each file in a single task, just as it was written. A CRLF
    line separator would also normalize CRLF inside values, so records are split on LF and the
    trailing carriage return is trimmed from the last field.
    """
    *leading_cols, last_col = header
    schema = ", ".join(f"`{name}` string" for name in [*leading_cols, f"{last_col}\r"])
    raw_df = spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\n",
    )
    return raw_df.toDF(*header).withColumn(
        last_col, empty_to_null(F.rtrim(last_col, F.lit("\r")))
    )
