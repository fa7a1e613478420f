"""Read raw files into a DataFrame with one row per file and the file contents in `body`.

A path ending in `.parquet` is a table already packed in this layout, which is the efficient way to
store millions of small files. Any other path is a file, directory or glob of raw files, optionally
compressed. Spark skips zero-byte files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.text import format_template
from vigilake.functions.times import to_utc_ntz


def read_audit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON audit log files. Raw files use their modification time as `delivered_at`.

    A path ending in `.jsonl` is read as one record per line and supports files of any size. Each
    line is treated as a separate document, so a malformed line does not affect the others.
    """
    if is_table(path):
        return read_packed_files(spark, path, "audit_files")
    if path.rstrip("/").endswith(".jsonl"):
        lines_df = _read_raw_files(
            spark, path, whole=False, delivered_at=_modified_at()
        )
        return lines_df.withColumn("body", format_template('{{"Records":[{body}]}}'))
    return _read_raw_files(spark, path, delivered_at=_modified_at())


def read_resource_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON inventory snapshots.

    Raw files in the same directory belong to one account and use their modification time as
    `collected_at`. The account ID is the directory name if numeric, otherwise a hash of its path.
    """
    if is_table(path):
        return read_packed_files(spark, path, "resource_files")
    parent_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    account_id = F.coalesce(
        F.substring_index(parent_dir, "/", -1).try_cast("bigint"),
        F.xxhash64(parent_dir),
    )
    return _read_raw_files(
        spark, path, account_id=account_id, collected_at=_modified_at()
    )


def repartition_small_scan(files_df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, since parsing dominates the cost.

    Larger inputs are returned unchanged to avoid shuffling file contents.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() >= parallelism:
        return files_df
    return files_df.repartition(parallelism, "file_id", "body")


def is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_packed_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(path)


def raw_file_id() -> Column:
    return F.xxhash64("_metadata.file_path").alias("file_id")


def _read_raw_files(
    spark: SparkSession, path: str, whole: bool = True, **metadata_cols: Column
) -> DataFrame:
    return spark.read.text(path, wholetext=whole, recursiveFileLookup=True).select(
        raw_file_id(),
        F.col("_metadata.file_path").alias("path"),
        *(column.alias(name) for name, column in metadata_cols.items()),
        F.col("value").alias("body"),
    )


def _modified_at() -> Column:
    return to_utc_ntz(F.col("_metadata.file_modification_time"))
