"""Intermediate tables stored in the directory shared by all executors."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.corpus import get_shuffle_partitions
from vigilake.workspace import materialize, staging

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Readers can split a file only between row groups, and a writer buffers a whole row group.
    "parquet.block.size": str(8 << 20),
}
_SOURCE_BYTES_PER_FILE, _FEWEST_FILES = 4 << 20, 8


@dataclass(frozen=True)
class StoredTable:
    """A stored DataFrame, its row count, and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any]


@contextmanager
def scratch_tables(source: DataFrame, purpose: str) -> Iterator["Scratch"]:
    """Yield scratch storage for an operator on `source`, in a new shared staging directory.

    The directory is deleted when the `with` block exits, so checkpoint results with `keep` first.
    """
    with staging(source.sparkSession, purpose) as staging_dir:
        yield Scratch(source, staging_dir)


class Scratch:
    """Stores each step as Parquet, so executor loss recomputes at most the step in progress."""

    def __init__(self, source: DataFrame, staging_dir: str):
        self._spark = source.sparkSession
        self._folder = staging_dir
        self._steps = count()
        estimated_bytes = (
            source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        self._files = max(estimated_bytes // _SOURCE_BYTES_PER_FILE, _FEWEST_FILES)

    def store(self, df: DataFrame, **metrics: Column) -> StoredTable:
        path = f"{self._folder}/{next(self._steps)}"
        observation = Observation()
        metrics["rows"] = F.count("*")
        aggregates = [value.alias(name) for name, value in metrics.items()]
        stored_df = write_table(
            self._compact(df).observe(observation, *aggregates), path
        )
        observed_metrics = observation.get
        return StoredTable(stored_df, observed_metrics.pop("rows"), observed_metrics)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` so that it no longer depends on any scratch table."""
        with _shuffle_cleanup(self._spark):
            return materialize(self._compact(df).select("*"))

    def _compact(self, df: DataFrame) -> DataFrame:
        """Repartition to avoid small files when there are far too many shuffle partitions."""
        is_overpartitioned = get_shuffle_partitions(self._spark) > 4 * self._files
        return df.repartition(self._files) if is_overpartitioned else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files as soon as its result is safely stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
