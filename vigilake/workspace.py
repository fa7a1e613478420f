"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_BYTES_PER_VALUE = 16


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="vigilake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new `scratch_path` and delete it recursively on exit."""
    path = scratch_path(spark, purpose)
    try:
        yield path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame whose uncompressed size is known to be at most `size` bytes."""

    frame: DataFrame
    size: int


@dataclass(frozen=True)
class Checkpoint(SizedFrame):
    """A checkpointed DataFrame with per-column sizes in bytes and any observed metrics."""

    column_sizes: Mapping[str, int]
    metrics: Mapping[str, Any]

    def select(self, *names: str, **aliases: str) -> "Checkpoint":
        """Select columns by name; pass `new="old"` to select and rename a column."""
        source_cols = {**{name: name for name in names}, **aliases}
        sizes = {
            name: self.column_sizes[source] for name, source in source_cols.items()
        }
        frame = self.frame.select(*source_cols.values()).toDF(*source_cols)
        return Checkpoint(frame, sum(sizes.values()), sizes, self.metrics)

    def where(self, condition: Column | str) -> "Checkpoint":
        """Filter rows, keeping the existing sizes as upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def value_bytes(field: StructField) -> Column:
    """Estimate the in-memory bytes of each value of `field`, including a share of row overhead."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name)) + _BYTES_PER_VALUE
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.zeroifnull(F.octet_length(F.to_json(field.name))) + _BYTES_PER_VALUE
    return F.lit(_BYTES_PER_VALUE)


def checkpoint(frame: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint `frame`, collecting column sizes and the `metrics` aggregates in the same pass."""
    observation = Observation()
    size_exprs = {
        f"_bytes_{field.name}": F.sum(value_bytes(field)) for field in frame.schema
    }
    agg_exprs = [expr.alias(name) for name, expr in {**size_exprs, **metrics}.items()]
    checkpointed_df = materialize(frame.observe(observation, *agg_exprs))
    observed_metrics = observation.get
    column_sizes = {
        name: observed_metrics.pop(f"_bytes_{name}") or 0 for name in frame.columns
    }
    return Checkpoint(
        checkpointed_df, sum(column_sizes.values()), column_sizes, observed_metrics
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, truncating its lineage."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
