"""Incremental ingestion of a Parquet table in numbered batches, processing each file once."""

import json
import re
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.sources import folders

_GLOB_METACHARACTERS = re.compile(r"([\\*?\[\]{}])")
_SEALED_MARKER = ".sealed"


class Deliveries:
    """Tracks which files in `table_path` belong to which batches, using `manifest_dir` for state.

    Each run records the new files and their batch boundaries in a manifest before processing any
    rows. A resumed run therefore reproduces the same batches even if the table has grown, and new
    files get the next batch IDs. As in Spark's file source, a new file name is treated as new data.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, schema: str, manifest_dir: str
    ) -> None:
        self._spark = spark
        self._table = table_path
        self._schema = schema
        self._folder = manifest_dir

    def batches(
        self,
        start_id: int,
        arrival_col: str | None = None,
        num_batches: int = 1,
        repeatable: bool = False,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Register new files, then yield `(batch_id, df)` for each batch from `start_id` onward.

        New files are split into `num_batches` equal-width ranges of `arrival_col`, a non-null
        integer or timestamp column, or form a single batch if it is omitted. A file rewritten under
        the same name (detected by size) raises an error, unless `repeatable` indicates that its
        rows are safe to reprocess.
        """
        manifests = self._notes()
        num_planned = sum(len(manifest["cuts"]) + 1 for manifest in manifests)
        if num_planned < start_id:
            raise FileNotFoundError(
                f"{start_id} batches are done, but their progress is not at {self._folder}. "
                "Starting anew would take new rows for batches that are done."
            )
        seen_files = {
            path: size
            for manifest in manifests
            for path, size in manifest["files"].items()
        }
        new_files = {
            path: size for path, size in self._files() if seen_files.get(path) != size
        }
        if not repeatable and (modified_paths := new_files.keys() & seen_files.keys()):
            raise ValueError(
                f"{min(modified_paths)} has changed since its rows were counted."
            )
        if new_files:
            boundaries = (
                self._cuts(self.read(new_files), arrival_col, num_batches)
                if arrival_col
                else []
            )
            manifests.append({"files": new_files, "cuts": boundaries})
            folders.write_file(
                self._spark, f"{self._folder}/{num_planned}", json.dumps(manifests[-1])
            )
            folders.touch(self._spark, f"{self._folder}/{num_planned}{_SEALED_MARKER}")

        ranges = [
            (manifest, *bounds)
            for manifest in manifests
            for bounds in pairwise([None, *manifest["cuts"], None])
        ]
        for batch_id, (manifest, lower_bound, upper_bound) in enumerate(
            ranges[start_id:], start_id
        ):
            batch_df = self.read(manifest["files"])
            if lower_bound is not None:
                batch_df = batch_df.where(F.col(arrival_col) > lower_bound)
            if upper_bound is not None:
                batch_df = batch_df.where(F.col(arrival_col) <= upper_bound)
            yield batch_id, batch_df

    def read(self, files: dict[str, int] | None = None) -> DataFrame:
        """Read `files`, or the entire table if omitted, including partition columns."""
        reader = self._spark.read.schema(self._schema)
        if files is None or folders.is_file(self._spark, self._table):
            df = reader.parquet(self._table)
        else:
            paths = [_GLOB_METACHARACTERS.sub(r"\\\1", path) for path in files]
            df = reader.option("basePath", self._table).parquet(*paths)
        return df.select(*StructType.fromDDL(self._schema).names)

    def _notes(self) -> list[dict]:
        names = folders.list_entries(self._spark, self._folder)
        start_ids = sorted(
            int(name.removesuffix(_SEALED_MARKER))
            for name in names
            if name.endswith(_SEALED_MARKER)
        )
        return [
            json.loads(folders.read_file(self._spark, f"{self._folder}/{n}"))
            for n in start_ids
        ]

    def _files(self) -> list[tuple[str, int]]:
        files_df = self._spark.read.format("binaryFile").load(
            self._table, recursiveFileLookup=True
        )
        return sorted(files_df.select("path", "length").collect())

    @staticmethod
    def _cuts(df: DataFrame, arrival_col: str, num_batches: int) -> list[str]:
        low, high = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
        boundary_indices = range(1, num_batches) if low is not None else ()
        return [str(low + (high - low) * i // num_batches) for i in boundary_indices]
