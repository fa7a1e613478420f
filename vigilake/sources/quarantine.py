"""Quarantine storage for input that needs manual review."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake.sources.folders import write_file
from vigilake.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """A directory with one Parquet table per issue type, optionally partitioned by batch."""

    path: str
    batch_id: int | None = None

    def put(self, issue_type: str, df: DataFrame) -> int:
        """Write `df`, overwriting output from any previous attempt, and return the row count."""
        partition = "" if self.batch_id is None else f"/batch={self.batch_id}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        write_table(observed_df, f"{self.path}/{issue_type}{partition}")
        return observation.get["rows"]

    def report(self, source: str, **counts: int) -> None:
        """Log the processing counts for `source` and save them as JSON under `counts/`."""
        name = source if self.batch_id is None else f"{source}-{self.batch_id}"
        logger.info("%s: %s", name, counts)
        write_file(
            SparkSession.active(), f"{self.path}/counts/{name}.json", json.dumps(counts)
        )


def get_quarantine(output_dir: str, batch_id: int | None = None) -> Quarantine:
    """Return the quarantine for the job that writes to `output_dir`."""
    return Quarantine(f"{output_dir}/quarantine", batch_id)
