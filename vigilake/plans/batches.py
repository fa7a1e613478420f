"""Base class and runner for jobs that update tables incrementally in batches."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from vigilake.sources.batch_tables import BatchTable
from vigilake.sources.deliveries import Deliveries

logger = logging.getLogger(__name__)

DEFAULT_BATCHES = 3


class BatchJob(ABC):
    """A job that merges numbered batches from a scheduler or a stream into target tables.

    Each batch reads the table state preceding it and writes `table` last, so a batch that is
    interrupted at any point can be retried with the same result.
    """

    table: BatchTable
    # Whether the job is idempotent, i.e. redelivered rows leave the tables unchanged.
    repeatable = False
    # Number of streaming state partitions required by a job that implements `accumulate`.
    state_partitions: int | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply row-level filters and projections. Runs first to allow pushdown to the scan."""
        return rows

    def accumulate(self, stream: DataFrame) -> DataFrame:
        """Aggregate a stream of prepared rows, for jobs that keep history in Spark's state store."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one prepared batch."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one prepared batch unless it is already committed. Batch IDs must increase."""
        if batch_id not in self.table.batches():
            logger.info("Merging batch %d into %s", batch_id, self.table.path)
            self.merge(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current contents of the target table."""
        return self.table.read()


def load_in_batches(
    job: BatchJob,
    source: Deliveries,
    arrival_col: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run `job` on new data from `source`, split into `num_batches` batches by `arrival_col`."""
    for batch_id, batch in source.batches(
        job.table.next_batch(), arrival_col, num_batches, job.repeatable
    ):
        job.apply(job.prepare(batch), batch_id)
    return job.result()
