"""Run a batch job as a Structured Streaming query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigilake.plans.batches import DEFAULT_BATCHES, BatchJob
from vigilake.sources import folders
from vigilake.sources.batch_tables import BatchTable
from vigilake.sources.deliveries import Deliveries

BATCH_BYTES = 64 << 30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_inbox(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in `path` or its partition directories as a stream."""
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start_stream(
    job: BatchJob,
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `job` to `stream_df`, which may come from any streaming source.

    The query triggers every `trigger_interval`, such as "1 minute"; if omitted, it processes the
    available data and stops. It resumes from `checkpoint_dir`, which determines the batch IDs and
    must therefore be kept with the job's tables.
    """
    return _start_query(job, job.prepare(stream_df), checkpoint_dir, trigger_interval)


def replay(
    job: BatchJob,
    source: Deliveries,
    out: str,
    arrival: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream unprocessed data from `source` through `job` and return the job's result.

    The rows and columns the job needs are staged in `out`/inbox, because a stream cannot split a
    file across micro-batches. They are processed in about `num_batches` batches, or more if needed
    to stay within `max_batch_bytes`. If `arrival` is set, batches are ordered by that column.
    """
    spark = job.table.spark
    schema = job.prepare(source.read()).schema
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    inbox = BatchTable(spark, f"{out}/inbox", ddl)
    num_splits = 1 if arrival else num_batches

    def process_inbox() -> None:
        max_bytes = min(
            inbox.size(inbox.next_batch() - 1) // num_splits + 1, max_batch_bytes
        )
        options = {"maxBytesPerTrigger": str(max_bytes), "recursiveFileLookup": "true"}
        stream_df = read_inbox(spark, inbox.path, ddl, **options)
        _start_query(job, stream_df, f"{out}/progress").awaitTermination()

    start_id = inbox.next_batch()
    for delivery_id, df in source.batches(
        start_id, arrival, num_batches, job.repeatable
    ):
        prepared_df = job.prepare(df)
        too_few_files = prepared_df.rdd.getNumPartitions() < 2 * num_splits
        inbox.append(
            delivery_id,
            prepared_df.repartition(num_splits) if too_few_files else prepared_df,
        )
        process_inbox()
    if 0 < start_id == inbox.next_batch():
        process_inbox()
    return job.result()


def _start_query(
    job: BatchJob,
    prepared_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    if job.table.batches() and not folders.exists(job.table.spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{job.table.path} holds batches, but their progress is not at {checkpoint_dir}. "
            "Starting anew would take new rows for batches that are done."
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        job.accumulate(prepared_df)
        .writeStream.outputMode("update")
        .foreachBatch(job.apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    if job.state_partitions is None:
        return writer.start()
    # A query copies the session config at startup and keeps one state store per shuffle partition.
    conf = prepared_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, job.state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
