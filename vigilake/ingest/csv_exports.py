"""Load CSV exports as typed access log and inventory DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vigilake.functions.text import empty_to_null
from vigilake.ingest.records import has_unreadable_time
from vigilake.schemas import LOG_COLUMNS, RESOURCE_COLUMNS
from vigilake.sources.flat_csv import LOG_HEADER, decode_log, decode_resources
from vigilake.sources.quarantine import Quarantine
from vigilake.workspace import materialize


def load_log(
    lines: DataFrame, quarantine: Quarantine, only: Column | None = None
) -> DataFrame:
    """Parse CSV `lines` into access log rows with `file_id`, optionally filtered by `only`.

    Rows with an unparseable timestamp stay in the log with a null `event_time` and are also
    quarantined.
    """
    observation = Observation()
    calls = decode_log(select_by_header(lines, LOG_HEADER)).observe(
        observation, F.count("*").alias("items_read")
    )
    materialized = materialize(
        calls if only is None else calls.where(only | has_unreadable_time())
    )
    quarantined_count = quarantine.put(
        "unreadable_times", materialized.where(has_unreadable_time())
    )
    quarantine.report("log_csv", **observation.get, unreadable_times=quarantined_count)
    return (materialized if only is None else materialized.where(only)).select(
        "file_id", *LOG_COLUMNS
    )


def load_resources(lines: DataFrame) -> DataFrame:
    """Parse CSV `lines` into inventory rows with `file_id`."""
    return decode_resources(select_by_header(lines, RESOURCE_COLUMNS))


def select_by_header(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select `file_id` and the string fields `column_names` from `read_csv_lines` output.

    Empty or missing fields become null.
    """

    def extract_field(name: str) -> Column:
        index = F.array_position("header", name).cast("int") - 1
        return empty_to_null(F.get("fields", index)).alias(name)

    return lines.select("file_id", *map(extract_field, column_names))
