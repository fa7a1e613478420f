"""Helpers for building small test DataFrames and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilake.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 9)

# Disable auto broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def to_arrow_table(records: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(records: Iterable[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from `records`. `schema` is a DDL string or an input table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        to_arrow_table(records, schema), schema
    )


def call(
    seconds, user="ana", ip="a", action="GetObject", target="unknown", status="success"
):
    """Build an access log row timestamped `seconds` after `START`."""
    return (at(seconds), user, ip, action, target, status)


def login(seconds, user="ana", ip="a", status="success"):
    return call(seconds, user, ip, "ConsoleLogin", status=status)


def failure(seconds, user="ana", ip="a"):
    return login(seconds, user, ip, "fail")


def log(*events: tuple) -> DataFrame:
    return frame(events, "access_logs")


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted(map(tuple, records), key=nulls_first_key)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect `result` as sorted tuples, nulls first, selecting only `columns` if given."""
    return sort_rows((result.select(*columns) if columns else result).collect())


def column(result: DataFrame, name: str) -> list:
    return [value for (value,) in rows(result, name)]


def read_text(output_dir: Path) -> str:
    """Read and concatenate the part files of a Spark output directory in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def create_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches(result: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    assert result.columns == expected.columns
    actual_rows = rows(result)
    expected_rows = sort_rows(expected.fetchall())
    assert expected_rows, "the input does not exercise this job"
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


@contextmanager
def settings(changed: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)
