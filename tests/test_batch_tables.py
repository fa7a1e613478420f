"""Tests for tables written incrementally by batch ID."""

import pytest

from tests.support import START, at, column, frame, rows
from vigilake.sources import folders
from vigilake.sources.batch_tables import BatchTable, DatePartitionedTable, UpsertTable

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(**values):
    return frame(values.items(), KEY_VALUE_SCHEMA)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert (table.read().columns, rows(table.read())) == (["key", "value"], [])
    table.append(0, make_key_value_df(a=1))
    table.append(0, make_key_value_df(a=2))
    table.append(1, make_key_value_df())
    table.append(5, make_key_value_df(b=3))
    assert rows(table.read()) == [("a", 1), ("b", 3)]
    assert rows(table.read(before=5)) == [("a", 1)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.append(4, make_key_value_df())


def test_uncommitted_batch_is_invisible_and_overwritten_on_retry(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    table.append(0, make_key_value_df(a=1))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "touch", lambda spark, location: None)
        table.append(1, make_key_value_df(b=2))
    assert rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="cut short"):
        table.append(2, make_key_value_df())
    table.append(1, make_key_value_df(b=2))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_late_and_null_timestamp_events_are_partitioned_by_event_date(spark, tmp_path):
    schema = "event_time timestamp_ntz, name string"
    table = DatePartitionedTable(spark, str(tmp_path / "table"), schema)
    table.append(0, frame([(at(0), "first"), (None, "undated")], schema))
    table.append(1, frame([(at(86400), "next day"), (at(1), "late")], schema))
    first_day_df = table.read_dates([START.date()])
    assert column(first_day_df, "name") == ["first", "late"]
    assert all("event_date=2025-03-09" in path for path in first_day_df.inputFiles())
    assert column(table.read_dates([None]), "name") == ["undated"]
    assert rows(table.read_dates([at(-1).date()])) == []


@pytest.mark.parametrize("compact_after", [3, 16])
def test_upserts_and_deletes(spark, tmp_path, compact_after):
    table = UpsertTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], compact_after
    )
    table.upsert(0, make_key_value_df(a=1, b=1, c=1))
    table.upsert(1, make_key_value_df(a=2, b=None), remove=make_key_value_df(b=1, c=1))
    assert rows(table.read()) == [("a", 2), ("b", None)]
    table.upsert(2, make_key_value_df(d=4))
    table.upsert(3, make_key_value_df(), remove=make_key_value_df(a=2))
    table.upsert(4, make_key_value_df(c=5))
    assert rows(table.read()) == [("b", None), ("c", 5), ("d", 4)]
    assert rows(table.read(before=2)) == [("a", 2), ("b", None)]
    reads_first_batch = any("batch=0" in path for path in table.read().inputFiles())
    assert reads_first_batch == (compact_after == 16)
