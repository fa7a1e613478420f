"""Test audit record flattening. All records, including their malformed fields, are synthetic."""

import json
import logging
from datetime import date, datetime

from tests.support import at, column, frame, rows
from vigilake.functions.calls import failed
from vigilake.ingest.records import access_log, normalize_records, compute_daily_quality
from vigilake.sources.quarantine import Quarantine

EIGHT_AM = datetime(2025, 1, 15, 8)


def record(user="ana", **fields):
    return {"userIdentity": {"userName": user}, "sourceIPAddress": "a", **fields}


def get_flattened_values(column_name, records):
    records_with_ids = [
        {**fields, "eventID": f"{index:03}"} for index, fields in enumerate(records)
    ]
    log_df = access_log(frame(records_with_ids, "audit_records"), "eventID")
    return [value for _, value in rows(log_df, "eventID", column_name)]


def test_timestamps_parse_to_wall_clock_time_or_null():
    cases = {
        "2025-01-15T08:00:00Z": EIGHT_AM,
        "2025-01-15T08:00:00+08:00": EIGHT_AM,
        "2025-01-15 08:00:00.999999999-07:30": EIGHT_AM,
        "2025-01-15": datetime(2025, 1, 15),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-30T08:00:00Z": None,
        "2025-01-15T24:00:00": None,
        "2025-01-15T08:00:60": None,
        "2025-01-15T08:00": None,
        "2025-01-15T08:00:00Z\n": None,
        " 2025-01-15": None,
        "2025": None,
        "now": None,
        "": None,
        None: None,
    }
    assert get_flattened_values(
        "event_time", [record(eventTime=t) for t in cases]
    ) == list(cases.values())


def test_user_names_are_lowercased_and_trimmed_of_unicode_whitespace():
    cases = {
        " Ana\t": "ana",
        "\u00a0ZOË\u2003\n": "zoë",
        "a b": "a b",
        "  ": None,
        "null": "null",
    }
    assert get_flattened_values("user_name", map(record, cases)) == list(cases.values())


def test_service_calls_are_dropped():
    records = [
        record(""),
        record(None),
        record(userIdentity=None),
        record(sourceIPAddress=""),
    ]
    assert get_flattened_values(
        "ip_address", [*records, record(sourceIPAddress=" ")]
    ) == [None]


def test_action_defaults_only_when_missing():
    records = [record(), record(eventName=""), record(eventName=" X")]
    assert get_flattened_values("action", records) == ["unknown", None, " X"]


def test_status_is_derived_from_error_code_or_login_outcome():
    records = [
        record(errorCode="AccessDenied"),
        record(errorCode=""),
        record(responseElements={"ConsoleLogin": "FAILURE"}),
        record(responseElements={"ConsoleLogin": "Success"}),
    ]
    assert get_flattened_values("status", records) == [
        "fail",
        "success",
        "fail",
        "success",
    ]


def test_resource_id_is_first_non_empty_request_parameter():
    cases = [
        ({"bucketName": "", "roleName": "r", "userName": "u"}, "r"),
        (
            {"instancesSet": {"items": [{"instanceId": "i-1"}, {"instanceId": "i-2"}]}},
            "i-1",
        ),
        ({"instancesSet": {"items": [None, {"instanceId": "i-2"}]}}, "unknown"),
        ({"instancesSet": {"items": []}}, "unknown"),
        (None, "unknown"),
    ]
    records = [record(requestParameters=parameters) for parameters, _ in cases]
    assert get_flattened_values("resource_id", records) == [
        expected for _, expected in cases
    ]


def test_records_with_unparseable_timestamps_are_retained_and_quarantined(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "vigilake")
    records = frame(
        [
            record(eventTime="soon"),
            record("bo", errorCode="x"),
            record("", eventTime="later"),
        ],
        "audit_records",
    )
    for predicate, expected_users in ((None, ["ana", "bo"]), (failed(), ["bo"])):
        caplog.clear()
        log_df = normalize_records(records, Quarantine(str(tmp_path)), predicate)
        assert column(log_df, "user_name") == expected_users
        assert column(
            spark.read.parquet(f"{tmp_path}/unreadable_times"), "raw_time"
        ) == ["soon"]
        counts = json.loads((tmp_path / "counts" / "audit_records.json").read_text())
        assert (
            counts == {"items_read": 3, "items_skipped": 1}
            and str(counts) in caplog.text
        )


def test_daily_quality_counts_redelivery_on_its_delivery_date():
    event = {"eventID": "e", "eventTime": at(0).isoformat()}
    records = [
        record(**event, delivered_at=at(3600)),
        record(**event, delivered_at=at(86400)),
    ]
    assert rows(compute_daily_quality(frame(records, "audit_records"))) == [
        (date(2025, 3, 9), 1, 0, 0, 1, 0, 0, 0, 0),
        (date(2025, 3, 10), 1, 0, 0, 1, 0, 0, 1, 1),
    ]
