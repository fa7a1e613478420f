"""Tests for the CLI on raw input files. The account and its activity are synthetic."""

import gzip
import json
import os

import pytest

from tests.support import assert_matches, at, column, create_database, read_text, rows
from vigilake.cli import main
from vigilake.detection.catalog import RULES
from vigilake.reporting.report import read_report
from vigilake.reporting.sql import REPORT_COUNTS


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("account")
    logs_dir = input_dir / "logs" / "2025"
    account_dir = input_dir / "inventory" / "1234"
    logs_dir.mkdir(parents=True)
    account_dir.mkdir(parents=True)
    failed_logins = [
        {
            "eventTime": f"{at(second).isoformat()}Z",
            "eventName": "ConsoleLogin",
            "userIdentity": {"userName": " Admin"},
            "sourceIPAddress": f"192.0.2.{second % 2}",
            "responseElements": {"ConsoleLogin": "Failure"},
        }
        for second in range(5)
    ]
    (logs_dir / "a.json").write_text(
        json.dumps({"Records": [*failed_logins[:2], {}]}, indent=2)
    )
    (logs_dir / "b.json.gz").write_bytes(
        gzip.compress(json.dumps({"Records": failed_logins[2:]}).encode())
    )
    (logs_dir / "cut.json").write_text(json.dumps({"Records": failed_logins})[:-2])
    instance = {
        "InstanceId": "m",
        "PublicIpAddress": "192.0.2.9",
        "SecurityGroups": [{"IpPermissions": [{"FromPort": 22}]}],
        "IamInstanceProfile": {"Arn": "admin"},
    }
    current_snapshot = {
        "S3Buckets": [{"BucketId": 'b,"é"'}],
        "EC2Instances": [instance],
    }
    (account_dir / "current.json").write_text(json.dumps(current_snapshot))
    (account_dir / "old.json").write_text(
        json.dumps({"S3Buckets": [{"BucketId": "gone"}]})
    )
    os.utime(account_dir / "old.json", (1e9, 1e9))
    return [
        "--logs",
        str(input_dir / "logs"),
        "--inventory",
        str(input_dir / "inventory"),
    ]


@pytest.fixture(scope="module")
def out(spark, inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("audit")
    main(["audit", *inputs, "--out", str(output_dir), "--admin-calls", "9"])
    main(["audit", *inputs, "--out", str(output_dir)])
    return output_dir


def test_audit_rerun_overwrites_output_and_triggers_every_rule(spark, out):
    report = read_report(spark, str(out / "report"))
    assert set(column(report.findings, "rule")) == {rule.name for rule in RULES}
    assert set(column(report.findings, "resource_id")) == {'b,"é"', "m", "user:admin"}
    assert rows(report.summary)[0][1:] == (9, 4, 4, 1)
    assert read_text(out / "listing").count("Danger:") == 9
    quarantined_df = spark.read.parquet(str(out / "quarantine" / "broken_audit_files"))
    assert [path.rsplit("/")[-1] for path in column(quarantined_df, "path")] == [
        "cut.json"
    ]


def test_exported_csv_reproduces_report(out, tmp_path):
    csv_args = [
        "--logs",
        str(out / "access_log_csv"),
        "--inventory",
        str(out / "inventory_csv"),
    ]
    main(["detect", *csv_args, "--out", str(tmp_path)])
    assert read_text(tmp_path / "report" / "findings") == read_text(
        out / "report" / "findings"
    )


def test_parse_prints_file_and_item_counts(inputs, tmp_path, capsys):
    main(["parse", *inputs, "--out", str(tmp_path)])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|logs|3|1|6|1|5|" in stdout and "|resources|2|0|3|0|3|" in stdout


def test_dashboard_filters_by_severity_and_exits_on_missing_report(out, capsys):
    main(["dashboard", "--report", str(out / "report"), "--severity", "LOW"])
    stdout = capsys.readouterr().out
    assert "CloudWatch" in stdout and "S3 bucket" not in stdout
    with pytest.raises(SystemExit, match="no report"):
        main(["dashboard", "--report", str(out / "absent")])


def test_dashboard_prints_message_when_no_findings_match(out, capsys):
    main(["dashboard", "--report", str(out / "report"), "--rule", "Unknown Rule"])
    assert "No finding matches" in capsys.readouterr().out


def test_missing_input_error_includes_path(tmp_path):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(SystemExit, match="no input at .*absent"):
        main(
            [
                "parse",
                "--logs",
                missing_path,
                "--inventory",
                missing_path,
                "--out",
                str(tmp_path),
            ]
        )


def test_export_writes_report_as_single_json_document(out):
    main(["export", "--report", str(out / "report"), "--out", str(out)])
    assert len(json.loads(read_text(out / "report_document"))["findings"]) == 9


def test_named_query_writes_outputs_and_result(spark, data_root, tmp_path):
    main(
        [
            "query",
            "write_report",
            "--data",
            f"{data_root}/sf0.001",
            "--out",
            str(tmp_path),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "result")).drop("generated_at")
    assert_matches(
        result_df, create_database(f"{data_root}/sf0.001").sql(REPORT_COUNTS)
    )
    assert (tmp_path / "report" / "summary").is_dir()
