"""Tests for JSON ingestion and CSV exports. All data, including malformed input, is synthetic."""

import csv
import io
import json
import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_matches,
    at,
    call,
    column,
    create_database,
    frame,
    sort_rows,
    log,
    read_text,
    rows,
    settings,
)
from vigilake import schemas
from vigilake.detection.sql import ALL_FINDINGS
from vigilake.functions import large_documents
from vigilake.ingest import csv_exports, json_files, queries
from vigilake.plans.queries import detect_from_csv
from vigilake.sources import flat_csv
from vigilake.sources.csv_lines import read_csv_lines, split_bodies
from vigilake.sources.files import read_audit_files, read_resource_files
from vigilake.sources.quarantine import Quarantine
from vigilake.sources.tables import read_tables
from vigilake.workspace import materialize

RECORD = '{"userIdentity": {"userName": "ana"}, "sourceIPAddress": "a"}'
DOCUMENT = f'{{"Records": [{RECORD}]}}'
KEYS = ('"Records"', '"userName"')


def ingest(tmp_path, *bodies):
    files_df = frame(
        [(file_id, at(0), body) for file_id, body in enumerate(bodies)], "audit_files"
    )
    return run_ingest(files_df, tmp_path)


def run_ingest(files_df, quarantine_dir):
    with json_files.ingest_log(files_df, Quarantine(str(quarantine_dir))) as (
        log_df,
        counts,
    ):
        return materialize(log_df), counts


@pytest.fixture(params=["whole", "split"])
def either_parser(request, monkeypatch):
    if request.param == "split":
        monkeypatch.setattr(json_files, "_PARSED_WHOLE_BYTES", -1)
        monkeypatch.setattr(large_documents, "_ELEMENTS_PER_PIECE", 2)


def exports(*bodies):
    return split_bodies(
        frame([(file_id, "", body) for file_id, body in enumerate(bodies)], "csv_files")
    )


@pytest.fixture(params=["packed", "loose"])
def either_exports(request, spark, tmp_path):
    def write_and_read_files(*bodies):
        for index, body in enumerate(bodies):
            (tmp_path / f"{index}.csv").write_bytes(body.encode())
        return read_csv_lines(spark, str(tmp_path), "logs")

    return write_and_read_files if request.param == "loose" else exports


def test_quarantines_files_that_are_not_a_single_valid_json_object(
    spark, tmp_path, either_parser
):
    malformed_bodies = [
        DOCUMENT[:-1],
        DOCUMENT + " x",
        DOCUMENT + DOCUMENT,
        DOCUMENT + "," + DOCUMENT,
        DOCUMENT + ",0]",
        f"[{DOCUMENT}]",
        DOCUMENT.replace('"', "'"),
        json.dumps(DOCUMENT),
        '{"Records": [NaN]}',
        '{"Records": [1,]}',
        '{"deep": ' + "[" * 50_000 + "1 2" + "]" * 50_000 + "}",
        "null",
        "<html>",
        "",
    ]
    log_df, counts = ingest(tmp_path, *malformed_bodies, f" \n{DOCUMENT}\r\n")
    assert column(log_df, "file_id") == [len(malformed_bodies)]
    assert counts == json_files.IngestCounts(
        len(malformed_bodies) + 1, len(malformed_bodies), 1, 0
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/broken_audit_files")
    assert rows(quarantined_df, "file_id", "body") == list(enumerate(malformed_bodies))


def test_files_without_records_array_are_valid_and_empty(tmp_path, either_parser):
    bodies = ["{}", '{"Records": null}', '{"Records": []}', f'{{"Records": {RECORD}}}']
    log_df, counts = ingest(tmp_path, *bodies, DOCUMENT.replace("Records", "records"))
    assert rows(log_df) == []
    assert counts == json_files.IngestCounts(5, 0, 0, 0)


def test_schema_mismatch_does_not_affect_other_records_or_fields(
    tmp_path, either_parser
):
    valid_record = json.loads(RECORD)
    parameters = {"instancesSet": 3, "roleName": "r"}
    records = [
        7,
        None,
        [valid_record],
        {**valid_record, "userIdentity": '{"userName": "text"}'},
        {**valid_record, "responseElements": [1], "requestParameters": parameters},
    ]
    log_df, counts = ingest(tmp_path, json.dumps({"Records": records}, indent=2))
    assert rows(log_df, "user_name", "resource_id", "status") == [
        ("ana", "r", "success")
    ]
    assert (counts.items_read, counts.items_skipped) == (5, 4)


def test_decodes_escapes_and_uses_last_value_for_duplicate_key(tmp_path, either_parser):
    body = DOCUMENT.replace('"ana"', r'"ana", "user\u004eame": "Zo\u00cb"')
    assert column(ingest(tmp_path, body)[0], "user_name") == ["zoë"]


def test_malformed_json_line_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(f"{RECORD}\n{RECORD[:-1]}\n\n{RECORD}\n")
    lines_df = read_audit_files(spark, f"{tmp_path}/*.jsonl")
    log_df, counts = run_ingest(lines_df, tmp_path)
    assert (column(log_df, "user_name"), counts.files_broken) == (["ana", "ana"], 1)


def test_tolerates_oversized_and_deeply_nested_ignored_fields(tmp_path):
    values = [f'"{"x" * 21_000_000}"', "[" * 1001 + "]" * 1001, "9" * 5000]
    values.append('{"]":' * 50_000 + "0" + "}" * 50_000)
    bodies = [
        DOCUMENT.replace(key, f'"x": {value}, {key}')
        for value in values
        for key in KEYS
    ]
    log_df, counts = ingest(tmp_path, *bodies)
    assert (column(log_df, "user_name"), counts.files_broken) == (
        ["ana"] * len(bodies),
        0,
    )


def test_files_over_128_mib_are_fully_parsed(spark, tmp_path):
    element = RECORD.replace("{", f'{{"RoleId": "r", "padding": "{"x" * 100_000}", ', 1)
    elements = ",".join([element] * 700)
    (tmp_path / "both.json").write_text(
        f'{{"Records": [{elements}], "IAMRoles": [{elements}]}}'
    )
    log_df = json_files.parse_audit_files(read_audit_files(spark, str(tmp_path)))
    snapshots_df = json_files.parse_snapshots(read_resource_files(spark, str(tmp_path)))
    assert column(log_df, "user_name") == ["ana"] * 700
    assert column(json_files.explode_listings(snapshots_df), "position") == list(
        range(700)
    )


def test_whole_file_and_chunked_parsers_return_same_rows(spark, data_root, monkeypatch):
    audit_files_df, resource_files_df = read_tables(
        spark, f"{data_root}/sf0.01", "audit_files", "resource_files"
    )
    instances = [
        {
            "InstanceId": value,
            "SecurityGroups": [{"IpPermissions": [{"FromPort": value}]}],
            "BlockDeviceMappings": [{"Ebs": {"Encrypted": value}}],
        }
        for value in (
            "22",
            " yes",
            0,
            22.5,
            True,
            2**70,
            [1],
            {"b": None, "a": "é"},
            "\ud800",
        )
    ]
    edge_case_df = frame(
        [(-1, 1, at(0), json.dumps({"EC2Instances": instances}))], "resource_files"
    )

    def parse():
        listings_df = json_files.explode_listings(
            json_files.parse_snapshots(resource_files_df.union(edge_case_df))
        )
        return rows(json_files.parse_audit_files(audit_files_df)), rows(listings_df)

    whole_file_result = parse()
    monkeypatch.setattr(json_files, "_PARSED_WHOLE_BYTES", -1)
    monkeypatch.setattr(large_documents, "_ELEMENTS_PER_PIECE", 3)
    assert parse() == whole_file_result


def test_every_array_element_produces_a_resource_row():
    body = json.dumps(
        {"S3Buckets": [None], "EC2Instances": [{"Monitoring": "on"}], "IAMRoles": 1}
    )
    snapshots_df = json_files.parse_snapshots(
        frame([(1, 1, at(0), body)], "resource_files")
    )
    listings = rows(
        json_files.explode_listings(snapshots_df), "resource_id", "resource_type"
    )
    assert listings == [("unknown", "EC2"), ("unknown", "S3")]


def test_each_csv_file_is_parsed_with_its_own_header(either_exports):
    lines_df = either_exports(
        "a,b\r\n1,2\r\n\r\n3\r\n",
        '\ufeffx,"b",y,a\n,5,,4,extra',
        "b\n null\n",
        "a,b\r\n",
        "",
    )
    actual = rows(csv_exports.select_by_header(lines_df, "ab"), *"ab")
    assert actual == [(None, " null"), ("1", "2"), ("3", None), ("4", "5")]


def test_csv_quoting_matches_stdlib(either_exports):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a,"\n\r\\ é', k=rng.randint(0, 6))) for _ in "abc"]
        for _ in range(400)
    ]
    records.append(["x", '"' * 50_000, ",\n" * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([list("abc"), *records])
    parsed_df = csv_exports.select_by_header(either_exports(buffer.getvalue()), "abc")
    assert rows(parsed_df, *"abc") == sort_rows(
        [field or None for field in record] for record in records
    )


def test_quoted_line_breaks_are_preserved_across_input_splits(spark, tmp_path):
    rng = random.Random(6)
    raw_fields = [
        "x",
        '5" disk',
        '""',
        '"\r\n"',
        '"\n\n""\n,"',
        '"a\r"',
        '"' + "y\r\n" * 400 + '"',
    ]
    weights = [20] * (len(raw_fields) - 1) + [1]
    lines = [
        ",".join([str(n), *rng.choices(raw_fields, weights, k=2)]) for n in range(300)
    ]
    body = "".join(
        line + rng.choice(["\n", "\r\n", "\r\n\r\n"]) for line in ["a,b,c", *lines]
    )
    (tmp_path / "breaks.csv").write_bytes(f"\r\n{body}".encode())
    expected = [
        record for record in csv.reader(io.StringIO(body, newline="")) if record
    ][1:]
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        parsed_df = csv_exports.select_by_header(
            read_csv_lines(spark, str(tmp_path), "logs"), "abc"
        )
        assert rows(parsed_df, *"abc") == sort_rows(
            [field or None for field in record] for record in expected
        )


def test_quote_in_unquoted_field_is_literal(either_exports):
    parsed_df = csv_exports.select_by_header(
        either_exports('a,b\n5" disk,1\n3" disk,2\n'), "ab"
    )
    assert rows(parsed_df, *"ab") == [('3" disk', "2"), ('5" disk', "1")]


def test_large_csv_file_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "a,b\r\n" + "".join(f'{n},"x,y"\r\n' for n in range(5000))
    )
    (tmp_path / "breaks.csv").write_text("b,a\n" + '"x\ny",-1\n' * 2000)
    with settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        parsed_df = csv_exports.select_by_header(
            read_csv_lines(spark, str(tmp_path), "logs"), "ab"
        )
        actual = rows(parsed_df.selectExpr("int(a)", "b", "spark_partition_id()"))
    assert [row[:2] for row in actual] == [(-1, "x\ny")] * 2000 + [
        (n, "x,y") for n in range(5000)
    ]
    assert len({row[2] for row in actual[2000:]}) > 4


def test_booleans_and_ports_are_parsed_strictly():
    lines = ["TRUE,22.0", "false,-1", " True,22.5", "yes,n/a", "1,2147483648", ", 22"]
    body = "resource_id,encryption,port_open\n" + "\n".join(
        f"{n},{line}" for n, line in enumerate(lines)
    )
    resources_df = csv_exports.load_resources(exports(body))
    values = [
        row[1:] for row in rows(resources_df, "resource_id", "encryption", "port_open")
    ]
    assert values == [(True, 22), (False, -1), *[(None, None)] * 4]
    assert set(column(resources_df, "monitoring_enabled")) == {None}


def test_csv_rows_with_invalid_timestamps_are_retained_and_quarantined(spark, tmp_path):
    body = "user,timestamp\nnan,2025-03-09 00:00:00\nb,2025-03-09T00:00:00\nc,\n"
    log_df = csv_exports.load_log(exports(body), Quarantine(str(tmp_path)))
    assert rows(log_df, "user_name", "event_time") == [
        ("b", None),
        ("c", None),
        ("nan", at(0)),
    ]
    assert column(spark.read.parquet(f"{tmp_path}/unreadable_times"), "user_name") == [
        "b"
    ]


def test_csv_output_matches_documented_format(tmp_path):
    flat_csv.write_log_csv(log(call(1, 'a,"b"', None)), str(tmp_path / "log"))
    resources_df = frame(
        [("r", "EC2", True, 22, "admin", False, None)], "resource_rows"
    )
    flat_csv.write_resource_csv(resources_df, str(tmp_path / "inventory"))
    assert read_text(tmp_path / "log") == (
        "timestamp,user,ip_address,action,resource_id,status\r\n"
        '2025-03-09 00:00:01,"a,""b""",,GetObject,unknown,success\r\n'
    )
    header = ",".join(schemas.RESOURCE_COLUMNS)
    assert (
        read_text(tmp_path / "inventory")
        == f"{header}\r\nr,EC2,True,22,admin,False,\r\n"
    )


def test_write_refuses_to_overwrite_unrelated_files(tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            flat_csv.write_log_csv(log(), str(output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " pad ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "a\\",
        '\\",',
        "#x",
        "null",
        "ж",
        "x" * 99_999,
    ]
    original_df = log(
        call(None, None), *(call(9000, text, target=text) for text in texts)
    )
    assert flat_csv.write_log_csv(original_df, str(tmp_path / "log")) == len(texts) + 1
    assert rows(flat_csv.read_log_csv(spark, str(tmp_path / "log"))) == rows(
        original_df
    )
    files = [
        io.StringIO(part.read_bytes().decode())
        for part in (tmp_path / "log").glob("part-*")
    ]
    users = [record["user"] for file in files for record in csv.DictReader(file)]
    assert sorted(users) == sorted(["", *texts])


def test_empty_table_writes_header_only(spark, tmp_path):
    assert flat_csv.write_log_csv(log(), str(tmp_path)) == 0
    assert read_text(tmp_path) == ",".join(flat_csv.LOG_HEADER) + "\r\n"
    assert rows(flat_csv.read_log_csv(spark, str(tmp_path))) == []


def test_csv_jobs_match_stdlib_on_realistic_files(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = {"logs": [], "resources": []}
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        decode = _decode_call if file["kind"] == "logs" else _decode_resource
        for record in csv.DictReader(io.StringIO(file["body"], newline="")):
            expected[file["kind"]].append((file["file_id"], *decode(record)))
    assert rows(queries.load_log_csv(spark, data_dir)) == sort_rows(expected["logs"])
    assert rows(queries.load_resource_csv(spark, data_dir)) == sort_rows(
        expected["resources"]
    )

    connection = create_database(data_dir)
    for kind, table_name in (("logs", "access_logs"), ("resources", "resource_rows")):
        arrow_table = to_arrow_table(
            [row[1:] for row in expected[kind]], schemas.TABLE_SCHEMAS[table_name]
        )
        connection.from_arrow(arrow_table).create_view(table_name)
    assert_matches(detect_from_csv(spark, data_dir), connection.sql(ALL_FINDINGS))


def _decode_call(line):
    try:
        event_time = datetime.strptime(line["timestamp"], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        event_time = None
    return [event_time, *(line[name] or None for name in flat_csv.LOG_HEADER[1:])]


def _decode_resource(line):
    values = {name: line.get(name) or None for name in schemas.RESOURCE_COLUMNS}
    for flag in ("public_access", "encryption", "monitoring_enabled"):
        values[flag] = {"true": True, "false": False}.get(line.get(flag, "").lower())
    port = line["port_open"]
    values["port_open"] = (
        int(float(port)) if re.fullmatch(r"-?\d+(\.0)?", port) else None
    )
    return values.values()
