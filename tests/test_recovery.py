"""Test recovery from mid-batch failures, incremental input, task retries and late-arriving data."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.crowded import DenseDataGenerator
from tests.support import (
    to_arrow_table,
    assert_matches,
    at,
    call,
    column,
    create_database,
    failure,
    frame,
    log,
    login,
    rows,
)
from tests.test_against_sql import SQL_BY_QUERY
from tests.test_files import run_ingest
from vigilake.plans import log_load
from vigilake.plans import queries as plans
from vigilake.plans.findings_history import FindingsHistory
from vigilake.plans.inventory_load import InventoryLoad
from vigilake.plans.log_load import LogLoad
from vigilake.posture.usage import enrich_access_log
from vigilake.schemas import ACCESS_LOG_SCHEMA
from vigilake.sources import folders
from vigilake.sources.deliveries import Deliveries
from vigilake.sources.tables import read_tables
from vigilake.streaming import alerts, feeds, rules
from vigilake.streaming import queries as streaming
from vigilake.streaming.runner import start_stream, read_inbox, replay
from vigilake.workspace import checkpoint

# Each job is interrupted in batch 1, after writing this table's files but before its commit marker.
TARGET_TABLE_BY_QUERY = {
    plans.incremental_log_load: "access_log",
    plans.inventory_upsert: "inventory",
    plans.findings_history_merge: "history",
    streaming.stream_audit_files: "access_log",
    streaming.stream_brute_force: "findings",
    streaming.stream_suspicious_ip: "logins",
    streaming.stream_admin_overuse: "findings",
    streaming.stream_user_sessions: "sessions",
    streaming.stream_role_then_attach: "alerts",
    streaming.stream_public_bucket_access: "alerts",
    streaming.stream_failure_monitor: "counts",
    streaming.stream_open_findings: "findings",
}

PUBLIC_BUCKET_SNAPSHOT = json.dumps(
    {
        "S3Buckets": [
            {"BucketId": "b", "ServerSideEncryptionConfiguration": {"Rules": [{}]}}
        ]
    }
)


def append_input_files(source_dir, target_dir, *shards):
    """Append the given shards (0-3) of each source table to `target_dir`, ignoring arrival order."""
    for source in source_dir.glob("*.parquet"):
        table = pq.read_table(source)
        row_shards = np.arange(len(table)) % (
            1 if source.stem == "resource_rows" else 4
        )
        (target_dir / source.name).mkdir(parents=True, exist_ok=True)
        for shard in shards:
            pq.write_table(
                table.filter(row_shards == shard),
                target_dir / source.name / f"q {shard}",
            )


def stop_and_resume(spark, tmp_path, monkeypatch, query, after_marker):
    """Interrupt a job, grow its input from one file to four, then resume and check the result."""
    DenseDataGenerator(seed=2).write(tmp_path)
    input_dir = tmp_path / "growing"
    output_dir = str(tmp_path / "out")
    original_touch = folders.touch

    def failing_touch(session, location):
        should_fail = location.endswith(f"/{TARGET_TABLE_BY_QUERY[query]}/_done/1")
        if after_marker or not should_fail:
            original_touch(session, location)
        if should_fail:
            raise RuntimeError("stopped by the test")

    append_input_files(tmp_path, input_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "touch", failing_touch)
        query(spark, str(input_dir), output_dir)
    append_input_files(tmp_path, input_dir, 1, 2, 3)
    assert_matches(
        query(spark, str(input_dir), output_dir),
        create_database(str(tmp_path)).sql(SQL_BY_QUERY[query]),
    )


@pytest.mark.parametrize(
    "query", TARGET_TABLE_BY_QUERY, ids=lambda query: query.__name__
)
def test_job_resumes_after_failure_and_processes_new_files(
    spark, tmp_path, monkeypatch, query
):
    stop_and_resume(spark, tmp_path, monkeypatch, query, after_marker=False)


def test_stream_state_recovers_from_failure_after_batch_commit(
    spark, tmp_path, monkeypatch
):
    stop_and_resume(
        spark, tmp_path, monkeypatch, streaming.stream_admin_overuse, after_marker=True
    )


@pytest.mark.parametrize(
    "query", [plans.incremental_log_load, streaming.stream_admin_overuse]
)
def test_completed_job_processes_new_files_on_rerun(spark, tmp_path, query):
    DenseDataGenerator(seed=2).write(tmp_path)
    for shards in ([0], [], [1], [2, 3]):
        append_input_files(tmp_path, tmp_path / "growing", *shards)
        result = query(spark, str(tmp_path / "growing"), str(tmp_path / "out"))
    assert_matches(result, create_database(str(tmp_path)).sql(SQL_BY_QUERY[query]))


def fail_first_attempt(df):
    """Wrap `df` so that each task's first attempt fails after emitting all its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed by the test")

    return df.repartition(4).mapInArrow(emit_then_fail, df.schema)


def test_task_retries_do_not_change_rows_or_counts(
    spark, data_root, tmp_path, as_if_large
):
    table_names = ("audit_files", "access_logs", "resource_rows")
    files, calls, resources = read_tables(spark, f"{data_root}/sf0.001", *table_names)
    (expected_df, expected_counts), (retried_df, retried_counts) = (
        run_ingest(source, tmp_path) for source in (files, fail_first_attempt(files))
    )
    assert (rows(retried_df), retried_counts) == (rows(expected_df), expected_counts)
    assert rows(enrich_access_log(fail_first_attempt(calls), resources)) == rows(
        enrich_access_log(calls, resources)
    )


def collect_batch_results(job, *batches):
    """Apply the batches in order, yielding the job's result after each one."""
    for batch_id, batch in enumerate(batches):
        job.apply(job.prepare(batch), batch_id)
        yield job.result()


def record(event_id, event_time, delivery_offset):
    caller = {"userIdentity": {"userName": "ana"}, "sourceIPAddress": "a"}
    return {
        **caller,
        "eventID": event_id,
        "eventTime": event_time,
        "delivered_at": at(delivery_offset),
    }


def snapshot(file_id, offset_seconds, body):
    return frame([(file_id, 1, at(offset_seconds), body)], "resource_files")


def test_late_failure_completes_burst_across_midnight(spark, tmp_path):
    job = rules.BruteForceMonitor(spark, str(tmp_path))
    batches = [
        log(*map(failure, times)) for times in ([0, 1, 2, 3, 500_000], [-297], [None])
    ]
    initial, raised, updated = (
        column(result, "reason") for result in collect_batch_results(job, *batches)
    )
    assert initial == []
    assert (
        "had 6 failed" in raised[0]
        and len(updated) == 1
        and "had 7 failed" in updated[0]
    )


def test_late_logins_update_existing_finding(spark, tmp_path):
    job = rules.SuspiciousIpMonitor(spark, str(tmp_path))
    batches = [
        log(login(0), login(9, ip="b")),
        log(login(1800, ip="c")),
        log(login(-1800, ip="d")),
    ]
    reasons = [
        column(result, "reason") for result in collect_batch_results(job, *batches)
    ]
    address_lists = [reason.split(": ")[1].split(".")[0] for (reason,) in reasons]
    assert address_lists == ["a, b", "a, b, c", "a, d"]


def test_late_call_merges_two_sessions(spark, tmp_path):
    job = feeds.SessionizationJob(spark, str(tmp_path), least_calls=1)
    separate, merged = map(
        rows,
        collect_batch_results(job, log(call(0), call(1700)), log(failure(850, "ANA"))),
    )
    assert len(separate) == 2 and merged == [("ana", at(0), at(1700), 3, 1)]


def test_alert_is_written_exactly_once_after_both_calls_arrive(spark, tmp_path):
    create_call = call(-1, action="CreateRole", target="r")
    attach_calls = [
        call(time, action="AttachRolePolicy", target="r") for time in (-1, 3599, 3600)
    ]
    job = alerts.RoleGrantMonitor(spark, str(tmp_path))
    results = map(
        rows,
        collect_batch_results(
            job, log(*attach_calls), log(create_call), log(create_call, *attach_calls)
        ),
    )
    assert list(results) == [[], *[[("ana", "r", at(-1), at(3599))]] * 2]


def test_deduplication_keeps_earliest_delivery_regardless_of_batch_order(
    spark, tmp_path
):
    batches = [
        frame([record("e", None, day * 86400)], "audit_records") for day in (1, 9000, 0)
    ]
    results = collect_batch_results(LogLoad(spark, str(tmp_path)), *batches)
    assert [column(df, "delivered_at") for df in results] == [
        [at(86400)],
        [at(86400)],
        [at(0)],
    ]


@pytest.mark.parametrize("capacity", [400, 1 << 20])
def test_ledger_is_prefiltered_before_shuffle(
    spark, as_if_large, monkeypatch, capsys, capacity
):
    def make_ids_df(*bounds):
        return spark.range(*bounds).selectExpr(
            "id * 10 AS bucket", "string(id) AS event_id"
        )

    monkeypatch.setattr(log_load, "FILTER_CAPACITY", capacity)
    filtered_df = log_load._prefilter_ledger(
        make_ids_df(100_000),
        checkpoint(make_ids_df(0, 100_000, 100), events=F.count("*")),
    )
    buckets = column(filtered_df, "bucket")
    assert set(range(0, 1_000_000, 1000)) <= set(buckets) and len(buckets) < 1500
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_late_and_undated_events_go_to_side_output(spark, tmp_path):
    event_time = at(299).isoformat()
    initial = [
        record("prompt", event_time, 3899),
        record("late", event_time, 3900),
        record("undated", "", 0),
    ]
    redelivered = [
        record("prompt", event_time, 9999),
        record("undated", at(9999).isoformat(), 9999),
    ]
    job = feeds.FailureMonitor(spark, str(tmp_path))
    *_, counts = collect_batch_results(
        job, frame(initial, "audit_records"), frame(redelivered, "audit_records")
    )
    assert rows(counts) == [(at(0), 1, 0, 0)]
    assert column(job.set_aside.read(), "event_id") == ["late", "undated"]


def test_late_snapshot_updates_findings_history(spark, tmp_path):
    public_snapshots = snapshot(1, 0, PUBLIC_BUCKET_SNAPSHOT).union(
        snapshot(2, 20, PUBLIC_BUCKET_SNAPSHOT)
    )
    late_snapshots = snapshot(4, 10, "{}").union(snapshot(5, 30, "{}"))
    batches = [public_snapshots, snapshot(3, 40, "{}"), late_snapshots]
    histories = collect_batch_results(
        FindingsHistory(spark, str(tmp_path)), *batches, public_snapshots
    )
    assert [rows(history, "times_opened", "resolved_at") for history in histories] == [
        [(1, None)],
        [(1, at(40))],
        [(2, at(30))],
        [(2, at(30))],
    ]


def test_only_newer_valid_snapshots_update_current_state(spark, tmp_path):
    # File 3 simulates truncated JSON.
    stale_and_malformed = snapshot(2, 0, "{}").union(snapshot(3, 99, "{"))
    batches = [
        snapshot(1, 10, PUBLIC_BUCKET_SNAPSHOT),
        stale_and_malformed,
        snapshot(4, 10, "{}"),
    ]
    inventories = collect_batch_results(
        InventoryLoad(spark, str(tmp_path / "a")), *batches
    )
    assert [column(result, "is_present") for result in inventories] == [
        [True],
        [True],
        [False],
    ]
    findings = collect_batch_results(
        rules.OpenFindingsMonitor(spark, str(tmp_path / "b")), *batches
    )
    assert [result.count() for result in findings] == [1, 1, 0]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "b" / "quarantine" / "broken_resource_files")
    )
    assert rows(quarantined_df, "file_id", "batch") == [(3, 1)]


def test_stream_reads_partition_columns_and_rerun_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "log")
    output_dir = str(tmp_path / "out")
    calls = log(
        *(call(time, user) for time in range(60) for user in ("admin", "a/[b]"))
    )
    calls.write.parquet(table_path, partitionBy="user_name")
    job = rules.AdminOveruseWatch(spark, output_dir)
    tracker = Deliveries(
        spark, table_path, ACCESS_LOG_SCHEMA, f"{output_dir}/deliveries"
    )
    assert [column(replay(job, tracker, output_dir), "calls") for _ in range(2)] == [
        [60],
        [60],
    ]
    assert len(job.table.batches()) >= 3

    live_job = rules.AdminOveruseWatch(spark, f"{output_dir}/live")
    start_stream(
        live_job,
        read_inbox(spark, table_path, ACCESS_LOG_SCHEMA),
        f"{output_dir}/live/progress",
    ).awaitTermination()
    assert column(live_job.result(), "calls") == [60]


def test_modified_file_is_reprocessed_only_for_idempotent_jobs(spark, tmp_path):
    table_path = tmp_path / "numbers.parquet"
    tracker = Deliveries(spark, str(table_path), "n int", str(tmp_path / "deliveries"))
    pq.write_table(to_arrow_table([(1,)], "n int"), table_path)
    assert [batch_id for batch_id, _ in tracker.batches(0)] == [0]
    pq.write_table(to_arrow_table([(1,), (2,)], "n int"), table_path)
    with pytest.raises(ValueError, match="has changed"):
        list(tracker.batches(1))
    ((batch_id, reprocessed_df),) = tracker.batches(1, repeatable=True)
    assert (batch_id, column(reprocessed_df, "n")) == (1, [1, 2])


def test_stream_with_committed_batches_fails_without_checkpoint(spark, tmp_path):
    job = feeds.SessionizationJob(spark, str(tmp_path / "out"))
    job.apply(job.prepare(log(call(0))), 0)
    with pytest.raises(FileNotFoundError, match="progress"):
        start_stream(
            job,
            read_inbox(spark, str(tmp_path), ACCESS_LOG_SCHEMA),
            str(tmp_path / "lost"),
        )
