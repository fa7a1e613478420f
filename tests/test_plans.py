"""Test physical plan properties that affect performance on a cluster."""

from types import SimpleNamespace

import pytest

from vigilake.detection import queries as detection
from vigilake.ingest import json_files
from vigilake.investigations import queries as investigations
from vigilake.models import queries as models
from vigilake.sources.tables import read_table
from vigilake.workspace import shared_dir


@pytest.fixture
def plan(spark, data_root, capsys, as_if_large):
    def explain(query) -> str:
        query(spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def test_resource_rule_predicates_are_pushed_down(plan):
    plan_text = plan(detection.rule_open_ssh)
    assert (
        "EqualTo(port_open,22)" in plan_text
        and "iam_role" not in plan_text
        and "Exchange" not in plan_text
    )


def test_inventory_is_scanned_once_for_all_rules(plan):
    assert plan(detection.all_findings).count("resource_rows.parquet") == 1


def test_brute_force_reads_three_columns_in_one_scan(plan):
    plan_text = plan(detection.rule_brute_force)
    assert plan_text.count("ReadSchema") == 1 and "EqualTo(status,fail)" in plan_text
    assert (
        "struct<event_time:timestamp_ntz,user_name:string,status:string>" in plan_text
    )


@pytest.mark.parametrize(
    "query", [detection.all_findings, investigations.credential_stuffing_sources]
)
def test_sliding_windows_are_partitioned_by_time_slice(plan, query):
    windows = plan(query).split("windowspecdefinition(")[1:]
    assert windows and all("_slice#" in window.split("ASC")[0] for window in windows)


@pytest.mark.parametrize(
    "query",
    [
        detection.all_findings,
        investigations.admin_sessions,
        investigations.brute_force_episodes,
        investigations.new_ip_logins,
        models.approx_daily_overview,
        models.approx_gap_quantiles,
    ],
)
def test_plan_avoids_single_partitions_nested_loop_joins_and_python_udfs(plan, query):
    plan_text = plan(query)
    for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python"):
        assert operator not in plan_text


def test_each_json_file_is_parsed_once(plan):
    def read_public_listings(spark, data_dir):
        files = read_table(spark, data_dir, "resource_files")
        return json_files.explode_listings(json_files.parse_snapshots(files)).where(
            "public_access"
        )

    assert plan(read_public_listings).count("parseJson") == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
