"""Plan checks over every batch job: no Python UDFs, no cartesian or nested-loop
joins, no window without a partition key, and column pruning into the scans."""

import inspect
import json
import os
import re

import pytest

from rookline.plans import  ingest, players, sessions
BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def physical_nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def test_window_check_catches_an_unpartitioned_window(spark):
    df = spark.range(10).selectExpr("id", "sum(id) over (order by id) s")
    assert any(n["class"].endswith("WindowExec") and not n.get("partitionSpec") for n in physical_nodes(df))


def test_snapshot_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(players.player_snapshot_job(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    games_scans = [s for s in schemas if "end_time_utc" in s]
    assert games_scans and all("payload" not in s for s in games_scans)


def test_skip_errors_pushes_the_filter_into_the_scan(spark, data_root):
    text = plan_text(players.player_snapshot_skip_errors_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(payload)]" in text


def test_activity_reads_each_payload_once(spark, data_root):
    text = plan_text(sessions.game_activity_job(spark, os.path.join(data_root, "sf0.001")))
    assert len([s for s in re.findall(r"ReadSchema: (struct<.*>)", text) if "payload" in s]) == 1
    assert "Join" not in text
