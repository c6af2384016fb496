"""Physical plans: filters reach the scan, small dimensions are broadcast, reports stay in the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.operators import models

PYTHON_STAGES = ("MapInArrow", "ArrowEvalPython", "FlatMapGroupsInPandas", "BatchEvalPython")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_busy_users_are_split_in_joins(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_operations_of_a_busy_user_are_scored_in_several_tasks(spark):
    # Made-up operations, three quarters of them of one user and type.
    rows = spark.range(0, 200_000, 1, 8).selectExpr(
        "id AS id_operation", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS dt", "IF(id % 4 > 0, 1, id % 1000) AS id_user",
        "CAST(id % 7 = 0 AS INT) AS id_type_oper", "CAST(1 AS TINYINT) AS direction", "CAST(id % 977 AS DECIMAL(19,2)) AS amount_oper")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        scored = models.amount_anomaly_scores(rows, rows.select("id_user").distinct())
        assert len(scored.collect()) == 200_000
        plan = scored._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.split("== Initial Plan ==")[0].splitlines() if "Join" in line and "id_type_oper" in line]
        assert joins and all("skew=true" in line for line in joins), plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
