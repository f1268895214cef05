"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from propertylake.plans import batch
from tests.conftest import data_root


def plan_of(df) -> str:
    """The final physical plan after running ``df`` (adaptive plans list the initial one too)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_yearly_totals_reads_two_columns_and_shuffles_once(spark):
    plan = plan_of(batch.run_yearly_totals(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<price:string,transfer_date:string>" in plan
    assert hash_exchanges(plan) == 1
    assert "partial_count" in plan


def test_category_report_is_one_aggregation(spark):
    from propertylake.operators import reports

    clean = batch.clean_sales(spark, f"{data_root()}/sf0.001")
    plan = plan_of(reports.category_report(clean))
    assert hash_exchanges(plan) == 1
    assert "Generate inline" in plan


def test_county_coordinates_are_broadcast(spark):
    plan = plan_of(batch.run_county_map_points(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cleaning_runs_without_python(spark):
    plan = plan_of(batch.run_clean_transactions(spark, f"{data_root()}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_repeated_ids_pre_aggregate_before_each_exchange(spark):
    plan = plan_of(batch.run_repeated_transaction_ids(spark, f"{data_root()}/sf0.001"))
    assert hash_exchanges(plan) == 2
    assert plan.count("partial_") >= 2


def test_scans_are_dealt_out_only_when_asked(spark):
    from propertylake.sources.tables import SCAN_PARTITIONS, read_table

    folder = f"{data_root()}/sf0.001"
    assert "Exchange" not in plan_of(read_table(spark, folder, "flights"))
    spark.conf.set(SCAN_PARTITIONS, "5")
    try:
        assert read_table(spark, folder, "flights").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SCAN_PARTITIONS)
