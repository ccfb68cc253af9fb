"""Scalability tests for data skew, predicate pushdown, shuffle counts and checkpoint storage."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from fieldtally import PER_AREA, FieldData, Inputs, Period, Source
from fieldtally.operators.grouping import (
    MAX_ROWS_PER_KEY_SETTING,
    first_rows,
    apply_per_tenant,
)
from fieldtally.operators.joins import skew_safe_join
from fieldtally.operators.tenants import registered_tenants, scope_to_tenants
from fieldtally.plans.catalog import NAMED_QUERIES
from fieldtally.plans.common import AS_OF
from fieldtally.session import changed_settings
from fieldtally.workspace import get_shared_folder
from tests.support import assert_same_rows, make_df, run_named_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        capsys.readouterr()
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one tenant and team."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 'hot', string(nullif(id % 500, 1))) AS tenant_id",
        "IF(id % 3 = 0, NULL, id % 7) AS team",
        "id",
    )


def all_group_operations(rows, groups):
    rows = groups.aggregate(
        rows, ["tenant_id", "team"], total="sum(id)", members="count(*)"
    )
    rows = groups.accumulate(rows, ["tenant_id", "team"], ["-id"], "id % 5", "so_far")
    return groups.number(rows, ["tenant_id"], ["team", "id"], "place")


def test_distributed_grouping_matches_single_task_grouping(spark, skewed):
    single_task_df = apply_per_tenant(skewed, all_group_operations)
    with changed_settings(
        spark, {MAX_ROWS_PER_KEY_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    ):
        assert_same_rows(apply_per_tenant(skewed, all_group_operations), single_task_df)


def test_oversized_tenant_row_numbering_is_split_across_tasks(spark, skewed):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "1000", **conf}):
        hot_tenant_df = apply_per_tenant(skewed, all_group_operations).filter(
            "tenant_id = 'hot'"
        )
        partition_counts = (
            hot_tenant_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 10_000 / 3


def test_partition_size_stays_bounded_with_many_small_tenants(spark):
    input_df = spark.range(800_000).selectExpr("string(id % 4000) AS tenant_id", "id")
    numbered_df = apply_per_tenant(
        input_df, lambda df, groups: groups.number(df, ["tenant_id"], ["id"], "place")
    )
    partition_counts = (
        numbered_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 800_000
    assert max(row["count"] for row in partition_counts) < 130_000


def test_skew_safe_join_lets_aqe_split_a_hot_key(spark, skewed, plan_of):
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = skew_safe_join(
            skewed, skewed.groupBy("tenant_id").count(), ["tenant_id"]
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_tenant_filter_uses_skew_join_when_tenant_list_is_not_broadcast(
    spark, skewed, plan_of
):
    tenants_df = make_df(spark, tenant_id=["hot", *map(str, range(500))])
    with changed_settings(spark, SKEW_JOIN_CONF):
        scoped_df = scope_to_tenants(skewed, registered_tenants(tenants_df, tenants_df))
        assert len(scoped_df.collect()) == skewed.dropna(subset="tenant_id").count()
        assert "skew=true" in plan_of(scoped_df)


def test_first_rows_applies_limit_before_shuffle(skewed, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(first_rows(skewed, ["tenant_id"], ["id"], 3)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "doctor_slots",
        "waterfall_per_rep",
        "waterfall_reconciled",
        "waterfall_per_area",
        "waterfall_area_worker",
        "roster_document_validation",
    ],
)
def test_query_matches_reference_sql_with_many_oversized_tenants(spark, messy, name):
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "15"}):
        assert_same_rows(NAMED_QUERIES[name](spark, messy), run_named_sql(messy, name))


def test_activity_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample, plan_of
):
    plan = plan_of(NAMED_QUERIES["doctor_metrics"](spark, sample))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "EqualTo(status_code,200)" in pushed_filters
    assert (
        pushed_filters.count("GreaterThanOrEqual(camp_ts")
        == pushed_filters.count("EqualTo(is_deleted,0)")
        == 2
    )
    assert "synced_ts" not in plan
    assert "prescriptions" not in plan_of(
        NAMED_QUERIES["employee_totals"](spark, sample)
    )


def test_single_policy_run_uses_dynamic_partition_pruning(
    spark, messy, tmp_path, plan_of
):
    base_inputs = Inputs.from_folder(spark, messy)
    base_inputs.read("rx").write.partitionBy("tenant_id").parquet(str(tmp_path / "rx"))
    partitioned_inputs = base_inputs.with_tables(rx=Source(str(tmp_path / "rx")))

    def get_entries(inputs: Inputs):
        return FieldData(inputs, Period.month_to_date(AS_OF)).product_entries

    assert_same_rows(
        get_entries(partitioned_inputs), run_named_sql(messy, "rx_entries")
    )
    assert "dynamicpruning" in plan_of(
        get_entries(partitioned_inputs.for_policy(PER_AREA))
    )
    assert_same_rows(
        get_entries(partitioned_inputs.for_policy(PER_AREA)),
        get_entries(base_inputs.for_policy(PER_AREA)),
    )


def test_day_partitions_are_pruned_to_the_reporting_period(
    spark, messy, tmp_path, plan_of
):
    inputs = Inputs.from_folder(spark, messy)
    user_tests_df = inputs.read("user_tests").selectExpr(
        "*", "to_date(camp_ts) AS taken_on"
    )
    user_tests_df.write.partitionBy("taken_on").parquet(str(tmp_path / "tests"))
    source = Source(str(tmp_path / "tests"), day_column="taken_on")
    data = FieldData(inputs.with_tables(user_tests=source), Period.month_to_date(AS_OF))
    assert re.search(
        r"PartitionFilters: .*taken_on#\d+ >= 2025-06-01", plan_of(data.employee_totals)
    )
    assert_same_rows(data.employee_totals, run_named_sql(messy, "employee_totals"))


def test_form_json_is_parsed_once(spark, sample, plan_of):
    assert (
        plan_of(NAMED_QUERIES["doctor_metrics"](spark, sample)).count("from_json") == 1
    )


def test_hierarchy_stage_adds_a_single_shuffle(spark, sample, plan_of):
    def count_shuffles(query_name: str) -> int:
        return len(
            re.findall(
                r"^\(\d+\) Exchange",
                plan_of(NAMED_QUERIES[query_name](spark, sample)),
                re.M,
            )
        )

    assert count_shuffles("waterfall_per_area") == count_shuffles("hierarchy_nodes") + 1


@pytest.mark.parametrize(
    "name", ["employee_doctor_report", "waterfall_reconciled", "rx_camp_attribution"]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample, plan_of, name
):
    with changed_settings(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian|Python", plan_of(NAMED_QUERIES[name](spark, sample))
        )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
