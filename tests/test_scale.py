"""Regression tests for physical plans and data skew handling."""

from __future__ import annotations

import re

import pytest

from crashlens.operators.joins import lookup_join, salt_hot_keys, salted_join
from crashlens.operators.running import with_running_sums
from crashlens.plans import features, ingest, metrics, models, profiles, reports
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    return spark.range(9_000).selectExpr("array(0, NULL, id)[id % 3] AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-50, 50).selectExpr("abs(id) div 2 AS key", "id AS detail")
    salted_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_task=500)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salting_distributes_hot_and_null_keys_evenly(skewed):
    salted_df, _ = salt_hot_keys(
        skewed, skewed.select("key"), ["key"], rows_per_task=500
    )
    assert (
        salted_df.groupBy("key", "salt").count().selectExpr("max(count)").first()[0]
        < 600
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, skewed, small_table_limit
):
    lookup_df = spark.range(1_000).toDF("key")
    assert "salt" not in get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    small_table_limit(1_000)
    assert "salt" in get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_running_sums_split_large_group_across_partitions(spark):
    sums_df = with_running_sums(spark.range(2_000_000), [], ["id"], {"rank": "1"})
    correct_df = sums_df.where("rank = id + 1 AND rank_total = 2000000")
    partition_counts_df = (
        correct_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    n_correct, max_partition_rows = partition_counts_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert n_correct == 2_000_000
    assert max_partition_rows < n_correct / 2


def test_range_partitioned_running_sums_match_single_window(skewed, small_table_limit):
    def compute_running_sums():
        return with_running_sums(
            skewed, ["key"], ["-id"], {"rank": "1", "amount": "id % 7"}
        )

    single_window_result = compute_running_sums().toArrow()
    small_table_limit(0)
    assert "range_no" in get_physical_plan(compute_running_sums())
    assert_same_rows(compute_running_sums(), single_window_result)


@pytest.mark.parametrize(
    "query",
    [
        features.prepare_training_table,
        features.stratified_split,
        features.class_weights,
        features.linear_features,
        features.target_stats_scoring,
        profiles.decode_default,
        models.batch_predict,
        reports.metric_series,
    ],
)
def test_fitted_state_is_applied_without_shuffles_or_python_udfs(
    spark, tiny_dir, query
):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [ingest.paged_scan, ingest.page_flatten, ingest.union_years]
)
def test_payloads_are_shuffled_once_in_large_table_plan(
    spark, tiny_dir, small_table_limit, query
):
    small_table_limit(0)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(query(spark, tiny_dir))
    )
    assert sum("payload" in columns for columns in exchange_inputs) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_physical_plan(profiles.severity_by_year(spark, tiny_dir))
    assert "ReadSchema: struct<humrat_teuna:int,shnat_teuna:int>" in plan
    assert "PushedFilters: [IsNotNull(shnat_teuna)]" in plan

    plan = get_physical_plan(metrics.holdout_metrics(spark, tiny_dir))
    assert "PushedFilters: [In(label, [0,1]), In(prediction, [0,1])]" in plan
    assert "probability" not in plan
