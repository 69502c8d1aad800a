from __future__ import annotations

import math

import pytest

from crashlens.accidents import FeatureSet
from crashlens.operators import preparation
from crashlens.operators.split import ClassQuotas, stratified_holdout
from crashlens.plans import features
from crashlens.plans.wiring import load_training_rows
from crashlens.sources.tables import create_local_table
from tests.support import assert_same_rows, to_sorted_pandas, sorted_rows


@pytest.mark.parametrize(
    ("sizes", "train"),
    [
        ({0: 37_004, 1: 12_937}, {0: 29_603, 1: 10_349}),
        ({0: 7, 1: 4}, {0: 5, 1: 3}),
        ({0: 2, 1: 2}, {0: 2, 1: 1}),
        ({0: 15}, {0: 12}),
        ({1: 1}, {1: 0}),
        ({}, {}),
    ],
)
def test_train_quotas_per_class(sizes, train):
    assert ClassQuotas.of(sizes).train == ClassQuotas.of(sizes, 0.2).train == train


@pytest.mark.parametrize("n_rows", [0, 1, 11, 3_000_000])
def test_stratified_split_matches_class_quotas_exactly(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS row_id", "int(id % 3 = 0) AS label")
    holdout = stratified_holdout(df)
    quotas = ClassQuotas.of(preparation.class_sizes(df))
    assert preparation.class_sizes(holdout.train) == {
        c: n for c, n in quotas.train.items() if n
    }
    assert holdout.test.count() == math.ceil(n_rows / 5)


def test_split_depends_on_seed_but_not_on_partitioning(spark, small_dir):
    df = load_training_rows(spark, small_dir)
    split_df = features.stratified_split(spark, small_dir)
    repartitioned_df = (
        stratified_holdout(df.repartition(5, "x")).tagged().select(split_df.columns)
    )
    assert_same_rows(split_df, repartitioned_df)
    assert (
        stratified_holdout(df, seed=43)
        .tagged()
        .select(split_df.columns)
        .exceptAll(split_df)
        .count()
    )

    by_year = to_sorted_pandas(
        split_df.join(df.select("row_id", "year_source"), "row_id"), "row_id"
    )
    assert (
        (by_year.split == "test")
        .groupby(by_year.year_source)
        .mean()
        .between(0.17, 0.23)
        .all()
    )


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="row_id is not unique"):
        stratified_holdout(spark.range(10).selectExpr("1L AS row_id", "0 AS label"))


def test_training_table_binarizes_severity_and_skips_missing_features(spark):
    severities = [1.0, 2.0, 2.9, 3.0, 4.0, 0.0, None, math.nan]
    df = create_local_table(
        spark,
        [(n, severity, 5000, 9) for n, severity in enumerate(severities)],
        "row_id bigint, humrat_teuna double, road int, casualties int",
    )
    prepared_df = preparation.build_training_table(
        df, FeatureSet(("absent", "road"), ("x",))
    )
    assert sorted_rows(prepared_df) == [
        (n, label, "5000") for n, label in enumerate([1, 1, 1, 0, 0, 1])
    ]


def test_bootstrap_bags_approximate_sampling_with_replacement(spark, small_dir):
    bags = to_sorted_pandas(
        features.bootstrap_weights(spark, small_dir), "bag", "label"
    )
    assert bags[["bag", "label"]].values.tolist() == [
        [b, c] for b in range(200) for c in (0, 1)
    ]

    z_scores = (bags.n_draws - bags.class_rows) / bags.class_rows**0.5
    assert abs(z_scores.mean()) < 0.2
    assert 0.85 < z_scores.std() < 1.15
    assert (
        (bags.n_distinct - 0.63212 * bags.class_rows).abs() < 3 * bags.class_rows**0.5
    ).all()
    half_bag_size = bags.groupby("bag").n_draws.transform("sum") / 2
    assert (bags.weight * bags.n_draws).tolist() == pytest.approx(
        half_bag_size.tolist()
    )
