from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import ParamGridBuilder

from crashlens.accidents import CODE_COLUMNS, BASELINE_FEATURES, FeatureSet
from crashlens.features.numeric import (
    NumericStats,
    fit_numerics,
    fit_quantiles,
    transform_numerics,
)
from crashlens.features.stages import ClassWeights, LinearFeatures, TreeFeatures
from crashlens.features.target_rates import OrderedTargetEncoder
from crashlens.features.vocabulary import Vocabulary
from crashlens.models.base import scores
from crashlens.persistence import load_model, save_model
from crashlens.plans import features
from crashlens.plans.wiring import load_training_rows
from crashlens.sources.tables import create_local_table, table
from tests.support import assert_same_rows, to_sorted_pandas, sorted_rows


def test_numeric_stats_handle_null_constant_and_infinite_values(spark):
    df = create_local_table(
        spark,
        [(value, 0.1, math.inf) for value in (1.0, 2.0, 3.0, 10.0, None)],
        "varied double, constant double, unusable double",
    )
    stats = fit_numerics(df, df.columns)
    assert stats == {
        "varied": NumericStats(2.5, pytest.approx(3.7), pytest.approx(3.218695)),
        "constant": NumericStats(0.1, 0.1, 1.0),
    }
    scaled_df = transform_numerics(df, df.columns, stats, scale=True)
    assert sorted_rows(scaled_df.select("constant", "unusable").distinct()) == [
        (0.0, None)
    ]


@pytest.mark.parametrize("n_rows", [20_000, 20_001])
def test_medians_are_exact_for_any_distribution(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    columns = {
        "normal": rng.normal(size=n_rows),
        "outliers": np.append(rng.random(n_rows - 2), [-1.7e308, 1.7e308]),
        "neighbours": 1 + rng.integers(0, 4, n_rows) * 2.0**-52,
        "two_values": np.arange(n_rows) % 2 * 5.0,
        "long_tail": np.exp(rng.normal(size=n_rows) * 8),
    }
    stats = fit_numerics(spark.createDataFrame(pa.table(columns)), list(columns))
    for name, values in columns.items():
        assert stats[name].fill == np.median(values)


def test_rare_and_unseen_categories_are_encoded_differently(spark):
    categories = "a" * 40 + "b" * 39 + "ג"
    train_df = create_local_table(
        spark, [(c, 0) for c in categories], "c string, label int"
    )
    test_df = create_local_table(spark, [(c,) for c in "abגz"], "c string")
    encoded_df = LinearFeatures(FeatureSet(("c",))).fit(train_df).transform(test_df)
    vectors = {row.c: list(row.features.toArray()) for row in encoded_df.collect()}
    assert vectors == {"a": [1, 0], "b": [0, 1], "ג": [0, 1], "z": [0, 0]}


@pytest.mark.parametrize("sql_type", ["int", "string"])
def test_ordinal_encoding_is_lexicographic_for_int_and_string_codes(spark, sql_type):
    df = create_local_table(spark, enumerate([1, 2, 10, None, 7]), "n int, c int")
    vocabulary = Vocabulary.fit(df.where("n < 4").selectExpr("c", "0 AS label"), ["c"])
    encoded_df = vocabulary.ordinal(df.selectExpr("n", f"{sql_type}(c) AS c"))
    assert sorted_rows(encoded_df) == list(enumerate([0, 2, 1, 3, -1]))


def test_ordered_target_encoding_matches_sequential_reference(spark, awkward_dir):
    encoded = to_sorted_pandas(
        features.ordered_target_stats(spark, awkward_dir), "order_key", "row_id"
    )
    raw = (
        to_sorted_pandas(load_training_rows(spark, awkward_dir), "row_id")
        .set_index("row_id")
        .loc[encoded.row_id]
    )
    assert len(raw) == load_training_rows(spark, awkward_dir).count()
    assert abs(np.corrcoef(encoded.order_key, encoded.row_id)[0, 1]) < 0.1
    for name in CODE_COLUMNS:
        running_counts, expected = {}, []
        for code, label in zip(raw[name].astype(str), raw.label, strict=True):
            n_rows, n_serious = running_counts.get(code, (0, 0))
            expected.append((n_serious + 0.5) / (n_rows + 1))
            running_counts[code] = n_rows + 1, n_serious + label
        assert encoded[name].tolist() == expected


def test_ordered_target_encoding_is_independent_of_own_label_and_range_count(spark):
    df = spark.range(500).selectExpr(
        "id AS row_id",
        "int(id % 3 = 0) AS label",
        "nullif(id % 7, 0) AS a",
        "string(id % 2) AS b",
    )
    encoder = OrderedTargetEncoder(["a", "b"])
    assert_same_rows(encoder.transform(df, n_stretches=70), encoder.transform(df))

    flipped_df = df.selectExpr(
        "row_id", "if(row_id = 9, 1 - label, label) AS label", "a", "b"
    )
    row_encodings = (
        encoder.transform(d).where("row_id = 9").select("a", "b")
        for d in (df, flipped_df)
    )
    assert_same_rows(*row_encodings)


def test_quantile_edges_are_exact(spark):
    df = spark.range(1, 101).selectExpr("double(id * id) AS wide", "id % 3 AS few")
    edges = fit_quantiles(df, df.columns, n_bins=4)
    assert [column_edges.tolist() for column_edges in edges] == [
        [25**2, 50**2, 75**2],
        [0, 1],
    ]


def test_param_grid_overrides_stage_defaults(spark):
    df = create_local_table(spark, [(c, 0) for c in "aabc"], "c string, label int")
    stage = LinearFeatures(FeatureSet(("c",)))
    grid = ParamGridBuilder().addGrid(stage.getParam("min_rows"), [1, 2]).build()
    fitted_models = Pipeline(stages=[stage]).fit(df, grid)
    assert [model.stages[0].profile.vocabulary.width for model in fitted_models] == [
        3,
        2,
    ]
    assert stage.getOrDefault("min_rows") == 40


def test_stages_save_and_load_in_mllib_pipeline(spark, tiny_dir, tmp_path):
    tree = DecisionTreeClassifier(weightCol="weight", maxDepth=3)
    pipeline = Pipeline(stages=[TreeFeatures(BASELINE_FEATURES), ClassWeights(), tree])
    fitted = pipeline.fit(load_training_rows(spark, tiny_dir))
    save_model(fitted, str(tmp_path))
    new_df = table(spark, tiny_dir, "new_accidents")
    loaded = load_model(spark, str(tmp_path))
    assert_same_rows(
        *(scores(model.transform(new_df), "row_id") for model in (loaded, fitted))
    )


def test_unknown_codes_inside_and_outside_fitted_range_are_encoded_as_unseen(spark):
    train_df = create_local_table(
        spark, [(0, 0), (127, 1), (None, 0)], "code bigint, label int"
    )
    expected = {0: 0, 127: 1, None: 2, -1: -1, 5: -1, 128: -1, 2**32: -1, -(2**63): -1}
    test_df = create_local_table(
        spark, list(expected.items()), "code bigint, position int"
    )
    actual = sorted_rows(Vocabulary.fit(train_df, ["code"]).ordinal(test_df))
    assert sorted(actual) == sorted((index, index) for index in expected.values())
