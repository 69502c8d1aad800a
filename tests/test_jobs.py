"""Test the training, report and study jobs by checking their output files."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from crashlens import cli
from crashlens.accidents import CODE_COLUMNS
from crashlens.jobs import training
from crashlens.models import designs
from crashlens.models.base import MajorityClassifier, MajorityModel
from crashlens.models.catalogue import build_study_models
from crashlens.persistence import load_model, save_model
from crashlens.plans import profiles, reports
from crashlens.plans.wiring import load_training_rows
from crashlens.sources.tables import table
from tests.support import assert_same_rows, to_sorted_pandas


def rule(condition: str) -> Pipeline:
    """Build a classifier that predicts from a SQL condition and outputs no scores."""
    statement = (
        f"SELECT *, int(coalesce({condition}, false)) AS prediction FROM __THIS__"
    )
    return Pipeline(stages=[SQLTransformer(statement=statement)])


def read_published_csv(directory: Path) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(directory.glob("*.csv"))), ignore_index=True
    )


def test_training_writes_all_artifacts(spark, tiny_dir, tmp_path):
    models = build_study_models()
    models["categorical_boosting"] = replace(models["categorical_boosting"], n_trees=24)
    specs_df = table(spark, tiny_dir, "model_specs").where("model != 'linear_svm'")
    training.train_and_compare(
        table(spark, tiny_dir, "accidents"), str(tmp_path), specs_df, models
    )

    comparison = read_published_csv(tmp_path / "comparison")
    assert comparison.model.tolist() == list(models)
    assert comparison.model[comparison.family.isna()].tolist() == ["linear_svm"]
    assert (
        comparison.n_test == math.ceil(load_training_rows(spark, tiny_dir).count() / 5)
    ).all()
    assert (comparison.train_seconds > 0).all()
    baseline = comparison.iloc[0]
    assert (baseline.balanced_accuracy, baseline.f1_serious, baseline.roc_auc) == (
        0.5,
        0,
        0.5,
    )

    ranking = (
        comparison[1:]
        .sort_values("macro_f1", ascending=False, kind="stable")
        .model.tolist()
    )
    assert read_published_csv(tmp_path / "ranking").model.tolist() == ranking
    assert comparison.model[comparison.is_best].tolist() == ranking[:1]
    assert len(read_published_csv(tmp_path / "class_report")) == 5 * len(models)

    manifest = json.loads(next((tmp_path / "manifest").glob("*.json")).read_text())
    assert (manifest["best_model"], manifest["story"]) == (ranking[0], list(models))
    assert manifest["features_cat"] == list(CODE_COLUMNS)
    new_df = table(spark, tiny_dir, "new_accidents")
    model_paths = (manifest["model_artifacts"][ranking[0]], "best_model")
    assert_same_rows(
        *(
            training.score_with_saved_model(f"{tmp_path}/{path}", new_df)
            for path in model_paths
        )
    )


def test_resume_reuses_only_completed_models_and_rejects_changed_input(
    spark, tiny_dir, tmp_path
):
    df = load_training_rows(spark, tiny_dir)
    run_dir = str(tmp_path)
    models = {"whole": MajorityClassifier(), "half_written": MajorityClassifier()}
    training.TrainingRun.open(df, run_dir).fit(models)
    (tmp_path / "models/half_written/_FINISHED").unlink()

    for resume, expected_reused in ((True, [True, False]), (False, [False, False])):
        results = training.TrainingRun.open(df, run_dir, resume=resume).fit(models)
        assert [result.reused for result in results] == expected_reused
    assert not (tmp_path / "comparison").exists()
    with pytest.raises(ValueError, match="input has changed"):
        training.TrainingRun.open(df.where("year_source > 2020"), run_dir, resume=True)
    for name in ("row_id", "shaa"):
        with pytest.raises(ValueError, match="input has changed"):
            training.TrainingRun.open(
                df.withColumn(name, df[name] + 1), run_dir, resume=True
            )


def test_shared_encoding_is_materialized_once_and_timed_separately(
    spark, tiny_dir, tmp_path, monkeypatch
):
    calls, materialize = [], designs.materialize
    monkeypatch.setattr(
        designs, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    run = training.TrainingRun.open(load_training_rows(spark, tiny_dir), str(tmp_path))
    run.fit(build_study_models("logistic_regression", "linear_svm"))
    assert len(calls) == 1
    assert min(json.loads((tmp_path / "encoding.json").read_text()).values()) > 0


def test_load_model_rejects_unknown_class(spark, tmp_path):
    save_model(MajorityModel(1), str(tmp_path / "model"))
    tampered_dir = tmp_path / "forged"
    tampered_dir.mkdir()
    (tampered_dir / "arrays.npz").write_bytes(
        (tmp_path / "model/arrays.npz").read_bytes()
    )
    (tampered_dir / "state.json").write_text(
        json.dumps({"class": "pathlib.Path", "items": []})
    )
    with pytest.raises(ValueError, match="unknown class"):
        load_model(spark, str(tampered_dir))


def test_report_without_model_comparisons_still_counts_accidents(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inputs"
    output_dir = tmp_path / "report"
    table(spark, awkward_dir, "accidents").where("humrat_teuna > 3").write.parquet(
        str(input_dir / "accidents.parquet")
    )
    reports.build_report_tables(spark, awkward_dir, str(output_dir))
    points = to_sorted_pandas(
        reports.build_report_tables(spark, str(input_dir), str(output_dir)),
        "series",
        "item",
    )

    assert set(points.series) == {"class", "year"}
    assert points.amount[points.series == "class"].tolist() == [0, 0]
    assert read_published_csv(output_dir / "macro_f1").empty
    assert set(read_published_csv(output_dir / "unknown_severities").humrat_teuna) == {
        4,
        9,
    }


def test_strict_decode_quarantines_or_raises_on_unknown_severities(
    spark, awkward_dir, tmp_path
):
    accidents_df = table(spark, awkward_dir, "accidents")
    decoded_df = profiles.decode_strict(spark, awkward_dir, str(tmp_path))
    errors_df = spark.read.parquet(str(tmp_path / "unknown_severities"))
    assert (
        decoded_df.count() + errors_df.count()
        == accidents_df.where("humrat_teuna IS NOT NULL").count()
    )
    with pytest.raises(Exception, match=r"Unknown severity code -?\d"):
        profiles.decode_strict(spark, awkward_dir, stop_on_unknown=True).collect()


def test_cli_commands_chain_via_output_directories(spark, tiny_dir, tmp_path):
    cli.main(["ingest", tiny_dir, str(tmp_path / "data")])
    cli.main(["report", str(tmp_path / "data"), str(tmp_path / "report")])
    assert set(read_published_csv(tmp_path / "report/overview").series) == {
        "severity",
        "class",
        "year",
    }
    cli.main(["query", tiny_dir, str(tmp_path), "yearly_sink"])
    years = pd.read_parquet(tmp_path / "yearly_sink.parquet").year_source
    assert all(
        (tmp_path / f"yearly_sink/yearly/year_source={year}").exists() for year in years
    )
    with pytest.raises(FileNotFoundError, match="accidents is missing"):
        cli.main(["train", str(tmp_path / "report"), str(tmp_path / "training")])
