"""Run manifests that record the prediction target, dataset sizes, features and best model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.accidents import BASELINE_FEATURES, SEVERITY, FeatureSet
from crashlens.functions.cleaning import MISSING
from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.functions.literals import constant, literal
from crashlens.operators.comparisons import select_best_models
from crashlens.operators.split import ClassQuotas

TASK = "binary_serious_vs_light"
MODELS_FOLDER = "models"


def manifests(
    comparison_df: DataFrame,
    quotas: ClassQuotas,
    features: FeatureSet,
    source: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one manifest row per run in ``comparison_df``."""
    array_columns = {
        "features_cat": features.categorical,
        "features_num": features.numeric,
        "naive_features": BASELINE_FEATURES.among(features.columns).columns,
        "cleaning": (
            f"rows without {SEVERITY} are dropped",
            f"missing codes become the category {MISSING}",
            "missing numerics take the training median, or rank lowest in categorical boosting",
            f"a stratified fifth is held out, with seed {seed}",
        ),
    }
    ordered_models_expr = (
        "sort_array(collect_list(struct(line_no, model))).model AS story"
    )
    return select_best_models(comparison_df, ordered_models_expr).selectExpr(
        "run_id",
        f"'{TASK}' AS task",
        "story",
        f"{quotas.n_train}L AS n_train",
        f"{quotas.n_test}L AS n_test",
        f"double({literal(quotas.pos_rate)}) AS pos_rate",
        "best_model",
        "best_macro_f1",
        *(
            f"{constant(values, 'array<string>')} AS {name}"
            for name, values in array_columns.items()
        ),
        f"'serious if {SEVERITY} is at most 2, else light' AS target",
        f"{literal(source)} AS source",
        f"""map_from_entries(transform(array_distinct(story),
            name -> struct(name, concat('{MODELS_FOLDER}/', name)))) AS model_artifacts""",
    )


def publish_manifests(manifests_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the manifests as JSON Lines, and return them read back."""
    manifests_df.write.json(
        output_dir, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )
    return manifests_df.sparkSession.read.json(
        output_dir, schema=manifests_df.schema, mode="FAILFAST"
    )
