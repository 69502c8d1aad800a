"""Isotonic calibration of model margins to the probability of a serious outcome.

Class balancing inflates that probability. The correction is the non-decreasing map with the least
squared error, fitted with the pool adjacent violators algorithm (PAVA). A *pool* is an interval of
margins that share one fitted value. Neighbours that merge within a range of margins also merge in
the global solution, so PAVA runs on each range partition in parallel, and the few resulting pools
are then merged again over wider ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import finite
from crashlens.operators.joins import lookup_join
from crashlens.operators.partitioning import materialize, materialize_summary
from crashlens.operators.running import with_running_sums

RANGES_PER_MERGE = 64
_POOL_SCHEMA = "model string, low double, high double, n_rows bigint, n_serious bigint"


def fit_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit a calibration map for each ``model`` from the ``margin`` and ``label`` columns.

    Returns one row per pool, mapping margins from ``low`` to ``high`` to a ``risk``. Rows with a
    null label or a non-finite margin are ignored. n rows produce at most about n^(2/3) pools.
    """
    pools = (
        scored_df.where(f"label IS NOT NULL AND {finite('margin')} IS NOT NULL")
        .groupBy("model", F.expr("margin AS low"), F.expr("margin AS high"))
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(label) AS n_serious"))
    )
    n_partitions = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        partitioned = materialize(pools).repartitionByRange(
            n_partitions, "model", "low"
        )
        pools = partitioned.sortWithinPartitions("model", "low").mapInArrow(
            _pool_adjacent_violators, _POOL_SCHEMA
        )
        if n_partitions == 1:
            return pools.selectExpr(
                "model", "low", "high", "n_serious / n_rows AS risk", "n_rows"
            )
        n_partitions = max(1, n_partitions // RANGES_PER_MERGE)


def apply_calibration(
    scored_df: DataFrame, calibration_df: DataFrame, key: str
) -> DataFrame:
    """Return ``model``, ``key``, ``margin`` and the calibrated ``risk`` for each row.

    The risk is linearly interpolated between pools and constant beyond the outermost ones. It is
    null if the margin is not finite or the model has no calibration map.
    """
    pools = materialize_summary(
        with_running_sums(calibration_df, ["model"], ["low"], {"pool_no": "1"})
    )
    lower = pools.selectExpr("model", "pool_no", "high", "risk AS lower_risk")
    upper = pools.selectExpr(
        "model", "pool_no - 1 AS pool_no", "low", "risk AS upper_risk"
    )
    intervals = materialize_summary(lower.join(upper, ["model", "pool_no"], "full"))

    # As-of join: union the rows with the pools' lower bounds and sort by margin. The running count
    # of bounds is then each row's pool number.
    rows = scored_df.selectExpr("model", key, "margin", "true AS is_row")
    bounds = pools.selectExpr("model", "low AS margin", "false AS is_row")
    combined = rows.unionByName(bounds, allowMissingColumns=True)
    sum_exprs = {"pool_no": "int(NOT is_row)"}
    assigned = with_running_sums(
        combined, ["model"], ["margin", "is_row", key], sum_exprs
    ).where("is_row")
    interpolation_expr = (
        "lower_risk + (upper_risk - lower_risk) * (margin - high) / (low - high)"
    )
    risk_expr = f"""CASE WHEN {finite("margin")} IS NULL THEN NULL
        WHEN high IS NULL THEN upper_risk
        WHEN low IS NULL OR margin <= high THEN lower_risk
        ELSE least(upper_risk, {interpolation_expr})
    END AS risk"""
    joined = lookup_join(assigned, intervals, ["model", "pool_no"], "left")
    return joined.selectExpr("model", key, "margin", risk_expr)


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pools: list[tuple] = []
    for batch in batches:
        for model, low, high, n_rows, n_serious in zip(
            *batch.to_pydict().values(), strict=True
        ):
            while pools:
                prev_model, prev_low, _, prev_rows, prev_serious = pools[-1]
                if prev_model != model or prev_serious * n_rows < n_serious * prev_rows:
                    break
                pools.pop()
                low = prev_low
                n_rows = n_rows + prev_rows
                n_serious = n_serious + prev_serious
            pools.append((model, low, high, n_rows, n_serious))
    if pools:
        yield pa.record_batch(list(zip(*pools, strict=True)), names=batch.schema.names)
