"""Performance workarounds for Spark expression evaluation. Neither affects results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst pushes a filter through a projection by inlining the projected expression. It does not
    push a filter through a generator, so the values are emitted by a single-row generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def split_codegen_methods(expression: str) -> str:
    """Wrap ``expression`` in an identity lambda, making a wide projection several times faster.

    Whole-stage codegen puts a projection into one Java method, and the JIT compiler skips methods
    over 8 KB. A projection that contains a lambda is compiled into short methods instead.
    """
    return f"transform(array({expression}), same -> same)[0]"
