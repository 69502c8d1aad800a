"""Render Python names and values as Spark SQL identifiers and literals."""

from __future__ import annotations

import json
from typing import Any


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | None) -> str:
    """Render a scalar as a SQL literal.

    Doubles keep full precision, and strings are escaped to prevent variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def constant(value: Any, sql_type: str) -> str:
    """Render a nested list or dict as a ``from_json`` call that the optimizer constant-folds."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, {literal(sql_type)})"
