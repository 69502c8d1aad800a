"""Value counts and lookups over many categorical columns at once."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import MISSING, category
from crashlens.functions.literals import constant, literal, quoted
from crashlens.operators.evaluation import split_codegen_methods
from crashlens.operators.joins import lookup_join
from crashlens.operators.partitioning import get_small_table_threshold

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_LOOKUPS_PER_METHOD = 8

# Non-negative codes below this limit are looked up by array index, without a search.
_MAX_DIRECT_CODES = 128

# Effective size of an inlined entry, which is repeatedly parsed, printed and sent with the plan.
_BYTES_PER_INLINE_ENTRY = 1024


def are_integer_columns(df: DataFrame, columns: Sequence[str]) -> bool:
    types = dict(df.dtypes)
    return all(types[name] in _INTEGER_TYPES for name in columns)


def count_codes(
    df: DataFrame, columns: Sequence[str], *extra_aggs: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and any ``extra_aggs`` for each ``(feature, code)`` in a single pass.

    If all columns are integers they are grouped as integers, which is several times faster than
    as strings; otherwise ``code`` is the category string.
    """
    codes = ", ".join(
        columns if are_integer_columns(df, columns) else map(category, columns)
    )
    codes_array = f"array({codes})" if columns else "cast(array() AS array<int>)"
    return (
        df.selectExpr("*", f"posexplode({codes_array}) AS (feature_no, listed_code)")
        .groupBy(*by, "feature_no", F.expr("listed_code AS code"))
        .agg(*map(F.expr, ("count(*) AS n_rows", *extra_aggs)))
        .selectExpr(
            f"{constant(list(columns), 'array<string>')}[feature_no] AS feature",
            "* EXCEPT (feature_no)",
        )
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], *extra_aggs: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`count_codes`, but return each code as a ``category`` string."""
    return count_codes(df, columns, *extra_aggs, by=by).selectExpr(
        "feature", f"{category('code')} AS category", "* EXCEPT (feature, code)"
    )


@dataclass(frozen=True)
class CategoryLookup:
    """A ``(feature, category, value)`` lookup table, unique on ``(feature, category)``.

    With 25 columns, one join per column would dominate the query plan. Each feature's entries are
    therefore inlined as literals up to a size limit, and only features with too many entries fall
    back to a join.
    """

    table: DataFrame

    def attach(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any helper columns, and lookup SQL per column (null if unmatched)."""
        inline_entries, join_features = self._entries(columns)
        value_exprs = {}
        for name in columns:
            if name in join_features:
                df, value_exprs[name] = self._join(df, name)
            elif are_integer_columns(df, [name]):
                value_exprs[name] = self._by_integer(name, inline_entries[name])
            else:
                value_exprs[name] = self._by_text(name, inline_entries[name])
        if len(columns) > _LOOKUPS_PER_METHOD:
            value_exprs[columns[0]] = split_codegen_methods(value_exprs[columns[0]])
        return df, value_exprs

    def replace(self, df: DataFrame, columns: Sequence[str], default: str) -> DataFrame:
        """Replace each column with its lookup value. ``default`` is SQL; ``{}`` is the column."""
        attached_df, value_exprs = self.attach(df, columns)
        return attached_df.selectExpr(
            *(
                (
                    f"coalesce({value_exprs[name]}, {default.format(name)}) AS {name}"
                    if name in value_exprs
                    else quoted(name)
                )
                for name in df.columns
            )
        )

    @cached_property
    def _value_type(self) -> str:
        return dict(self.table.dtypes)["value"]

    def _entries(
        self, columns: Sequence[str]
    ) -> tuple[dict[str, dict[str, Any]], set[str]]:
        """Return the entries to inline per feature, and the names of features that need a join."""
        limit = get_small_table_threshold(self.table) // _BYTES_PER_INLINE_ENTRY
        entries_df = self._of_features(columns)
        entries = entries_df.limit(limit + 1).collect()
        join_features: set[str] = set()
        if len(entries) > limit:
            sizes = sorted(
                entries_df.groupBy("feature").count().collect(), key=lambda row: row[1]
            )
            cumulative_sizes = accumulate(size for _, size in sizes)
            join_features = {
                name
                for (name, _), total in zip(sizes, cumulative_sizes, strict=True)
                if total > limit
            }
            entries = self._of_features(
                [n for n in columns if n not in join_features]
            ).collect()
        inline_entries: dict[str, dict[str, Any]] = {name: {} for name in columns}
        for name, key, value in entries:
            inline_entries[name][key] = value
        return inline_entries, join_features

    def _of_features(self, columns: Sequence[str]) -> DataFrame:
        names = ", ".join(map(literal, [None, *columns]))
        entries_df = self.table.where(f"feature IN ({names}) AND category IS NOT NULL")
        return entries_df.selectExpr("feature", "category", "value")

    def _join(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        key_col = f"{name}__category"
        value_col = f"{name}__value"
        entries_df = self._of_features([name]).selectExpr(
            f"category AS {key_col}", f"value AS {value_col}"
        )
        keyed_df = df.selectExpr("*", f"{category(name)} AS {key_col}")
        return lookup_join(keyed_df, entries_df, [key_col], "left"), value_col

    def _by_integer(self, name: str, entries: Mapping[str, Any]) -> str:
        codes = {
            int(text): value
            for text, value in entries.items()
            if _is_canonical_bigint(text)
        }
        if all(0 <= code < _MAX_DIRECT_CODES for code in codes):
            dense_values = [
                *map(codes.get, range(_MAX_DIRECT_CODES)),
                entries.get(MISSING),
            ]
            index = f"if({name} >= 0 AND {name} < {_MAX_DIRECT_CODES}, int({name}), -1)"
            values = constant(dense_values, f"array<{self._value_type}>")
            return f"get({values}, if({name} IS NULL, {_MAX_DIRECT_CODES}, {index}))"
        buckets = _bucket_entries(codes, int)
        bucket_expr = f"coalesce(pmod({name}, {len(buckets)}), {len(buckets)})"
        null_bucket = {0: entries[MISSING]} if MISSING in entries else {}
        return self._search(
            [*buckets, null_bucket], bucket_expr, f"coalesce({name}, 0L)", "bigint"
        )

    def _by_text(self, name: str, entries: Mapping[str, Any]) -> str:
        buckets = _bucket_entries(entries, lambda text: zlib.crc32(text.encode()))
        bucket_expr = f"crc32(binary({category(name)})) % {len(buckets)}"
        return self._search(buckets, bucket_expr, category(name), "string")

    def _search(
        self, buckets: list[dict], bucket_expr: str, key: str, key_type: str
    ) -> str:
        """Return SQL that looks up ``key``. Spark scans arrays linearly, so buckets are small."""
        keys = constant(
            [list(entries) for entries in buckets], f"array<array<{key_type}>>"
        )
        values = constant(
            [list(entries.values()) for entries in buckets],
            f"array<array<{self._value_type}>>",
        )
        index = f"int(array_position(get({keys}, int({bucket_expr})), {key})) - 1"
        return f"get(get({values}, int({bucket_expr})), {index})"


def _is_canonical_bigint(text: str) -> bool:
    """Return whether ``text`` is the canonical string form of a bigint."""
    try:
        return str(int(text)) == text and -(2**63) <= int(text) < 2**63
    except ValueError:
        return False


def _bucket_entries(entries: Mapping, hash_fn: Callable[[Any], int]) -> list[dict]:
    # Use few distinct bucket counts so that similarly sized tables share their compiled code.
    n_buckets = 2 ** max(4, len(entries).bit_length()) - 1
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for key, value in entries.items():
        buckets[hash_fn(key) % n_buckets][key] = value
    return buckets
