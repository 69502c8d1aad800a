from __future__ import annotations

from collections import Counter

import pytest

from crashlens.llm import queries, queries_sql
from crashlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import documents, prose
from tests.support import assert_matches_sql, get_physical_plan, sorted_rows

LONG_TEXT = prose(1, 200_000)
ROWS_AND_EXPECTED = [
    ((1, "a b"), (2, 3, False)),
    ((2, "a\t\x0bb"), (2, 3, True)),
    ((3, "\rab\n"), (2, 3, False)),
    ((4, "a\xa0b"), (4, 1, True)),
    ((5, "ba"), (5, 1, True)),
    ((6, None), (8, 3, False)),
    ((7, ""), (8, 3, False)),
    ((8, " "), (8, 3, True)),
    ((9, LONG_TEXT + "x"), (9, 1, True)),
    ((10, LONG_TEXT + "y"), (11, 2, False)),
    ((11, LONG_TEXT + " y"), (11, 2, True)),
    ((12, "twice"), (12, 3, True)),
    ((12, "twice"), (12, 3, False)),
    ((None, "twice"), (12, 3, False)),
    ((12, "another text under that id"), (12, 1, True)),
]
ROWS = [row for row, _ in ROWS_AND_EXPECTED]


@pytest.mark.parametrize("limit", [2**24, 0], ids=["broadcast", "salted"])
def test_finds_duplicate_groups_and_canonical_rows(spark, small_table_limit, limit):
    small_table_limit(limit)
    groups_df = find_exact_duplicates(documents(spark, ROWS))
    assert Counter(sorted_rows(groups_df)) == Counter(
        (row[0], *expected) for row, expected in ROWS_AND_EXPECTED
    )
    assert not any(
        keyword in get_physical_plan(groups_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [row for row, (*_, is_kept) in ROWS_AND_EXPECTED if is_kept]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted(expected)


def test_query_matches_reference_sql(spark, small_dir):
    actual_df = queries.exact_duplicates(spark, small_dir)
    assert_matches_sql(actual_df, queries_sql.EXACT_DUPLICATE_GROUPS, small_dir)
