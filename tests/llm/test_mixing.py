from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from crashlens.llm.mixing import MixConfig, interleave_sources, mix_sources, plan_mix
from tests.llm.samples import documents, prose, split_words
from tests.support import to_sorted_pandas, sorted_rows

# Assigned in code point order, these sources get weights 5, 2, 1, 5 and 2. The first is so small
# that its target is capped, and redistributing its excess pushes the fourth over the cap too.
SOURCE_COUNTS = {"B": 2, "a": 150, "b": 30, "é": 40, None: 18}
ROWS = [
    (1000 * source_idx + doc_idx, prose(doc_idx, 10), "en", source)
    for source_idx, (source, n_docs) in enumerate(SOURCE_COUNTS.items())
    for doc_idx in range(n_docs)
]
EMPTY_DOCUMENTS = [(9001, None, None, "a"), (9002, " \n", "en", "b")]


def test_caps_targets_and_interleaves_sources_proportionally(spark):
    mix = plan_mix(
        documents(spark, ROWS + EMPTY_DOCUMENTS), MixConfig(budget_share=1.05)
    )
    allocations = to_sorted_pandas(mix.takings(), "doc_id").fillna({"source": "null"})
    source_stats = allocations.groupby("source").agg(
        {"target": "max", "taken": "sum", "source_size": "max"}
    )
    expected_targets = {"B": 60, "a": 504, "b": 252, "é": 1200, "null": 504}
    assert source_stats.target.to_dict() == pytest.approx(expected_targets)
    assert source_stats.source_size["a"] == 1500
    assert (abs(source_stats.taken - source_stats.target) <= 10).all()
    assert allocations.taken.tolist()[-2:] == [0, 0]

    uses = allocations[allocations["size"] > 0].groupby("source").uses
    assert (uses.max() - uses.min() <= 1).all()
    assert uses.max().max() == 3

    schedule = to_sorted_pandas(
        mix.schedule.selectExpr("mixed", "finish", "size", "queue.source"), "mixed"
    )
    assert schedule.mixed.tolist() == list(range(10, 2521, 10))
    assert schedule.finish.is_monotonic_increasing
    for source, target in expected_targets.items():
        cumulative_size = np.cumsum(
            schedule["size"] * (schedule.source.fillna("null") == source)
        )
        assert abs(cumulative_size - schedule.mixed * target / 2520).max() <= 30


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, small_table_limit):
    edge_case_rows = [
        ROWS[0],
        (None, "no id", None, "B"),
        (7000, prose(0, 50_000), "en", "a"),
    ]
    docs = documents(spark, ROWS + EMPTY_DOCUMENTS + edge_case_rows)
    planned_counts = Counter()
    for doc_id, size, uses in sorted_rows(
        plan_mix(docs).takings().select("doc_id", "size", "uses")
    ):
        planned_counts[doc_id, size] += uses
    assert planned_counts[0, 10] == 6

    small_table_limit(0)
    mixed_df = mix_sources(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row[0], len(split_words(row[1]))) for row in sorted_rows(mixed_df))
        == +planned_counts
    )


def test_interleaving_preserves_rows_and_follows_schedule_order(spark):
    rows = [*ROWS, *EMPTY_DOCUMENTS, *[ROWS[5]] * 150, (None, "no id", None, "B")]
    docs = documents(spark, rows)
    expected = sorted_rows(plan_mix(docs).schedule.select("mixed", "row_key.doc_id"))
    actual = interleave_sources(docs.repartition(3)).collect()
    assert [
        (end_offset, document.doc_id) for end_offset, document in actual
    ] == expected
    assert {document[:4] for _, document in actual} <= set(rows)
    sizes = [len(split_words(document.text)) for _, document in actual]
    assert np.cumsum(sizes).tolist() == [end_offset for end_offset, _ in actual]
    assert interleave_sources(documents(spark, [])).isEmpty()


def test_explicit_weights_exclude_unlisted_sources(spark):
    mix = plan_mix(
        documents(spark, ROWS),
        MixConfig({"B": 1, None: 3}, budget_share=2, max_passes=2),
    )
    source_totals = sorted_rows(mix.takings().groupBy("source").sum("taken"))
    assert dict(source_totals) == {"B": 40, "a": 0, "b": 0, "é": 0, None: 360}


def test_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=())
