"""Data skew tests: large-table plans give the same results when one key has a third of the rows."""

from __future__ import annotations

import pytest

from crashlens.llm import queries
from crashlens.llm.corpus import look_up, checkpoint_to_storage
from crashlens.llm.reply_trees import select_best_paths
from crashlens.sources.tables import create_local_table, table
from tests.llm.samples import documents, prose
from tests.support import assert_same_rows, get_physical_plan


def bushy_paths(spark, data_dir):
    messages_df = table(spark, data_dir, "documents").selectExpr(
        "1 AS conv_id",
        "doc_id AS message_id",
        "if(doc_id % 3 = 0, nullif(0, doc_id), doc_id - 1) AS parent_id",
        "source AS role",
        "text",
        "doc_id % 7 AS score",
    )
    return select_best_paths(messages_df, branches=None)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hot")
    shared_text = prose(0, 300)
    texts = [(shared_text, f"{shared_text} {n}", prose(n))[n % 3] for n in range(900)]
    rows = [
        (n, text, "en", "hot" if n % 3 == 0 else str(n % 7))
        for n, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    # Synthetic pages that all link to the same host.
    link = '<a href="//hot.net/">'
    pages = [
        (n, f"http://{source}.net/{'es' * (source == 'hot')}/", link + text)
        for n, text, _, source in rows
    ]
    pages = create_local_table(spark, pages, "page_id long, url string, html string")
    pages.write.parquet(str(folder / "pages.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.warc_round_trip,
        queries.near_duplicates,
        queries.quality_verdicts,
        bushy_paths,
    ],
    ids=lambda query: query.__name__,
)
def test_salted_results_match_broadcast_results(
    spark, hot_dir, small_table_limit, query
):
    broadcast_result = query(spark, hot_dir).toArrow()
    small_table_limit(0)
    assert_same_rows(query(spark, hot_dir), broadcast_result)


def test_highly_compressed_table_is_not_broadcast(spark):
    compressed_df = checkpoint_to_storage(
        spark.range(200_000).selectExpr("id div 1000 AS a", "id % 1000 AS b"), "test"
    )
    assert "salt" in get_physical_plan(
        look_up(compressed_df, compressed_df, ["a", "b"])
    )
    assert "salt" not in get_physical_plan(
        look_up(compressed_df, compressed_df.where("a = 0"), ["a", "b"])
    )
