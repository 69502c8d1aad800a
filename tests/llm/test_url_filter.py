from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from crashlens.llm import queries, queries_sql
from crashlens.llm.url_filter import (
    PropagationConfig,
    Rule,
    apply_rules,
    classify_urls,
    propagate_scores,
)
from crashlens.sources.tables import create_local_table
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, to_sorted_pandas, sorted_rows

# All URLs and pages in this module are synthetic.
URL_RULE_CASES = [
    (
        "http://WWW.Example.com/en/a?/y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?next=http://a.net/es/", "example.com", "", None, None),
    ("ftp://É.net/fr/", "É.net", "/fr/", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def create_rules_df(spark, rules):
    return with_conflicting_columns(
        create_local_table(spark, rules, "verdict string, host string, path string")
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, url string, html string")
    )


def links(*hosts: str) -> str:
    return "".join(
        f'<p><A class="x" HREF="https://{host}/page">there</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = pages(
        spark, [(page_id, case[0], None) for page_id, case in enumerate(URL_RULE_CASES)]
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_RULE_CASES)]
    assert sorted_rows(apply_rules(pages_df, queries.URL_RULES)) == expected


def test_ignores_invalid_and_duplicate_rows_in_rules_table(spark):
    pages_df = pages(
        spark, [(page_id, case[0], None) for page_id, case in enumerate(URL_RULE_CASES)]
    )
    invalid_rules = [
        ("block", None, "/"),
        (None, "a.net:80", ""),
        ("maybe", "example.com", "/EN/"),
    ]
    rules_df = create_rules_df(spark, [*queries.URL_RULES * 2, *invalid_rules])
    assert sorted_rows(apply_rules(pages_df, rules_df)) == [
        (n, *case[1:]) for n, case in enumerate(URL_RULE_CASES)
    ]
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, [("block", "example.com", None)])
    )
    assert sorted_rows(classified_df.where("verdict = 'block'").select("page_id")) == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]
    assert apply_rules(pages_df, create_rules_df(spark, [])).where(
        "rule IS NULL"
    ).count() == len(URL_RULE_CASES)


def test_joined_rules_table_matches_in_memory_rules(spark, small_table_limit):
    hosts = ["test", "a.test", "ba.test", "b.a.test", "c.b.a.test", "a.test.", ""]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "/é😀"]
    all_rules = [Rule(*rule) for rule in product(("allow", "block"), hosts[:4], paths)]
    rules = [
        all_rules[n] for n in np.random.default_rng(0).permutation(len(all_rules))[:20]
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    pages_df = pages(
        spark, [(n, url, None) for n, url in enumerate(urls + [urls[9]] * 300)]
    )
    small_table_limit(0)
    assert sorted_rows(
        apply_rules(pages_df, create_rules_df(spark, rules))
    ) == sorted_rows(apply_rules(pages_df, rules))


def test_classifies_unmatched_hosts_by_link_graph(spark):
    rows = [
        (1, "http://good.test/", links("Friend.test")),
        (2, "http://spam.test/", links("victim.test")),
        (3, "http://farm.test/", "x " * 500_000 + links("spam.test", "farm.test")),
        (4, "http://feeder.test/", "<a href=//farm.test>"),
        (5, "http://friend.test/", links("half.test")),
        (6, "http://half.test/bad/", None),
        (6, "http://half.test/bad/", None),
        (7, "http://half.test/fine/", ""),
        (8, "http://victim.test/", '<a href="/spam.test">'),
        (None, None, links("spam.test")),
    ]
    rules = [
        Rule("allow", "good.test"),
        Rule("block", "spam.test"),
        Rule("allow", "spam.test"),
        Rule("block", "half.test", "/bad/"),
    ]
    actual = sorted_rows(
        classify_urls(pages(spark, rows), rules).select("page_id", "verdict")
    )
    assert [page_id for page_id, verdict in actual if verdict == "block"] == [
        2,
        3,
        4,
        6,
        6,
    ]
    assert len(actual) == len(rows)


@pytest.mark.parametrize("n_linking", [2, 1000])
def test_blocks_link_farm_and_its_hub_regardless_of_farm_size(spark, n_linking):
    farm_hosts = [f"farm{n}.test" for n in range(n_linking)]
    outlinks = dict.fromkeys(farm_hosts, ["spam.test"]) | {
        "spam.test": [],
        "hub.test": farm_hosts,
    }
    rows = [
        (n, f"http://{host}/", links(*outlinks[host]))
        for n, host in enumerate(outlinks)
    ]
    result = to_sorted_pandas(
        classify_urls(pages(spark, rows), [Rule("block", "spam.test")]), "page_id"
    )
    assert result.set_index("host").distrust["hub.test"] == pytest.approx(0.85**2)
    assert result.verdict.tolist() == ["block"] * len(rows)


def test_allows_host_with_incidental_link_to_blocked_host(spark):
    rows = [
        (1, "http://spam.test/", None),
        (2, "http://farm.test/", links("spam.test")),
        (3, "http://news.test/", links("spam.test", "a.test", "b.test")),
    ]
    result_df = classify_urls(pages(spark, rows), [Rule("block", "spam.test")])
    assert sorted_rows(result_df.select("page_id", "verdict")) == [
        (1, "block"),
        (2, "block"),
        (3, "allow"),
    ]


@pytest.mark.parametrize("endless", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_terminating_propagation_config(endless):
    with pytest.raises(ValueError, match="max_steps"):
        PropagationConfig(**endless)


def test_scores_match_truncated_personalised_pagerank(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((30, 30)) < 0.1) & ~np.eye(30, dtype=bool)
    adjacency[1:, 0] = True
    edges = [(str(a), str(b)) for a, b in np.argwhere(adjacency)]
    seed_scores = rng.random((2, 30))
    scores_df = propagate_scores(
        create_local_table(spark, edges, "source string, target string"),
        create_local_table(
            spark,
            [(str(host), *seed_scores[:, host]) for host in range(30)],
            "host string, trust double, distrust double",
        ),
        PropagationConfig(max_steps=3, tolerance=0),
    )
    actual = to_sorted_pandas(
        scores_df.selectExpr("int(host)", "trust", "distrust"), "host"
    )
    for column, seed_vector, graph in zip(
        ("trust", "distrust"), seed_scores, (adjacency, adjacency.T), strict=True
    ):
        transition = 0.85 * graph / np.maximum(graph.sum(1, keepdims=True), 1)
        expected = sum(
            seed_vector @ np.linalg.matrix_power(transition, k) for k in range(4)
        )
        assert actual[column].to_numpy() == pytest.approx(expected)


def test_handles_empty_input(spark):
    assert classify_urls(pages(spark, []), []).isEmpty()


def test_query_selects_same_rules_as_reference_sql(spark, small_dir):
    result_df = queries.url_verdicts(spark, small_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result_df, queries_sql.WINNING_URL_RULES, small_dir)
