"""URL classification by allow/block rules, with host link-graph scores as a fallback.

Trust propagates from trusted hosts along outgoing links, as personalized PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates from blocked hosts backwards along
incoming links (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).

Distrust is divided among the hosts that link to a blocked host, so many such hosts dilute each
other's scores. *Exposure* follows the same edges without that dilution: each host receives the mean
score of the hosts it links to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, islice
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import constant
from crashlens.llm.corpus import look_up, string_or_empty, checkpoint_to_storage
from crashlens.operators.joins import salted_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
SCORE_COLUMNS = ("trust", "distrust", "exposure")


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the threshold for blocking a host.

    A full-weight seed starts with a score of 1 regardless of graph size, and each iteration scales
    the propagated mass by ``damping``. Iteration stops once every walk propagates a total mass
    below ``tolerance``, or after ``max_steps`` if set. A host is blocked if its distrust exceeds
    its trust and either its distrust or its exposure is at least ``threshold``.
    """

    damping: float = 0.85
    max_steps: int | None = None
    tolerance: float = 1e-3
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.max_steps is None and not (self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Without max_steps, damping must be below 1 and tolerance above 0"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return a ``verdict`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's
    scores determine the verdict. Unless ``seeds`` (``host``, ``trust``, ``distrust``) is given, a
    host's seed trust and distrust are the fractions of its pages that the rules allow and block.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and
    is allowed. Hosts unreachable from any seed are also allowed. Null HTML has no links. Duplicate
    rows are each classified, other columns are ignored, and empty input produces an empty result.
    """
    rule_verdicts = apply_rules(pages, rules)
    if seeds is None:
        seeds = rule_verdicts.groupBy("host").agg(
            F.expr("avg(int(verdict <=> 'allow')) AS trust"),
            F.expr("avg(int(verdict <=> 'block')) AS distrust"),
        )
    scores = propagate_scores(
        extract_host_edges(pages), seeds.where("host != ''"), config
    )
    meets_threshold = F.greatest("distrust", "exposure") >= config.threshold
    should_block = meets_threshold & (F.col("distrust") > F.col("trust"))
    return (
        look_up(rule_verdicts, scores, ["host"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(should_block, "block").otherwise("allow")),
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Return each page's ``host``, ``path``, best matching ``rule`` and ``verdict`` (null if none).

    Pass a small rule set as a list, which is evaluated against every page. Pass a blocklist of any
    size as a DataFrame of ``verdict``, ``host`` and ``path``, which is joined. In a DataFrame, null
    paths are treated as empty, rows are deduplicated, and rows with a null host or an unknown
    verdict are ignored.
    """
    path = F.regexp_extract(string_or_empty("url"), HOST_AND_PATH_PATTERN, 2)
    urls = pages.select(
        "page_id", _extract_page_host().alias("host"), path.alias("path")
    )
    match_rules = (
        _match_rules_by_join if isinstance(rules, DataFrame) else _match_rules_inline
    )
    return match_rules(urls, rules).selectExpr(
        "page_id",
        "host",
        "path",
        "winner.host || winner.path AS rule",
        "winner.verdict",
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` to ``target`` edges between hosts, excluding self-loops."""
    targets = F.regexp_extract_all(string_or_empty("html"), F.lit(LINKED_HOST_PATTERN))
    return (
        pages.select(
            _extract_page_host().alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", _lower_ascii(F.col("target")))
        .where("source != '' AND source != target")
        .distinct()
    )


def propagate_scores(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``exposure`` for every host reachable from a seed.

    All three walks share one join per iteration, which adds one term of the PageRank series. Mass
    that reaches a dangling node is not redistributed. Only positive, finite seed values are used.
    """
    # Each transition's mass is divided by the degree of its ``sharer`` host within that walk.
    links = checkpoint_to_storage(edges, "host-links").selectExpr("""stack(3,
            'trust', source, target, source,
            'distrust', target, source, target,
            'exposure', target, source, source
        ) AS (walk, host, next_host, sharer)""")
    degrees = checkpoint_to_storage(
        links.groupBy("walk", "sharer").agg(F.count("*").alias("n")), "host-degrees"
    )
    transitions = checkpoint_to_storage(
        look_up(links, degrees, ["walk", "sharer"]).drop("sharer"), "host-moves"
    )
    seed_mass = seeds.selectExpr(
        "host",
        """stack(3,
            'trust', double(trust), 'distrust', double(distrust), 'exposure', double(distrust)
        ) AS (walk, mass)""",
    )
    total = frontier = checkpoint_to_storage(
        seed_mass.where("mass > 0 AND mass < double('inf')"), "host-mass"
    )
    for _ in islice(count(), config.max_steps):
        frontier = checkpoint_to_storage(
            look_up(transitions, frontier, ["walk", "host"])
            .groupBy("walk", F.col("next_host").alias("host"))
            .agg(F.sum(F.col("mass") * config.damping / F.col("n")).alias("mass")),
            "host-mass",
        )
        total = total.unionByName(frontier)
        residuals = frontier.groupBy("walk").agg(F.sum("mass").alias("mass"))
        if residuals.where(F.col("mass") >= config.tolerance).isEmpty():
            break
    scores = total.groupBy("host").agg(
        *(
            F.expr(f"sum(if(walk = '{walk}', mass, 0)) AS {walk}")
            for walk in SCORE_COLUMNS
        )
    )
    return checkpoint_to_storage(scores, "host-scores")


def _match_rules_inline(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def precedence(rule: Rule) -> tuple[int, bool, int]:
        return len(rule.host + rule.path), rule.verdict == "block", len(rule.host)

    def matches_url(rule: Column) -> Column:
        dot = F.lit(".")
        in_domain = F.endswith(F.concat(dot, "host"), F.concat(dot, rule["host"]))
        return in_domain & F.startswith("path", rule["path"])

    rules_literal = constant(
        [rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)],
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return urls.withColumn(
        "winner", F.get(F.filter(F.expr(rules_literal), matches_url), 0)
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules using one join key per parent domain and rule path length, not one per rule."""
    rules = checkpoint_to_storage(
        rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')")
        .selectExpr("host AS domain", "coalesce(path, '') AS prefix", "verdict")
        .distinct(),
        "url-rules",
    )
    prefix_lengths = checkpoint_to_storage(
        rules.selectExpr("domain", "length(prefix) AS n").distinct(), "url-rules"
    )
    max_labels = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    depths = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    domains = (
        urls.select("host", "path")
        .distinct()
        .selectExpr("*", f"explode({depths}) AS depth")
        .selectExpr("host", "path", "substring_index(host, '.', -depth) AS domain")
    )
    candidates = look_up(domains, prefix_lengths, ["domain"]).selectExpr(
        "*", "left(path, n) AS prefix"
    )
    precedence = "struct(length(domain || prefix), verdict = 'block', length(domain))"
    best_match_expr = f"max_by(struct(verdict, domain AS host, prefix AS path), {precedence}) AS winner"
    matches = look_up(candidates, rules, ["domain", "prefix"])
    best_matches = checkpoint_to_storage(
        matches.groupBy("host", "path").agg(F.expr(best_match_expr)), "url-winners"
    )
    return salted_join(urls, best_matches, ["host", "path"], "left")


def _extract_page_host() -> Column:
    return _lower_ascii(
        F.regexp_extract(string_or_empty("url"), HOST_AND_PATH_PATTERN, 1)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
