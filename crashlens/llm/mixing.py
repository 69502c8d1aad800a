"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
the cumulative size of its queue, including itself, divided by the source's target size. Sorting
all queues by finish time interleaves them so that every prefix of the result has the target source
proportions. The mix is the prefix that fits the budget.

Both running sums are computed over row ranges, so no source needs to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.llm.corpus import (
    carried,
    look_up,
    string_or_empty,
    row_key,
    checkpoint_to_storage,
    word_count,
)
from crashlens.operators.joins import salted_join
from crashlens.operators.running import with_row_number, with_running_sums

DOCUMENT_KEY = ["row_key", "queue"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get weight 0, or
    a sequence assigned cyclically to the sources in code point order, nulls last. The total budget
    is ``budget_share`` times the corpus size. Each document is used at most ``max_passes`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.0
    max_passes: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget_share < 0
            or self.max_passes < 1
        ):
            raise ValueError(
                "A recipe needs weights and a budget of at least 0, and one pass"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: all documents with their source's target size, and the sampling schedule.

    ``schedule`` has one row per use of a document, with its ``pass_no``, virtual ``finish`` time
    and ``mixed``, the cumulative size of the mix including that row.
    """

    documents: DataFrame
    schedule: DataFrame

    def takings(self) -> DataFrame:
        """Return per-document usage statistics.

        Includes ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``uses``.
        """
        use_counts = self.schedule.groupBy("row_no").count()
        return self.documents.join(use_counts, "row_no", "left").selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
            "coalesce(count, 0) AS uses",
            "queue.source",
        )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``), measuring size in words.

    Documents are never split, so a source can miss its target by about one document. A null source
    is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows and rows with a null id count as separate documents. Ties in finish time are
    broken by source, so the result is deterministic under any partitioning. Other columns are
    ignored, and empty input returns an empty mix.
    """
    sizes = checkpoint_to_storage(
        docs.select(
            row_key(),
            _source_join_key(),
            word_count(string_or_empty("text")).alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        ),
        "document-sizes",
    )
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_to_storage(_assign_weights(sources, config.weights), "sources")
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    documents = look_up(
        sizes, _allocate_budget(sources, budget, config.max_passes), ["queue"]
    )

    passes = documents.where("size > 0 AND target > 0").selectExpr(
        "*", f"explode(sequence(1, {config.max_passes})) AS pass_no"
    )
    random_order = [
        "pass_no",
        f"xxhash64({config.seed}L, pass_no, row_key)",
        "row_key",
        "row_no",
    ]
    queued = with_running_sums(
        passes, ["queue"], random_order, {"queued": "size"}
    ).selectExpr(
        "row_key",
        "row_no",
        "queue",
        "pass_no",
        "size",
        "queued",
        "queued / target AS finish",
    )
    merged = with_running_sums(
        queued, [], ["finish", "queue", "queued"], {"mixed": "size"}
    )
    return MixPlan(
        documents, merged.where(F.col("mixed") <= budget).drop("queued", "mixed_total")
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs``, with all columns, as many times as :func:`plan_mix` uses it.

    The output is unordered. Use :func:`interleave_sources` to get it in training order.
    """
    use_counts = checkpoint_to_storage(
        plan_mix(docs, config).schedule.groupBy(*DOCUMENT_KEY).count(), "document-uses"
    )
    # Duplicate rows share a key, and their use counts are already summed under that key.
    return (
        _deduplicate_by_key(docs)
        .join(use_counts.hint("merge"), DOCUMENT_KEY)
        .select("carried", F.explode(F.sequence(F.lit(1), "count")))
        .select("carried.*")
    )


def interleave_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix in training order, with each sampled row packed into a ``document`` struct.

    Rows are range-partitioned and sorted by ``mixed``, the cumulative size of the mix including
    that row, so any prefix of the output has the target source proportions. See :func:`plan_mix`
    for edge cases.
    """
    schedule = checkpoint_to_storage(
        plan_mix(docs, config).schedule.select(*DOCUMENT_KEY, "mixed"), "mix-order"
    )
    joined = salted_join(schedule, _deduplicate_by_key(docs), DOCUMENT_KEY)
    return joined.selectExpr("mixed", "carried AS document").orderBy("mixed")


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(), _source_join_key(), carried(docs.columns)
    ).dropDuplicates(DOCUMENT_KEY)


def _source_join_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts by code point, nulls last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "queue"
    )


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("queue.source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    return with_row_number(sources, [], ["queue"], "place").select(
        "queue",
        "source_size",
        F.get(weight_array, (F.col("place") - 1) % len(weights)).alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any source's shortfall among the others."""
    capacity = F.col("source_size") * max_passes
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_words_per_weight = (
            (budget - (allocated or 0)) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(capacity.cast("double"), weight * words_per_weight)
            return sources.select("queue", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
