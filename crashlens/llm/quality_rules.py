"""Rule-based quality filtering using basic text statistics and tokeniser metrics.

Public vocabularies were trained on ordinary prose. Symbol noise, encoded blobs and broken encodings
need many more tokens per character or fall back to raw bytes; lists and templates use few distinct
tokens, so their entropy is low. Normal ranges depend on script and language, so two sets of
thresholds apply: fixed ones per script or language, and per-language lower bounds computed from
the corpus.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.literals import constant
from crashlens.llm import arrays
from crashlens.llm.corpus import (
    carried,
    filter_by_decisions,
    look_up,
    string_or_empty,
    row_key,
    checkpoint_to_storage,
)
from crashlens.llm.exact_dedup import normalise_text
from crashlens.llm.text_measures import (
    METRICS_SCHEMA,
    TextMetricsCalculator,
    build_script_lookup,
)
from crashlens.llm.vocabularies import read_ranks, resolve_tokenizer_file
from crashlens.operators.partitioning import spread

BATCH_BYTES = 2**21


class QualityThresholds(NamedTuple):
    """Accepted metric ranges for prose in a script or language. Entropy is in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Loose enough for every language in a script. The vocabularies cover Latin and Cyrillic best.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.1, 8.0, 0.35, 4.0),
    "Cyrillic": QualityThresholds(0.9, 8.0, 0.35, 4.0),
    "Greek": QualityThresholds(0.7, 6.0, 0.6, 3.0),
    "Arabic": QualityThresholds(0.6, 6.0, 0.6, 3.0),
    "Hebrew": QualityThresholds(0.4, 6.0, 0.7, 3.0),
    "Devanagari": QualityThresholds(0.3, 6.0, 0.7, 3.0),
    "Thai": QualityThresholds(0.3, 6.0, 0.7, 3.0),
    "Hangul": QualityThresholds(0.5, 6.0, 0.9, 3.0),
    "Han": QualityThresholds(0.4, 6.0, 0.9, 3.5),
    "other": QualityThresholds(0.2, 6.0, 1.0, 2.0),
    "none": QualityThresholds(1.1, 8.0, 0.35, 4.0),
}

# Overrides for languages that the vocabularies cover well, keyed by script. These are fixed, so
# they apply no matter how much of the corpus is low quality.
LANGUAGE_THRESHOLDS = {
    "Latin": {
        "de": QualityThresholds(1.9, 8.0, 0.35, 4.8),
        "en": QualityThresholds(1.8, 8.0, 0.35, 4.8),
        "es": QualityThresholds(1.7, 8.0, 0.35, 4.8),
        "fr": QualityThresholds(1.65, 8.0, 0.35, 4.8),
    },
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the vocabulary files in ``tokenizer_dir`` (default ``TOKENIZER_DIR``).

    A document uses the fixed thresholds for its script and language, falling back to those for the
    script. Its peer group is all distinct texts with the same language, script and power-of-two
    word count bucket that pass the base rules and the fixed thresholds. Characters per token or
    entropy is too low when it is both more than ``fence`` interquartile ranges below the group's
    first quartile and below the configured share of the group's median, excluding outliers below
    that fence. A document belongs to its own peer group, so a handful of documents cannot cause
    each other to be rejected.

    A peer group may be small or mostly low quality, so language-wide lower bounds apply when they
    are higher. Entropy grows with length, so its language-wide bound applies only from the median
    length bucket up, and a text must also meet the bound of the nearest shorter bucket with at
    least ``min_peers`` texts. Bounds are never shared across languages, which differ too much.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[str, QualityThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    fence: float = 2.0
    chars_per_token_share: float = 0.84
    entropy_share: float = 0.9
    tokenizer_dir: str | None = None
    rank_file: str = "byte_bpe_multi_50k.tiktoken"
    piece_file: str = "piece_bpe_32k.model"
    language_bands: Mapping[str, Mapping[str, QualityThresholds]] = field(
        default_factory=LANGUAGE_THRESHOLDS.copy
    )
    min_peers: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), carry: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns one row per input row with ``doc_id``, the ``carry`` columns, the text metrics,
    ``base_failed``, ``reason`` and ``kept``. ``reason`` names the first failed threshold check, or
    is null if all pass. Values equal to a threshold pass.

    Null, empty and blank texts have no words and fail the base rules. A null or missing ``lang`` is
    treated as a separate language. Duplicates are each evaluated but count once in their peer
    group. Other columns are ignored, and empty input returns an empty result.
    """
    metrics_df = _compute_text_metrics(docs, rules, carry).selectExpr(
        "carried",
        "text_hash",
        "measures.*",
        "struct(lang, measures.script, int(log2(measures.n_words)) AS octave) AS peers",
        f"""measures.n_words < {rules.min_words} OR
            100 * measures.n_repeat_words > {rules.max_repeat_percent} * measures.n_words
            AS base_failed""",
    )
    metrics_df = checkpoint_to_storage(metrics_df, "text-measures").withColumn(
        "band", _lookup_thresholds(rules)
    )
    within_thresholds = _rejection_reason(
        "band.min_chars_per_token", "band.min_entropy"
    ).isNull()
    bounds_df = _compute_lower_bounds(
        metrics_df.where(~F.col("base_failed") & within_thresholds), rules
    )
    reason = _rejection_reason(
        "greatest(band.min_chars_per_token, chars_per_token_floor)",
        "greatest(band.min_entropy, token_entropy_floor)",
    )
    return (
        look_up(
            metrics_df,
            checkpoint_to_storage(bounds_df, "peer-floors"),
            ["peers"],
            "left",
        )
        .withColumn("reason", reason)
        .select(
            "carried.*",
            *StructType.fromDDL(METRICS_SCHEMA).names,
            "base_failed",
            "reason",
        )
        .withColumn("kept", F.expr("NOT base_failed AND reason IS NULL"))
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    keyed_df = docs.select("doc_id", "text", _language_column(docs), row_key())
    return filter_by_decisions(
        docs, evaluate_quality(keyed_df, rules, carry=["row_key"])
    )


def _language_column(docs: DataFrame) -> Column:
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def _compute_text_metrics(
    docs: DataFrame, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    calculator_args = (
        read_ranks(resolve_tokenizer_file(rules.rank_file, rules.tokenizer_dir)),
        resolve_tokenizer_file(rules.piece_file, rules.tokenizer_dir).read_bytes(),
        build_script_lookup(),
    )

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        calculator = TextMetricsCalculator(*calculator_args)
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                pc.binary_length(batch["text"]), BATCH_BYTES
            ):
                metrics = calculator.measure(batch["text"][row_slice])
                yield batch[row_slice].drop_columns("text").append_column(
                    "measures", metrics
                )
        # Release memory: this Python worker may stay idle while another stage needs the
        # executor's memory.
        calculator = batch = None
        gc.collect()
        pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(string_or_empty("text")).alias("text")
    texts_df = spread(
        docs.select(carried(["doc_id", *carry]), _language_column(docs), text)
    )
    texts_df = texts_df.withColumn(
        "text_hash", F.xxhash64(normalise_text(F.col("text")))
    )
    schema = texts_df.drop("text").schema.add(
        "measures", StructType.fromDDL(METRICS_SCHEMA)
    )
    return texts_df.mapInArrow(compute_batch_metrics, schema)


def _lookup_thresholds(rules: QualityRules) -> Column:
    def to_dicts(
        thresholds: Mapping[str, QualityThresholds],
    ) -> dict[str, dict[str, float]]:
        return {name: limits._asdict() for name, limits in thresholds.items()}

    map_type = f"map<string, struct<{', '.join(f'{name}: double' for name in QualityThresholds._fields)}>>"
    script_map = constant(to_dicts(rules.bands), map_type)
    language_map = constant(
        {
            script: to_dicts(thresholds)
            for script, thresholds in rules.language_bands.items()
        },
        f"map<string, {map_type}>",
    )
    return F.coalesce(
        F.expr(f"try_element_at(try_element_at({language_map}, script), peers.lang)"),
        F.expr(f"try_element_at({script_map}, script)"),
    )


def _rejection_reason(min_chars_per_token: str, min_entropy: str) -> Column:
    return F.expr(f"""CASE
        WHEN fallback_share > band.max_fallback_share THEN 'byte_fallback'
        WHEN chars_per_token < {min_chars_per_token} THEN 'short_tokens'
        WHEN chars_per_token > band.max_chars_per_token THEN 'long_tokens'
        WHEN token_entropy < {min_entropy} THEN 'low_entropy'
    END""")


def _compute_lower_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the characters-per-token and entropy lower bounds for each peer group.

    The result is small: each language has at most a few dozen groups.
    """
    texts_df = metrics_df.select(
        "peers.*", "text_hash", "chars_per_token", "token_entropy"
    ).distinct()
    bounds = F.struct(
        _lower_bound("chars_per_token", rules.chars_per_token_share, rules),
        _lower_bound("token_entropy", rules.entropy_share, rules),
    )
    texts_df = texts_df.withColumn("language", F.struct("lang", "script"))
    bucket_stats_df = texts_df.groupBy("language", "octave").agg(
        bounds.alias("own"), F.count("*").alias("n")
    )
    language_stats_df = texts_df.groupBy("language").agg(
        bounds.alias("wide"), F.median("octave").alias("median_octave")
    )
    prev_entropy_bound = F.last(
        F.when(F.col("n") >= rules.min_peers, F.col("own.token_entropy")), True
    )
    return bucket_stats_df.join(language_stats_df, "language").select(
        F.struct("language.lang", "language.script", "octave").alias("peers"),
        F.greatest("own.chars_per_token", "wide.chars_per_token").alias(
            "chars_per_token_floor"
        ),
        F.greatest(
            "own.token_entropy",
            F.expr("if(octave >= median_octave, wide.token_entropy, NULL)"),
            prev_entropy_bound.over(
                Window.partitionBy("language")
                .orderBy("octave")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        ).alias("token_entropy_floor"),
    )


def _lower_bound(metric: str, median_share: float, rules: QualityRules) -> Column:
    """Build an aggregate expression for the lower outlier bound of ``metric``.

    Rounding reduces the exact percentile state to a histogram of a few hundred values, which keeps
    partial aggregation effective.

    Low-quality texts lower the first quartile long before they affect the median. With at least
    ``min_peers`` texts, Q1 is therefore clamped to be no further from the median than Q3 is.
    """
    percentiles = F.percentile(F.round(metric, 2), [k / 100 for k in range(101)])
    q1, median, q3 = (percentiles[k] for k in (25, 50, 75))
    q1 = F.greatest(q1, F.when(F.count("*") >= rules.min_peers, 2 * median - q3))
    lower_fence = q1 - rules.fence * (q3 - q1)
    n_below_fence = F.size(F.filter(percentiles, lambda value: value < lower_fence))
    inlier_median = F.get(percentiles, (50 + n_below_fence / 2).cast("int"))
    return F.least(lower_fence, median_share * inlier_median).alias(metric)
