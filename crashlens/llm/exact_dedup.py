"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are duplicates if they are identical after removing whitespace. Candidates are narrowed down
by length, then by prefix hash, and only the remaining ones are compared by SHA-256 of the full
text. Texts are never shuffled, and all group counts use partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import (
    WHITESPACE_CHARS,
    carried,
    filter_by_decisions,
    look_up,
    string_or_empty,
    row_key,
    checkpoint_to_storage,
)

PREFIX_CHARS = 64
BITMAP_WORDS = 2**20


def normalise_text(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE_CHARS, text)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each row of ``docs`` to a group of exact duplicates and mark the canonical row.

    Returns ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    The canonical row has the most code points before normalisation, with ties broken by smallest
    ``doc_id``, nulls last. Null text is treated as empty. Duplicate rows each count towards
    ``group_size``, and exactly one row per group is ``kept``. Columns other than ``doc_id``,
    ``text`` and ``carry`` are ignored, and empty input returns an empty result.
    """
    content = normalise_text(string_or_empty("text"))
    normalised = docs.select(
        "doc_id",
        carried(["doc_id", *carry]),
        F.length(string_or_empty("text")).alias("n_chars"),
        content.alias("content"),
    )
    blocking_keys = [
        F.octet_length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix"),
    ]

    candidates = checkpoint_to_storage(
        normalised.select("doc_id", "carried", *blocking_keys), "text-keys"
    )
    singleton_dfs = []
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = checkpoint_to_storage(
            candidates.groupBy(*keys).count().where("count > 1").select(*keys), "groups"
        )
        singleton_dfs.append(
            look_up(candidates, duplicate_keys, keys, "anti").select(
                "doc_id", "carried"
            )
        )
        candidates = look_up(candidates, duplicate_keys, keys, "semi")

    hashed = _prefilter_by_bitmap(normalised, candidates).select(
        "doc_id",
        "carried",
        "n_chars",
        *blocking_keys,
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )
    hashed = checkpoint_to_storage(
        hashed.withColumn("row_no", F.monotonically_increasing_id()), "text-digests"
    )
    singletons = singleton_dfs[0].union(singleton_dfs[1])
    return _select_canonical_rows(look_up(hashed, duplicate_keys, keys, "semi")).union(
        singletons.selectExpr(
            "carried.*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    keyed = docs.select("doc_id", "text", row_key())
    return filter_by_decisions(
        docs, find_exact_duplicates(keyed, prefix_chars, carry=["row_key"])
    )


def _prefilter_by_bitmap(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``doc_id`` may be in ``candidates``, without shuffling ``df``.

    The ids are hashed into a bitmap of at most ``BITMAP_WORDS`` longs to bound the broadcast size.
    False positives increase as the bitmap fills up, but there are no false negatives.
    """
    word_index = f"pmod(shiftright(xxhash64(doc_id), 6), {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(xxhash64(doc_id) & 63))"
    bitmap = candidates.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = word AND bits & {bit_mask} != 0"),
        "semi",
    )


def _select_canonical_rows(hashed: DataFrame) -> DataFrame:
    """Mark the canonical row in each group of rows with the same digest."""
    sort_key = (
        "struct(-n_chars AS shortness, doc_id IS NULL AS unnamed, doc_id, row_no)"
    )
    groups = (
        hashed.groupBy("digest")
        .agg(F.expr(f"min({sort_key}) AS best"), F.expr("count(*) AS group_size"))
        .selectExpr(
            "digest", "best.doc_id AS keep_id", "best.row_no AS keep_no", "group_size"
        )
    )
    return look_up(
        hashed, checkpoint_to_storage(groups, "groups"), ["digest"]
    ).selectExpr("carried.*", "keep_id", "group_size", "row_no = keep_no AS kept")
