"""SimHash near-duplicate detection with pivot distance tables.

Hamming distance is a metric, so if two fingerprints are within ``d`` bits, their distances to any
reference fingerprint, or *pivot*, differ by at most ``d``. A fingerprint's distances to the pivots
are its coordinates. Pairs whose largest coordinate difference exceeds ``d`` are pruned, and the
remaining candidates are verified by exact Hamming distance (LAESA; Micó, Oncina and Vidal, 1994).

Two sets of pivots avoid an all-pairs comparison:

- 32 *near* pivots each have two bits set. One differing bit changes a fingerprint's distance,
  relative to the origin, to only one of them. When these coordinates are split into ``d + 1``
  bands, a near-duplicate pair therefore matches on at least one whole band. Band values define the
  *cells* (buckets) used as the shuffle key. An oversized cell is split recursively on its remaining
  pivots, without losing any matches.
- 64 *far* pivots are the Walsh code words, all 32 bits apart. Their distance table prunes the
  candidate pairs within a cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import arrays
from crashlens.llm.components import find_connected_components, union_find
from crashlens.llm.corpus import (
    carried,
    filter_by_decisions,
    look_up,
    string_or_empty,
    row_key,
    checkpoint_to_storage,
)
from crashlens.operators.partitioning import spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_ROWS = 1024
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16

NEAR_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
FAR_PIVOTS = [
    sum(((row & bit).bit_count() & 1) << bit for bit in range(64)) for row in range(64)
]

# distance(x, pivot) - distance(x, 0) = 2 - 2 * popcount(x & pivot) for each near pivot.
# NEAR_COORDINATES packs these 32 popcounts into a long, each at its pivot's two bit positions.
_LOW_BITS = f"{0x5555555555555555}L"
NEAR_COORDINATES = (
    f"((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & {_LOW_BITS})"
    f" | (fingerprint & shiftleft(fingerprint, 1) & ~{_LOW_BITS})"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = CELL_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns one row per input row with ``doc_id``, the ``carry`` columns, ``fingerprint``,
    ``component_id`` and ``kept``. Documents are connected when their fingerprints differ by at most
    ``max_distance`` bits. ``component_id`` is the smallest id in the component, and exactly one row
    with that id is marked ``kept``, even if the id is duplicated.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Null ids
    sort last, so ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input returns an empty result.
    """
    rank_expr = """struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash,
        monotonically_increasing_id() AS row_no)"""
    texts_df = spread(docs.select("doc_id", "text", carried(["doc_id", *carry])))
    fingerprints_df = checkpoint_to_storage(
        texts_df.select(
            "carried",
            fingerprint(string_or_empty("text"), shingle_words).alias("fingerprint"),
            F.expr(rank_expr).alias("rank"),
        ),
        "fingerprints",
    )
    edges = find_near_duplicate_edges(
        fingerprints_df.select("fingerprint").distinct(), max_distance, max_cell_rows
    )
    components_df = find_connected_components(edges).toDF("fingerprint", "least")
    members_df = look_up(fingerprints_df, components_df, ["fingerprint"], "left")
    members_df = members_df.withColumn("least", F.coalesce("least", "fingerprint"))
    canonical_df = members_df.groupBy("least").agg(
        F.min("rank").alias("leader"), F.count("*").alias("n")
    )
    return (
        look_up(
            members_df,
            checkpoint_to_storage(canonical_df.where("n > 1"), "leaders"),
            ["least"],
            "left",
        )
        .withColumn("leader", F.coalesce("leader", "rank"))
        .selectExpr(
            "carried.*",
            "fingerprint",
            "leader.doc_id AS component_id",
            "rank = leader AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_near_duplicates`, preserving all input columns."""
    keyed_df = docs.select("doc_id", "text", row_key())
    return filter_by_decisions(
        docs,
        find_near_duplicates(keyed_df, shingle_words, max_distance, carry=["row_key"]),
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Only
    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        n_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
            stop = min(start + SHINGLE_BATCH_SIZE, n_shingles)
            shifted_words = [
                words[start + k : stop + k]
                for k in range(min(shingle_words, len(words)))
            ]
            shingles = map(b" ".join, zip(*shifted_words, strict=True))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py()) for content in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (``node``, ``lower``) that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as the full set of near-duplicate pairs. Each cell
    emits a spanning forest, so the edge count scales with the number of fingerprints rather than
    pairs. ``max_cell_rows`` trades shuffle volume against per-task work and does not affect the
    components.
    """
    if not 0 <= max_distance < len(NEAR_PIVOTS):
        raise ValueError(f"max_distance must be from 0 to {len(NEAR_PIVOTS) - 1}")

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
            last_cell_start = np.flatnonzero(_is_cell_start(rows))[-1]
            yield _build_spanning_forest(rows[:, :last_cell_start], max_distance)
            rows = rows[:, last_cell_start:]
        yield _build_spanning_forest(rows, max_distance)

    return (
        _cells(fingerprints_df, max_distance + 1, max_cell_rows)
        .repartition("pivots", "cell")
        .sortWithinPartitions("pivots", "cell", F.bit_count("fingerprint"))
        .select("pivots", "cell", "fingerprint")
        .mapInArrow(build_cell_edges, "node long, lower long")
    )


def _cells(fingerprints_df: DataFrame, n_bands: int, max_cell_rows: int) -> DataFrame:
    """Assign fingerprints to cells, returning one row per fingerprint and cell.

    ``pivots`` is a bitmask of near pivots, and ``cell`` holds the fingerprint's coordinates on them.
    """
    cell_keys = ["pivots", "cell"]
    pending_df = fingerprints_df.selectExpr("fingerprint", "0L AS pivots", "0L AS cell")
    pending_masks, assigned_dfs = [0], []
    while pending_masks:
        bands = {mask: _next_bands(mask, n_bands) for mask in pending_masks}
        assigned_dfs.append(
            pending_df.where(
                F.col("pivots").isin(
                    [mask for mask in pending_masks if not bands[mask]]
                )
            )
        )
        band_map = F.map_from_arrays(
            _long_array_literal(bands),
            F.array(*map(_long_array_literal, bands.values())),
        )
        split_df = pending_df.select(
            "fingerprint", F.explode(band_map[F.col("pivots")]).alias("pivots")
        )
        split_df = split_df.withColumn("cell", F.expr(f"({NEAR_COORDINATES}) & pivots"))
        oversized_df = (
            split_df.groupBy(*cell_keys).count().where(F.col("count") > max_cell_rows)
        )
        oversized_df = checkpoint_to_storage(
            oversized_df.select(*cell_keys), "crowded-cells"
        )
        assigned_dfs.append(look_up(split_df, oversized_df, cell_keys, "anti"))
        pending_df = look_up(split_df, oversized_df, cell_keys, "semi")
        # Collect only the distinct pivot masks; each split multiplies their count by up to n_bands.
        pending_masks = [
            row.pivots for row in oversized_df.select("pivots").distinct().collect()
        ]
    return reduce(DataFrame.unionByName, assigned_dfs)


def _next_bands(pivot_mask: int, n_bands: int) -> list[int]:
    """Split the unused near pivots into bands and return ``pivot_mask`` combined with each band.

    Returns an empty list if fewer than ``n_bands`` pivots remain.
    """
    unused_pivots = [pivot for pivot in NEAR_PIVOTS if not pivot & pivot_mask]
    return [
        pivot_mask | sum(unused_pivots[band::n_bands])
        for band in range(n_bands)
        if len(unused_pivots) >= n_bands
    ]


def _long_array_literal(patterns: Sequence[int]) -> Column:
    signed = [(pattern + 2**63) % 2**64 - 2**63 for pattern in patterns]
    return F.lit(np.array(signed, np.int64))


def _is_cell_start(rows: np.ndarray) -> np.ndarray:
    return arrays.is_run_start(rows[0]) | arrays.is_run_start(rows[1])


def _build_spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the near-duplicate pairs in each cell.

    ``rows`` must contain complete cells, each sorted by distance to the origin (the first pivot).
    """
    fingerprints = rows[2].astype(np.uint64)
    distance_table = np.bitwise_count(
        fingerprints[:, None] ^ np.array(FAR_PIVOTS, np.uint64)
    )
    packed_distances = np.ascontiguousarray(distance_table.view(np.uint64).T)
    sort_keys = np.cumsum(_is_cell_start(rows)) * 128 + distance_table[:, 0]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))

    roots = active = np.arange(len(fingerprints))
    for offset in count(1):
        candidates = active = active[window_sizes[active] > offset]
        if not len(active):
            break
        for distances in packed_distances:
            differences = distances[candidates].view(np.int8) - distances[
                candidates + offset
            ].view(np.int8)
            candidates = candidates[
                (np.abs(differences) > max_distance).view(np.uint64) == 0
            ]
        candidates = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = union_find(roots, candidates, candidates + offset)

    endpoints = np.sort([rows[2], rows[2][roots]], axis=0)
    lower, node = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": node, "lower": lower})
