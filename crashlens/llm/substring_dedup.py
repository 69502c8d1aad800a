"""Exact substring deduplication across documents, using one suffix array per shard.

Comparing all pairs of shards would take quadratic time, so the data is sharded by content.
A *window* is a substring of the minimum duplicate length. Its *minimizer* (the ``anchor`` column)
is the minimum hash of its n-grams, so equal windows have equal minimizers. Consecutive windows with
the same minimizer form a *segment*. Spark shuffles between the following stages:

1. Hash-partition documents into blocks, and count the documents per minimizer in each block.
2. Sum the counts. A minimizer that occurs in only one document cannot be part of a duplicate.
3. Deduplicate each block's remaining segments and shard them by minimizer. Frequent minimizers
   are salted across several shards, so that a common passage does not cause skew.
4. Build a suffix array and an LCP array for each shard to group equal windows.
5. Merge the sorted windows of salted minimizers across shards using binary search.
6. Remove the duplicate windows from the documents in each block.

Hashes are used only for partitioning: a window is removed only after an exact comparison with an
earlier one. Every stage is deterministic, so Spark can recompute partitions after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crashlens.llm import arrays
from crashlens.llm.corpus import string_or_empty
from crashlens.llm.parcels import ENVELOPE_SCHEMA, RecordCodec
from crashlens.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array

WINDOW_BYTES = 50
BLOCK_BYTES = 8 * 2**20
SHARDS_PER_BLOCK = 8
UNSPLIT_DOCUMENTS = 1024
SCAN_BYTES = 2**15
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
MAX_DOC_ID = np.iinfo(np.int64).max

_POSITION_FIELDS = {"block": pa.int32(), "start": pa.uint32()}
COUNTS = RecordCodec(
    "counts", pa.schema({"block": pa.int32(), "key": pa.uint64(), "n": pa.int64()})
)
SPANS = RecordCodec("spans", pa.schema({**_POSITION_FIELDS, "length": pa.uint32()}))
WINDOWS = RecordCodec(
    "windows",
    pa.schema({**_POSITION_FIELDS, "doc": pa.int64(), "text": pa.large_binary()}),
)
SEGMENTS = RecordCodec(
    "stretches",
    pa.schema([*WINDOWS.schema, ("anchor", pa.uint32()), ("split", pa.bool_())]),
)
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    unsplit_documents: int = UNSPLIT_DOCUMENTS,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, the UTF-8 size ``n_bytes``, the maximal
    ``removed`` spans, and the ``kept`` bytes, which may end mid-character. Windows are matched
    against the original input and never cross document boundaries. Null text is treated as empty.
    Rows with the same id, including duplicate rows, are not deduplicated against each other, and a
    null id sorts last. Other columns are ignored, and empty input produces an empty result.

    The last two parameters do not affect the result. A task needs about 20 times ``block_bytes``
    of memory; increase it for larger corpora to stay within a few hundred thousand blocks.
    Minimizers that occur in more than ``unsplit_documents`` documents are salted across shards.
    """
    if window < 8:
        raise ValueError("A window has at least 8 bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        string_or_empty("text").cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stages = _DedupStages(
        window, max(n_partitions, math.ceil(n_bytes / block_bytes)), unsplit_documents
    )

    def group_by_address(df: DataFrame) -> GroupedData:
        """Group with one address per partition. Stages that read the texts reuse one shuffle."""
        return df.repartitionById(stages.n_blocks, "address").groupBy("address")

    def apply_per_address(stage: Callable, df: DataFrame) -> DataFrame:
        return group_by_address(df).applyInArrow(
            lambda group: stage(group), ENVELOPE_SCHEMA
        )

    def apply_per_block(
        stage: Callable, envelopes: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = group_by_address(blocks).cogroup(group_by_address(envelopes))
        return cogrouped.applyInArrow(lambda left, right: stage(left, right), schema)

    blocks = texts.withColumn(
        "address", F.pmod(F.hash("doc_id", "text"), F.lit(stages.n_blocks))
    )
    shared_counts = apply_per_address(
        stages.add_counts, apply_per_address(stages.count_anchors, blocks)
    )
    shards = apply_per_block(stages.deal, shared_counts, ENVELOPE_SCHEMA)
    spans = apply_per_address(
        stages.merge_shards, apply_per_address(stages.search_shards, shards)
    )
    return apply_per_block(stages.cut, spans, RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupStages:
    window: int
    n_blocks: int
    unsplit_documents: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        block = _Block(docs)
        starts, _, keys = self._stretches(block)
        order = arrays.stable_argsort(keys)
        keys = keys[order]
        rows = block.row_at(starts)[order]
        keys = keys[arrays.is_run_start(keys) | arrays.is_run_start(rows)]
        run_starts = np.flatnonzero(arrays.is_run_start(keys))
        keys, n_docs = keys[run_starts], np.diff(run_starts, append=len(keys))
        counts = COUNTS.records(
            block=np.full(len(keys), block.number), key=keys, n=n_docs
        )
        return _table(COUNTS.pack(counts, keys >> 32))

    def add_counts(self, envelopes: pa.Table) -> pa.Table:
        block, key, n_docs = _columns_to_numpy(
            COUNTS.open(envelopes), "block", "key", "n"
        )
        minimizer_ids = arrays.dense_ranks(key & 0xFFFFFFFF)
        total = np.bincount(minimizer_ids, n_docs).astype(np.int64)[minimizer_ids]
        is_shared = total > 1
        totals = COUNTS.records(
            block=block[is_shared], key=key[is_shared], n=total[is_shared]
        )
        return _table(COUNTS.pack(totals, block[is_shared]))

    def deal(self, docs: pa.Table, envelopes: pa.Table) -> pa.Table:
        block = _Block(docs)
        totals = COUNTS.open(envelopes)
        starts, stops, keys = self._stretches(block)
        n_docs = (
            totals["n"].take(pc.index_in(keys, totals["key"])).fill_null(0).to_numpy()
        )
        starts, stops, keys, n_docs = (
            values[n_docs > 0] for values in (starts, stops, keys, n_docs)
        )
        # The square root balances shard input per minimizer against merge input per window.
        n_salts = np.ceil(np.sqrt(n_docs / self.unsplit_documents)).astype(np.uint64)
        segments = SEGMENTS.records(
            block=np.full(len(starts), block.number),
            start=starts,
            doc=block.ids.fill_null(MAX_DOC_ID).take(block.row_at(starts)),
            text=_extract_substrings(block.data, starts, stops - starts),
            anchor=keys & 0xFFFFFFFF,
            split=n_salts > 1,
        )
        partition_ids = ((keys >> 32) + block.number % n_salts) % self.n_blocks
        is_duplicate = _is_duplicate_segment(segments)
        return _table(
            SEGMENTS.pack(segments.filter(~is_duplicate), partition_ids[~is_duplicate]),
            _pack_spans_by_block(_to_full_spans(segments.filter(is_duplicate))),
        )

    def search_shards(self, envelopes: pa.Table) -> pa.Table:
        segments = SEGMENTS.open(envelopes)
        is_duplicate = _is_duplicate_segment(segments)
        spans = [SPANS.open(envelopes), _to_full_spans(segments.filter(is_duplicate))]
        runs = []
        segments = _filter_candidate_segments(segments.filter(~is_duplicate))
        shard_ids = segments["anchor"].to_numpy() % SHARDS_PER_BLOCK
        for shard_id in np.unique(shard_ids):
            duplicate_spans, candidate_windows = self._search(
                segments.filter(shard_ids == shard_id)
            )
            spans.append(duplicate_spans)
            runs.append(candidate_windows)
        windows = self._merged(runs)
        window_bytes = self._keys(windows).view(np.uint8).reshape(-1, self.window)
        hashes = window_bytes @ np.cumprod(
            np.full(self.window, HASH_MULTIPLIER, np.uint64)
        )
        return _table(
            _pack_spans_by_block(*spans),
            WINDOWS.pack(windows, (hashes >> 24) % self.n_blocks),
        )

    def merge_shards(self, envelopes: pa.Table) -> pa.Table:
        windows = self._merged(WINDOWS.open_each(envelopes))
        group_ids = np.cumsum(arrays.is_run_start(self._keys(windows)))
        duplicates = windows.filter(
            _has_earlier_doc(windows["doc"].to_numpy(), group_ids)
        )
        return _table(
            _pack_spans_by_block(SPANS.open(envelopes), _to_full_spans(duplicates))
        )

    def cut(self, docs: pa.Table, envelopes: pa.Table) -> pa.Table:
        block = _Block(docs)
        starts, lengths = _columns_to_numpy(
            _merge_spans(SPANS.open(envelopes)), "start", "length"
        )
        span_bounds = np.column_stack([starts, starts + lengths]).ravel()
        split_points = np.union1d(span_bounds, block.offsets)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        is_removed = np.searchsorted(span_bounds, starts, "right") % 2 == 1
        doc_bounds = np.searchsorted(split_points, block.offsets)
        starts = starts - block.offsets[block.row_at(starts)]
        removed_spans = pa.StructArray.from_arrays(
            [starts[is_removed], lengths[is_removed]], ["start", "length"]
        )
        kept_bytes = arrays.split_bytes(
            block.data[np.repeat(~is_removed, lengths)],
            arrays.lengths_to_offsets(lengths * ~is_removed)[doc_bounds],
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.offsets),
                "removed": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(is_removed)[doc_bounds], removed_spans
                ),
                "kept": kept_bytes.cast(pa.binary()),
            }
        )

    def _stretches(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, stop and key (partition id, then 32 more minimizer bits)."""
        change_points = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for offset in range(0, len(block.data) - self.window + 1, SCAN_BYTES):
            overlap = min(offset, 1)
            chunk = block.data[offset - overlap : offset + SCAN_BYTES + self.window - 1]
            chunk_minimizers = _compute_minimizers(chunk, self.window)
            run_starts = np.flatnonzero(arrays.is_run_start(chunk_minimizers)[overlap:])
            change_points.append(offset + run_starts)
            minimizers.append(chunk_minimizers[overlap + run_starts])
        change_points = np.concatenate(change_points)
        minimizers = np.concatenate(minimizers)

        starts = np.sort(np.concatenate([change_points, block.offsets[:-1]]))
        starts = starts[arrays.is_run_start(starts) & (starts < len(block.data))]
        next_starts = np.append(starts, len(block.data))[1:]
        stops = np.minimum(
            next_starts + self.window - 1, block.offsets[block.row_at(starts) + 1]
        )
        has_full_window = stops - starts >= self.window
        starts = starts[has_full_window]
        stops = stops[has_full_window]
        minimizers = minimizers[np.searchsorted(change_points, starts, "right") - 1]
        quotients, partition_ids = np.divmod(minimizers, self.n_blocks)
        return starts, stops, (partition_ids << 32) | (quotients & 0xFFFFFFFF)

    def _search(
        self, segments: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return a shard's duplicate spans and its sorted windows that may occur in other shards."""
        block, start, doc_ids, is_salted = _columns_to_numpy(
            segments, "block", "start", "doc", "split"
        )
        data, offsets = arrays.flatten_bytes(segments["text"])
        suffixes = build_suffix_array(data)
        group_ids = np.cumsum(
            build_lcp_array(data, suffixes, self.window) < self.window
        )
        segment_ids = arrays.lengths_to_segment_ids(np.diff(offsets))[suffixes]
        in_bounds = np.flatnonzero(suffixes + self.window <= offsets[1:][segment_ids])
        suffixes = suffixes[in_bounds]
        segment_ids = segment_ids[in_bounds]
        group_ids = group_ids[in_bounds]
        positions = (start - offsets[:-1])[segment_ids] + suffixes

        is_dup = _has_earlier_doc(doc_ids[segment_ids], group_ids)
        spans = SPANS.records(
            block=block[segment_ids[is_dup]],
            start=positions[is_dup],
            length=np.full(is_dup.sum(), self.window),
        )
        candidates = np.flatnonzero(~is_dup & is_salted[segment_ids])
        return spans, WINDOWS.records(
            block=block[segment_ids[candidates]],
            start=positions[candidates],
            doc=doc_ids[segment_ids[candidates]],
            text=_extract_substrings(
                data, suffixes[candidates], np.full(len(candidates), self.window)
            ),
        )

    def _merged(self, runs: list[pa.RecordBatch]) -> pa.RecordBatch:
        windows = WINDOWS.joined(runs)
        return windows.take(
            merge_runs(
                self._keys(windows), arrays.lengths_to_offsets([*map(len, runs)])
            )
        )

    def _keys(self, windows: pa.RecordBatch) -> np.ndarray:
        return arrays.flatten_bytes(windows["text"])[0].view(f"S{self.window}")


class _Block:
    """A block's concatenated documents, sorted so that offsets are the same in every stage."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["address"][0].as_py()
        self.ids = docs["doc_id"].combine_chunks()
        self.data, self.offsets = arrays.flatten_bytes(docs["text"].combine_chunks())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, with n about half the window length."""
    ngram_bytes = 8 * max(1, window // 16)
    words = arrays.read_uint64_words(data) * HASH_MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    n_covered = 1
    while step := min(n_covered, window - ngram_bytes + 1 - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    slices = map(slice, starts.tolist(), (starts + lengths).tolist())
    return pa.array(list(map(buffer.__getitem__, slices)), pa.large_binary())


def _has_earlier_doc(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose group contains a smaller document id."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _is_duplicate_segment(segments: pa.RecordBatch) -> np.ndarray:
    text_ids = pc.dictionary_encode(segments["text"]).indices.to_numpy()
    return _has_earlier_doc(segments["doc"].to_numpy(), text_ids)


def _filter_candidate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep segments whose minimizer is salted or occurs in another document in this batch."""
    minimizers, doc_ids, is_salted = _columns_to_numpy(
        segments, "anchor", "doc", "split"
    )
    minimizers = arrays.dense_ranks(minimizers)
    return segments.filter(
        is_salted
        | (np.bincount(minimizers, _has_earlier_doc(doc_ids, minimizers)) > 0)[
            minimizers
        ]
    )


def _to_full_spans(records: pa.RecordBatch) -> pa.RecordBatch:
    length = pc.binary_length(records["text"])
    return SPANS.records(block=records["block"], start=records["start"], length=length)


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the spans and merge those that overlap or are adjacent."""
    block, start, length = _columns_to_numpy(spans, "block", "start", "length")
    starts = (block.astype(np.int64) << 32) | start
    order = arrays.stable_argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate((starts + length)[order])
    is_new_span = starts > np.append(-1, stops)[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return SPANS.records(
        block=starts >> 32, start=starts & 0xFFFFFFFF, length=stops - starts
    )


def _pack_spans_by_block(*spans: pa.RecordBatch) -> pa.RecordBatch:
    merged = _merge_spans(SPANS.joined(list(spans)))
    return SPANS.pack(merged, merged["block"].to_numpy())


def _columns_to_numpy(records: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [records[name].to_numpy(zero_copy_only=False) for name in names]


def _table(*batches: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches(batches)
