"""Split texts into passages and extract a fixed-length feature vector for each, within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crashlens.llm import arrays

PASSAGE_BYTES = 512
CHUNK_BYTES = 2**18
WORD_BUCKETS = 128
WORD_LENGTHS = 16
N_FEATURES = 256 + WORD_BUCKETS + WORD_LENGTHS + 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``uint8`` feature matrix of all passages and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``. An empty text yields one
    passage.
    """
    data, offsets = arrays.flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    text_ids = arrays.lengths_to_segment_ids(counts)
    positions = np.arange(len(text_ids)) - arrays.lengths_to_offsets(counts)[text_ids]
    passage_offsets = np.append(
        offsets[text_ids] + positions * lengths[text_ids] // counts[text_ids], len(data)
    )

    features = np.empty((len(text_ids), N_FEATURES), np.uint8)
    for rows in arrays.slice_by_size(np.diff(passage_offsets), CHUNK_BYTES):
        bounds = passage_offsets[rows.start : rows.stop + 1]
        features[rows] = np.rint(
            255
            * np.sqrt(
                _compute_frequency_features(
                    data[bounds[0] : bounds[-1]], np.diff(bounds)
                )
            )
        )
    return features, counts


def _compute_frequency_features(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute per-passage relative frequencies of bytes, word hashes, word lengths and repeats."""
    n = len(lengths)
    byte_passage_ids = arrays.lengths_to_segment_ids(lengths)

    def histogram(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + values, minlength=n * n_bins
        ).reshape(n, n_bins)
        return counts.astype(np.float32) / np.maximum(
            counts.sum(1, np.float32, keepdims=True), 1
        )

    is_space = arrays.is_space(data)
    run_starts = np.flatnonzero(
        arrays.is_run_start(is_space) | arrays.is_run_start(byte_passage_ids)
    )
    prev_bytes = np.roll(data, 1)
    prev_bytes[run_starts] = 0
    pair_hashes = ((prev_bytes.astype(np.uint32) << 8) | data) * HASH_MULTIPLIER
    run_hashes = (
        np.add.reduceat(pair_hashes ^ (pair_hashes >> 15), run_starts, dtype=np.uint32)
        * HASH_MULTIPLIER
    )
    is_word = ~is_space[run_starts]
    word_hashes = run_hashes[is_word]
    word_passage_ids = byte_passage_ids[run_starts[is_word]]
    word_lengths = np.diff(run_starts, append=len(data))[is_word]
    n_words = np.maximum(np.bincount(word_passage_ids, minlength=n), 1)

    def repetition_rate(values: np.ndarray) -> np.ndarray:
        keys = np.sort((word_passage_ids << 32) | values)
        return (
            np.bincount(keys[~arrays.is_run_start(keys)] >> 32, minlength=n) / n_words
        )

    prev_word_hashes = np.roll(word_hashes, 1) * ~arrays.is_run_start(word_passage_ids)
    return np.column_stack(
        [
            histogram(byte_passage_ids, data, 256),
            histogram(
                word_passage_ids, (word_hashes >> 16) % WORD_BUCKETS, WORD_BUCKETS
            ),
            histogram(
                word_passage_ids,
                np.minimum(word_lengths, WORD_LENGTHS) - 1,
                WORD_LENGTHS,
            ),
            repetition_rate(word_hashes),
            repetition_rate(word_hashes + prev_word_hashes * HASH_MULTIPLIER),
            np.bincount(word_passage_ids[word_hashes == prev_word_hashes], minlength=n)
            / n_words,
            lengths / PASSAGE_BYTES,
        ]
    )
