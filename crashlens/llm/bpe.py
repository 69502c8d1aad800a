"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark partition.

Each word starts as one row per byte. A recursive query joins adjacent tokens to the merge table
and merges each word's leftmost lowest-ranked pair until no merge applies. Decoding joins token ids
to their bytes and aggregates them in order. Neither step needs a shuffle, and each task encodes
each distinct word once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import arrays
from crashlens.llm.corpus import string_or_empty
from crashlens.llm.vocabularies import SPLIT_PATTERN
from crashlens.operators.partitioning import spread

ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, decoded binary"

BATCH_BYTES = 2**22
QUERY_BYTES = 2**18
QUERY_TOKENS = 2**17
WINDOW_BYTES = 256
WINDOW_OVERLAP = 64
DUCKDB_SETTINGS = {"threads": 1, "temp_directory": ""}

# Each row holds a token covering bytes [start, stop) of a word, plus the next token. Merging a pair
# drops its left row, turns its right row into the merged token, and updates next_token on the
# preceding row. The pair to merge is the minimum of (rank, start, left length), bit-packed.
MERGE_TOKENS_SQL = """
    WITH RECURSIVE tokens(word, start, stop, token, next_token, final) AS (
        SELECT word, start, start + 1, token, next_token, false FROM letters
        UNION ALL (
            WITH picks AS (
                SELECT word,
                    min(merged * 4398046511104 + start * 2048::BIGINT + (stop - start)) AS pick
                FROM tokens JOIN merges USING (token, next_token)
                WHERE NOT final
                GROUP BY word
            ), pairs AS (
                SELECT word, (pick >> 42)::INT AS merged,
                    ((pick >> 11) & 2147483647)::INT AS left_start,
                    left_start + (pick & 2047)::INT AS right_start
                FROM picks
            )
            SELECT word, if(start = right_start, left_start, start), stop,
                if(start = right_start, merged, token), if(stop = left_start, merged, next_token),
                merged IS NULL
            FROM tokens LEFT JOIN pairs USING (word)
            WHERE NOT final AND start IS DISTINCT FROM left_start
        )
    )
    SELECT word, token FROM tokens WHERE final ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
    SELECT text_no, list(bytes ORDER BY place) AS pieces
    FROM placed JOIN vocabulary USING (token)
    GROUP BY text_no
"""


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning its ``doc_id`` and the ``ids`` of its full text.

    Each match of the split pattern is encoded independently, and there are no special tokens. Null
    or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are each
    encoded, other columns are ignored, and empty input returns an empty result.

    If ``with_decoded`` is set, also apply :func:`decode` to the ids in the same Python worker.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary has a token for every byte")
    if max(ranks.values()) >= 2**21 or max(map(len, ranks)) >= 2**11:
        raise ValueError(
            "Ranks must be below 2**21, and tokens shorter than 2**11 bytes"
        )
    vocabulary = _build_vocabulary_table(ranks)
    merges = _build_merge_table(ranks)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, vocabulary, merges)
        return _decode_batches(encoded, vocabulary) if with_decoded else encoded

    text = F.make_valid_utf8(string_or_empty("text")).alias("text")
    texts = spread(docs.select(F.col("doc_id").cast("long"), text))
    return texts.mapInArrow(
        encode_partition, DECODED_SCHEMA if with_decoded else ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A null ``ids`` array is treated as empty. An unknown token id raises an error.
    """
    ids = encoded.selectExpr(
        "bigint(doc_id)", "cast(coalesce(ids, array()) AS array<int>) AS ids"
    )
    vocabulary = _build_vocabulary_table(ranks)
    return ids.mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary), DECODED_SCHEMA
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Table, merges: pa.Table
) -> Iterator[pa.RecordBatch]:
    with duckdb.connect(config=DUCKDB_SETTINGS) as connection:
        encoder = _Encoder(connection, vocabulary, merges)
        for batch in batches:
            for rows in arrays.slice_by_size(
                pc.binary_length(batch["text"]), BATCH_BYTES
            ):
                ids = encoder.texts(batch["text"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Table
) -> Iterator[pa.RecordBatch]:
    with duckdb.connect(config=DUCKDB_SETTINGS) as connection:
        connection.from_arrow(vocabulary).create("vocabulary")
        for batch in batches:
            for rows in arrays.slice_by_size(
                pc.list_value_length(batch["ids"]), QUERY_TOKENS
            ):
                yield batch[rows].append_column(
                    "decoded", _decode_ids(connection, batch["ids"][rows])
                )


class _Encoder:
    """BPE encoder that runs on a single task's DuckDB connection."""

    def __init__(
        self,
        connection: duckdb.DuckDBPyConnection,
        vocabulary: pa.Table,
        merges: pa.Table,
    ) -> None:
        self._connection = connection
        connection.from_arrow(merges).create("merges")
        self._tokens, self._bytes = (
            column.combine_chunks() for column in vocabulary.columns
        )
        self._byte_tokens = self._whole_tokens(
            pa.array(bytes([b]) for b in range(256))
        ).to_numpy()
        self._lengths = np.zeros(pc.max(self._tokens).as_py() + 1, np.int64)
        self._lengths[self._tokens] = pc.binary_length(self._bytes)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._memo = arrays.MemoCache(self._phrases)

    def texts(self, texts: pa.Array) -> pa.Array:
        """Encode texts, splitting them into phrases so that repeated phrases are matched once.

        Splits fall only where a match of the split pattern is guaranteed to start: at whitespace
        after a visible ASCII character, and at a space before one.
        """
        data, offsets = arrays.flatten_bytes(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & arrays.is_space(data[1:])
        is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        indices, cached_ids = self._memo.look_up(arrays.split_bytes(data, boundaries))
        return _concat_lists(
            cached_ids.take(indices), np.searchsorted(boundaries, offsets)
        )

    def _phrases(self, phrases: pa.Array) -> pa.Array:
        matches = map(
            self._pattern.findall, phrases.cast(pa.large_string()).to_numpy(False)
        )
        matches = pa.array(list(matches), pa.list_(pa.large_binary()))
        words = pc.dictionary_encode(matches.flatten())
        return _concat_lists(
            self._words(words.dictionary).take(words.indices), matches.offsets
        )

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping the merge step for those already in the vocabulary."""
        tokens = self._whole_tokens(words)
        in_vocab = tokens.is_valid().to_numpy(False)
        is_long = ~in_vocab & (pc.binary_length(words).to_numpy() > WINDOW_BYTES)
        is_short = ~in_vocab & ~is_long
        parts = [
            pa.ListArray.from_arrays(np.arange(in_vocab.sum() + 1), tokens.drop_null()),
            pa.array(
                map(self._long_word, words.filter(is_long).to_pylist()),
                pa.list_(pa.int32()),
            ),
            *self._contract_all(words.filter(is_short)),
        ]
        positions = np.concatenate(
            [np.flatnonzero(mask) for mask in (in_vocab, is_long, is_short)]
        )
        return pa.concat_arrays(parts).take(arrays.stable_argsort(positions))

    def _long_word(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows and splice the results.

        Encoding the whole word at one step per merge would be quadratic. A token sequence is a
        word's encoding if and only if every adjacent pair is the encoding of its own bytes, so
        splicing two encodings at a token they share at the same offset is exact. If there is no
        such token, the window is re-encoded from an earlier offset.
        """
        starts = range(0, len(word) - WINDOW_OVERLAP, WINDOW_BYTES - WINDOW_OVERLAP)
        windows = list({word[start : start + WINDOW_BYTES] for start in starts})
        encodings = pa.concat_arrays(self._contract_all(pa.array(windows))).to_pylist()
        cache = dict(zip(windows, encodings, strict=True))
        spliced: list[tuple[int, int]] = []
        for start in starts:
            stop, lookback = start + WINDOW_BYTES, 1
            while True:
                if (window := word[start:stop]) not in cache:
                    cache[window] = self._contract(pa.array([window]))[0].as_py()
                offsets = accumulate(
                    self._lengths[cache[window]].tolist(), initial=start
                )
                tail = list(zip(offsets, cache[window], strict=False))
                common = set(spliced[bisect_left(spliced, (start, 0)) :]).intersection(
                    tail
                )
                if common or start == 0:
                    break
                start, lookback = (
                    spliced[max(0, len(spliced) - lookback)][0],
                    2 * lookback,
                )
            splice_point = min(common, default=(0, 0))
            spliced[bisect_left(spliced, splice_point) :] = tail[
                bisect_left(tail, splice_point) :
            ]
        return [token for _, token in spliced]

    def _contract_all(self, words: pa.Array) -> list[pa.Array]:
        slices = arrays.slice_by_size(pc.binary_length(words), QUERY_BYTES)
        return [self._contract(words[rows]) for rows in slices]

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(words)
        word_ids = arrays.lengths_to_segment_ids(np.diff(offsets))
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": word_ids.astype(np.int32),
            "start": (np.arange(len(data)) - offsets[word_ids]).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._connection.register("letters", pa.table(columns))
        result = pa.table(self._connection.sql(MERGE_TOKENS_SQL))
        token_offsets = arrays.lengths_to_offsets(
            np.bincount(result["word"].to_numpy())
        )
        return pa.ListArray.from_arrays(token_offsets, result["token"].combine_chunks())

    def _whole_tokens(self, words: pa.Array) -> pa.Array:
        return self._tokens.take(pc.index_in(words, self._bytes))


def _decode_ids(connection: duckdb.DuckDBPyConnection, ids: pa.Array) -> pa.Array:
    tokens = ids.flatten()
    text_ids = arrays.lengths_to_segment_ids(
        pc.list_value_length(ids).to_numpy()
    ).astype(np.int32)
    positions = np.arange(len(tokens), dtype=np.int32)
    connection.register(
        "placed", pa.table({"text_no": text_ids, "place": positions, "token": tokens})
    )
    result = pa.table(connection.sql(DECODE_TOKENS_SQL))
    pieces = result["pieces"].combine_chunks()
    if len(pieces.values) != len(tokens):
        raise ValueError("A token id is null or not in the vocabulary")
    texts = pc.binary_join(pieces, b"")
    return texts.take(pc.index_in(np.arange(len(ids)), result["text_no"])).fill_null(
        b""
    )


def _concat_lists(lists: pa.Array, boundaries: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _build_vocabulary_table(ranks: Mapping[bytes, int]) -> pa.Table:
    return pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenated bytes are also a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), names=["token", "next_token", "merged"])
