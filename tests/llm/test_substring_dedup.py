from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.llm import queries
from crashlens.llm.arrays import lengths_to_offsets, stable_argsort
from crashlens.llm.substring_dedup import remove_duplicate_substrings
from crashlens.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from crashlens.sources.tables import table
from tests.llm.samples import documents, prose
from tests.support import sorted_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 20, b"\xff"])
).map(b"".join)
PROPERTY_SETTINGS = settings(deadline=None, database=None, max_examples=200)


def reference_substring_dedup(rows, window):
    """Yield each row's ID, size, removed spans and remaining bytes.

    A byte window is removed if it also occurs in a document with a lower ID. Null IDs sort last.
    """
    texts = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, data in texts:
        for k in range(len(data) - window + 1):
            min_rank[data[k : k + window]] = min(
                rank, min_rank.get(data[k : k + window], rank)
            )
    for rank, doc_id, data in texts:
        mask = bytearray(len(data))
        for k in range(len(data) - window + 1):
            if min_rank[data[k : k + window]] < rank:
                mask[k : k + window] = b"x" * window
        spans = tuple(
            (match.start(), len(match[0])) for match in re.finditer(b"x+", mask)
        )
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, mask, strict=True) if not removed
        )


@PROPERTY_SETTINGS
@given(repetitive_bytes | st.binary(), st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(data), *expected], expected, strict=False)
    expected_lcp = [
        min(limit, len(commonprefix([data[a:], data[b:]]))) for a, b in adjacent_pairs
    ]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, limit).tolist()
        == expected_lcp
    )


@PROPERTY_SETTINGS
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3)).map(sorted)))
def test_merge_runs_and_stable_argsort_match_numpy_stable_sort(runs):
    keys = np.array([key for run in runs for key in run], np.uint64)
    expected = np.argsort(keys, kind="stable").tolist()
    assert merge_runs(keys, lengths_to_offsets([*map(len, runs)])).tolist() == expected
    assert stable_argsort(keys).tolist() == expected


@pytest.mark.parametrize(
    ("window", "division"), [(50, ()), (50, (2**15, 64)), (9, (2**17, 1))]
)
def test_edge_case_and_skewed_texts_match_reference(spark, window, division):
    rng = random.Random(window)
    long_text = prose(0, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text[:49]),
        (5, long_text[100:150]),
        (6, "é" + long_text[7:]),
    ]
    rows += [
        (7, "😀" * 30),
        (7, "😀" * 30),
        (7, "😀" * 40),
        (None, "😁" + "😀" * 13),
        (-1, "\0" * 70),
    ]
    rows += [
        (8, prose(1)[:30]),
        (9, prose(1)[30:60]),
        (10, prose(1) * 2),
        (11, "\0" * 40_000),
    ]
    # Hundreds of documents share a passage, with random prefixes and suffixes that only sometimes match.
    affixes = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(1800)]
    rows += [(100 + k, f"{affixes[k]}{prose(2)[:40]}{affixes[-k]}") for k in range(900)]
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_duplicate_substrings(
            documents(spark, rows), window, *division
        ).collect()
    )
    assert actual == Counter(reference_substring_dedup(rows, window))


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
    assert sorted_rows(remove_duplicate_substrings(documents(spark, [(1, None)]))) == [
        (1, 0, [], b"")
    ]


def test_query_matches_reference(spark, tiny_dir):
    rows = sorted_rows(table(spark, tiny_dir, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_substring_dedup(rows, 50)
    ]
    assert sorted_rows(queries.repeated_passages(spark, tiny_dir)) == expected
