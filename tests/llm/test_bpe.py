from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PythonException

from crashlens.llm import bpe, queries
from crashlens.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_file
from crashlens.sources.tables import create_local_table, table
from tests.llm.samples import documents, prose
from tests.support import sorted_rows

WHITESPACE_CHARS = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u2028\u200b\0"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *" 'sé😀漢٣½.-_7", "  ", "'ll", "'T", "the", "aaa"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(0)
    texts = [None, "", " ", "<|endoftext|>", "twice", "twice", prose(0, 100_000)]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += [
        " " + "a" * 30_001,
        "=" * 5000,
        " " + "-" * 3000,
        "\n" * 999,
        "ÃÂ" * 700,
        "x" * 257,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "0123456789", "漢字の")
    ]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    actual = sorted_rows(bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks))
    expected = Counter(
        (doc_id, tuple(library(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        Counter((doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual)
        == expected
    )


def test_merges_leftmost_lowest_rank_pair_and_preserves_whole_tokens(spark):
    ranks = {bytes([b]): b for b in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"xyz": 259,
    }
    docs_df = documents(spark, [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzz")])
    assert sorted_rows(bpe.encode(docs_df, ranks)) == [
        (1, [97, 256]),
        (2, [258, 97]),
        (3, [259]),
        (4, [120, 121, 122, 122]),
    ]


def test_missing_and_unknown_ids(spark, ranks):
    assert bpe.encode(documents(spark, []), ranks, with_decoded=True).isEmpty()
    null_ids_df = create_local_table(spark, [(1, None)], bpe.ENCODED_SCHEMA)
    assert sorted_rows(bpe.decode(null_ids_df, ranks)) == [(1, [], b"")]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            create_local_table(spark, [(1, [5, 60_000])], bpe.ENCODED_SCHEMA), ranks
        ).collect()


def test_round_trip_query_digests_match_tiktoken(spark, tiny_dir, library):
    expected = []
    for doc_id, text in sorted_rows(
        table(spark, tiny_dir, "documents").select("doc_id", "text")
    ):
        serialized_ids = " ".join(map(str, ids := library(text)))
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(queries.token_round_trip(spark, tiny_dir)) == expected
