from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from crashlens.llm import queries, queries_sql
from crashlens.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from crashlens.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_file
from crashlens.sources.tables import table
from tests.llm.samples import VOCABULARY, documents, prose, split_words
from tests.support import assert_matches_sql, to_sorted_pandas, sorted_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def sample_words(words: list[str], n_words: int = 80) -> str:
    return " ".join(random.Random(0).choices(words, k=n_words))


RUSSIAN = (
    "мы долго шли по тихой улице и говорили о том как быстро меняется наш старый город"
)
GREEK = "το πρωί τα παιδιά πήγαν στο σχολείο και μετά έπαιξαν στην αυλή με τους φίλους"

# Synthetic, deliberately corrupted texts.
EMOJI_TEXT = sample_words(
    [f"ab{chr(0x1F300 + k)}{chr(0x1F700 + k)}" for k in range(60)]
)
TWO_LETTER_TEXT = sample_words(
    ["-".join(random.Random(k).choices("xy", k=9)) for k in range(60)]
)
SYMBOL_HEAVY_TEXT = " ".join(f"{word}#{k}%" for k, word in enumerate(prose(1).split()))


def make_low_entropy_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic low-entropy text by replacing every fourth word with the same filler."""
    words = prose(seed, n_words).split()
    return " ".join(word if k % 4 else "item" for k, word in enumerate(words))


def get_rejected_ids(spark, texts: list[str], lang: str | None) -> list[int]:
    result = to_sorted_pandas(
        evaluate_quality(
            documents(spark, [(n, text, lang) for n, text in enumerate(texts)])
        ),
        "doc_id",
    )
    assert len(result) == len(texts) and not result.base_failed.any()
    return result.doc_id[~result.kept].tolist()


def test_edge_case_counts_match_hand_computed_values(spark):
    half_repeated = " ".join(
        [f"w{k}" for k in range(25)] * 2 + [f"v{k}" for k in range(50)]
    )
    cases = [
        (None, (0, 0, 0, 0, 0, True)),
        (" \n \n", (0, 0, 0, 0, 0, True)),
        ("a b c\n\na b c\na b c \n<é 😀>|", (10, 15, 3, 1, 9, True)),
        ("x x x x y", (5, 5, 0, 0, 4, True)),
        (half_repeated, (100, 270, 0, 0, 50, False)),
        (half_repeated.removesuffix("v49"), (99, 267, 0, 0, 50, True)),
        ("z" * 300_000, (1, 300_000, 0, 0, 0, True)),
    ]
    rows = [(i or None, text) for i, (text, _) in enumerate(cases)]
    result_df = evaluate_quality(documents(spark, rows * 2).drop("lang")).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in sorted_rows(result_df)[::2]] == [
        counts for _, counts in cases
    ]


def test_fertility_matches_reference_tokenizers_and_filters_by_script_and_language(
    spark,
):
    rules, texts = QualityRules(), [
        sample_words(RUSSIAN.split()),
        sample_words(GREEK.split()),
    ]
    texts += [
        EMOJI_TEXT,
        TWO_LETTER_TEXT,
        SYMBOL_HEAVY_TEXT,
        SYMBOL_HEAVY_TEXT,
        *map(prose, range(30)),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id == 5 else "en")
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, rows)
    result = to_sorted_pandas(evaluate_quality(docs), "doc_id")
    assert result.script[:3].tolist() == ["Cyrillic", "Greek", "Latin"]
    expected_rejections = {2: "byte_fallback", 3: "short_tokens", 4: "short_tokens"}
    assert result.reason.dropna().to_dict() == expected_rejections

    sp_model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_file(rules.piece_file))
    )
    ranks = read_ranks(resolve_tokenizer_file(rules.rank_file))
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for text, row in zip(texts, result.itertuples(), strict=True):
        ids, n_chars = sp_model.encode(text), sum(map(len, split_words(text)))
        entropy = sum(
            n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()
        )
        assert row.chars_per_token == pytest.approx(
            n_chars / len(encoding.encode(" " + text))
        )
        assert row.chars_per_piece == pytest.approx(n_chars / len(ids))
        assert row.fallback_share == pytest.approx(
            sum(map(sp_model.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(entropy)

    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row[0] for row in sorted_rows(filtered_df)] == [
        n for n in range(36) if n not in expected_rejections
    ]


def test_heavily_duplicated_low_entropy_text_counts_once_in_peer_group(spark):
    duplicates = [make_low_entropy_text(0) + " " * (n % 100) for n in range(200)]
    assert get_rejected_ids(spark, [*duplicates, *map(prose, range(30))], None) == list(
        range(200)
    )


def test_entropy_threshold_is_robust_to_one_third_low_entropy_peers(spark):
    variants = [f"{make_low_entropy_text(0)} {n}" for n in range(20)]
    assert get_rejected_ids(spark, [*variants, *map(prose, range(40))], None) == list(
        range(20)
    )


@pytest.mark.parametrize("n_junk", [1, 40])
def test_long_text_without_good_peers_uses_entropy_threshold_of_shorter_texts(
    spark, n_junk
):
    # Synthetic long texts with a very small vocabulary.
    low_entropy_texts = [
        " ".join(random.Random(n).choices(VOCABULARY[:30], k=5000))
        for n in range(n_junk)
    ]
    texts = [*low_entropy_texts, prose(0, 20_000), *map(prose, range(30))]
    assert get_rejected_ids(spark, texts, None) == list(range(n_junk))


def test_short_text_without_peers_inherits_token_length_but_not_entropy_threshold(
    spark,
):
    # Synthetic, deliberately corrupted text.
    reversed_text = prose(0)[::-1]
    texts = [reversed_text, prose(2, 50), *(prose(n, 2000) for n in range(30))]
    assert get_rejected_ids(spark, texts, "en") == [0]


def test_language_bounds_reject_entirely_low_quality_corpus(spark):
    assert get_rejected_ids(
        spark, [f"{SYMBOL_HEAVY_TEXT} {n}" for n in range(30)], "en"
    ) == list(range(30))


def test_query_matches_sql_counts_and_keeps_high_quality_documents(spark, small_dir):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    counts_df = verdicts_df.select("doc_id", *COUNT_COLUMNS)
    assert_matches_sql(counts_df, queries_sql.BASE_QUALITY_COUNTS, small_dir)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        table(spark, small_dir, "labels"), "doc_id"
    )
    retention_rate = (
        to_sorted_pandas(labelled_df, "doc_id").groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.99
    assert retention_rate[0] <= 0.5
