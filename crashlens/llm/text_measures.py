"""Per-batch text metrics computed on executors: word counts, repetition and tokenizer fertility."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken

from crashlens.llm import arrays
from crashlens.llm.vocabularies import SPLIT_PATTERN

SYMBOLS = b"#*$%&|<>"
PART_CHARS = 4096

# Unicode scripts to detect. Kana is grouped with Han because the two are written together.
SCRIPTS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}
SCRIPT_NAMES = ("none", *SCRIPTS, "other")

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, chars_per_token double, chars_per_piece double, fallback_share double,
    token_entropy double"""


def build_script_lookup() -> np.ndarray:
    """Map every code point to its index in ``SCRIPT_NAMES``, or to 0 if it is not a letter."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    for name, pattern in {"other": r"\p{L}", **SCRIPTS}.items():
        for match in regex.finditer(f"{pattern}+", all_chars):
            script_ids[match.start() : match.end()] = SCRIPT_NAMES.index(name)
    return script_ids


class TextMetricsCalculator:
    """Computes text metrics using two public tokenizers. Each distinct word is tokenized once.

    *Tokens* come from a byte-level vocabulary, and *pieces* from a SentencePiece model with byte
    fallback. Words are tokenized as if preceded by a space, so whitespace layout has no effect.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], piece_model: bytes, script_lookup: np.ndarray
    ) -> None:
        self._tokens = tiktoken.Encoding(
            "fertility",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._is_fallback = np.array(
            self._pieces.is_byte(list(range(len(self._pieces))))
        )
        self._scripts = script_lookup
        self._memo = arrays.MemoCache(self._tokenise)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``METRICS_SCHEMA`` struct per text, with zeros and script ``none`` if blank."""
        n_texts = len(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        text_ids = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        word_ids, word_stats = self._memo.look_up(word_lists.flatten().filter(is_word))

        def sum_per_text(
            indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(indices, weights, n_texts).astype(np.int64)

        n_chars = sum_per_text(text_ids, word_stats.field("chars").to_numpy()[word_ids])
        n_tokens = sum_per_text(
            text_ids, word_stats.field("tokens").to_numpy()[word_ids]
        )
        pieces = word_stats.field("pieces").take(word_ids)
        vocab_size = len(self._is_fallback)
        pair_keys = (
            np.repeat(text_ids * vocab_size, np.diff(pieces.offsets))
            + pieces.values.to_numpy()
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        piece_text_ids, piece_ids = np.divmod(pair_keys, vocab_size)
        n_pieces = np.maximum(sum_per_text(piece_text_ids, counts), 1)
        probs = counts / n_pieces[piece_text_ids]

        contents = texts.cast(pa.large_binary()).to_pylist()
        columns = {
            "n_words": sum_per_text(text_ids),
            "word_chars": n_chars,
            "n_symbols": [
                len(content) - len(content.translate(None, SYMBOLS))
                for content in contents
            ],
            "n_dup_lines": list(map(_count_duplicate_lines, contents)),
            "n_repeat_words": sum_per_text(
                text_ids[_in_repeated_trigram(text_ids, word_ids)]
            ),
            "script": list(map(self._main_script, contents)),
            "chars_per_token": n_chars / np.maximum(n_tokens, 1),
            "chars_per_piece": n_chars / n_pieces,
            "fallback_share": sum_per_text(
                piece_text_ids, counts * self._is_fallback[piece_ids]
            )
            / n_pieces,
            "token_entropy": np.bincount(
                piece_text_ids, probs * np.log2(1 / probs), n_texts
            ).astype(float),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _tokenise(self, words: pa.Array) -> pa.StructArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        columns = {
            "chars": pc.utf8_length(words),
            "tokens": pa.array(map(self._count_tokens, word_list), pa.int32()),
            "pieces": pa.array(
                self._pieces.encode(word_list, num_threads=1), pa.list_(pa.int32())
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _count_tokens(self, word: str) -> int:
        """Count a word's tokens, chunking long words because encoding takes quadratic time."""
        encode, word = self._tokens.encode_ordinary, " " + word
        if len(word) <= PART_CHARS:
            return len(encode(word))
        return sum(
            len(encode(word[k : k + PART_CHARS]))
            for k in range(0, len(word), PART_CHARS)
        )

    def _main_script(self, content: bytes) -> str:
        if content.isascii():
            return "none" if content.lower() == content.upper() else "Latin"
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        script_counts = np.bincount(self._scripts.take(code_points))
        script_counts[0] = 0
        return SCRIPT_NAMES[script_counts.argmax()]


def _count_duplicate_lines(content: bytes) -> int:
    lines = list(filter(bytes.strip, content.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_trigram(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    vocab_size = int(word_ids.max(initial=0)) + 1
    bigrams = arrays.dense_ranks(
        (text_ids[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
    )
    starts = np.flatnonzero(
        (np.bincount(bigrams)[bigrams] > 1) & (text_ids[:-2] == text_ids[2:])
    )
    trigrams = arrays.dense_ranks(bigrams[starts] * vocab_size + word_ids[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
