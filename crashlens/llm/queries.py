"""Named queries that run each corpus operator on its full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import bpe, warc
from crashlens.llm.chat import format_conversations
from crashlens.llm.corpus import string_or_empty
from crashlens.llm.exact_dedup import find_exact_duplicates, normalise_text
from crashlens.llm.mixing import plan_mix
from crashlens.llm.quality_model import fit_quality_model, score_quality
from crashlens.llm.quality_rules import evaluate_quality
from crashlens.llm.reply_trees import turns_to_reply_trees
from crashlens.llm.simhash import find_near_duplicates
from crashlens.llm.substring_dedup import remove_duplicate_substrings
from crashlens.llm.url_filter import Rule, classify_urls
from crashlens.llm.vocabularies import read_ranks, resolve_tokenizer_file
from crashlens.sources.tables import table
from crashlens.storage import generate_temp_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 <=> 2"
QUALITY_SCORE_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host-graph trust and distrust scores."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 25% holdout and score every document."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    train_labels = labels.where(f"NOT ({HOLDOUT_CONDITION})").selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(docs, fit_quality_model(docs, train_labels)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
        "* EXCEPT (doc_id, score)",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, make them seekable, and audit the records read via the index."""
    base_dir = output_dir or generate_temp_path(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages"), f"{base_dir}/whole")
    index = warc.normalise_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
    return warc.audit_pages(warc.read_records(index))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when mixing sources by fair queuing."""
    return plan_mix(table(spark, data_dir, "documents")).takings()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a hash of its text without whitespace."""
    docs = table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(normalise_text(string_or_empty("text")), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokeniser fertility and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    quality_df = evaluate_quality(table(spark, data_dir, "documents"))
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remainder."""
    return remove_duplicate_substrings(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return format_conversations(
        turns_to_reply_trees(table(spark, data_dir, "conversations"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded bytes."""
    return round_trip_digests(table(spark, data_dir, "documents")).drop("ids")


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, encode/decode round-trip hashes and token ``ids``."""
    ranks = read_ranks(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    return bpe.encode(docs, ranks, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
