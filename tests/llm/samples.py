"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address carried content count digest fingerprint host ids kept label length prefix queue rank "
    "row_key row_no rule score size target tree verdict word"
).split()

VOCABULARY = """the a of and to in that it was for on with as at by from river town market winter
    morning teacher garden letter window bridge harbour village story family journey kitchen
    walked carried opened noticed remembered finished followed promised quiet early narrow bright
    careful distant ordinary patient slowly together before after under between because although
    people children water music paper stone road field summer evening doctor station""".split()


def prose(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_local_table(
            spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        )
    )
