"""Format conversations and their loss masks for training, using only DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.reply_trees import select_best_paths

PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that starts a conversation with ``<s>`` and renders ``[INST]role[/INST]text</s>``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This stops message content from ending a turn or injecting a
    new one, and unescaping is lossless.
    """

    opening: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be told from text or other control strings"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.role_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped (``role``, ``text``) turns."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.role_end, 1)
            return F.struct(
                self.unescape(F.substring_index(header, self.role_start, -1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(turn, self.role_end, -1)).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def under_mask(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped substrings covered by ``spans``."""

        # Indexing by code point scans from the start of the string, so read spans from short pages.
        def extract_span(pages: Column, span: Column) -> Column:
            first_page = F.floor(span["start"] / PAGE_CHARS).cast("int") + 1
            n_pages = F.floor(span["length"] / PAGE_CHARS).cast("int") + 2
            chunk = F.array_join(F.slice(pages, first_page, n_pages), "")
            return self.unescape(
                F.substr(chunk, span["start"] % PAGE_CHARS + 1, span["length"])
            )

        paged = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0)
        return F.flatten(
            F.transform(
                F.array(paged),
                lambda pages: F.transform(spans, lambda s: extract_span(pages, s)),
            )
        )


def format_turns(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the paths chosen by :func:`select_best_paths` as one row per turn.

    No path needs to fit in a single task. Returns ``conv_id``, ``leaf_id``, ``path_score``,
    ``turn``, ``piece`` (the turn's formatted text) and ``loss_span``, which is relative to
    ``piece`` and null except for the trained role. See ``select_best_paths`` for edge cases.
    """
    header = F.concat(
        F.when(F.col("turn") == 0, template.opening).otherwise(""),
        F.lit(template.role_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    span = F.struct(F.length("header").alias("start"), F.length("body").alias("length"))
    return (
        select_best_paths(messages, branches)
        .withColumns({"header": header, "body": template.escape(F.col("text"))})
        .select(
            "conv_id",
            "leaf_id",
            "path_score",
            "turn",
            F.concat("header", "body", F.lit(template.turn_end)).alias("piece"),
            F.when(F.col("role") == template.trained_role, span).alias("loss_span"),
        )
    )


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format each path chosen by :func:`select_best_paths` as a single conversation.

    Returns ``conv_id``, ``leaf_id``, ``path_score``, ``text`` and ``loss_spans``, which holds the
    zero-based ``start`` and ``length``, in code points, of each message from the trained role. An
    empty message keeps its turn and gets an empty span. See ``select_best_paths`` for edge cases.
    Each aggregation group holds just one path, whose text becomes a single output value. Use
    :func:`format_turns` for paths too long to fit in one value.
    """
    running_window = (
        Window.partitionBy("conv_id", "leaf_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    piece_start = F.sum(F.length("piece")).over(running_window) - F.length("piece")
    span = F.col("loss_span").withField(
        "start", F.expr("int(piece_start + loss_span.start)")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "piece")))
    return (
        format_turns(messages, branches, template)
        .withColumn("piece_start", piece_start)
        .withColumn("span", span)
        .groupBy("conv_id", "leaf_id")
        .agg(
            F.max("path_score").alias("path_score"),
            F.array_join(sorted_turns["piece"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and checksum their turns and the text in their loss spans."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted.select(
        "conv_id",
        "text",
        template.parse(F.col("text")).alias("turns"),
        F.array_join(template.under_mask(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
