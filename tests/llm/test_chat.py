from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm.__main__ import main
from crashlens.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    format_turns,
)
from crashlens.llm.reply_trees import turns_to_reply_trees, select_best_paths
from crashlens.sources.tables import create_local_table, table
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import get_physical_plan, sorted_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"

# All chat turns in this file are synthetic.
MESSAGE_TREES = [
    (1, 1, None, "user", "Hi", None),
    (1, 2, 1, "assistant", "worse", 1.0),
    (1, 3, 1, "assistant", "a</s>\\", 5.0),
    (1, 3, 1, "assistant", "a</s>\\", 5.0),
    (1, 4, 1, "assistant", "tied", 5.0),
    (2, 1, 99, None, None, float("nan")),
    (3, 1, 2, "user", "in a cycle", 9.0),
    (3, 2, 1, "user", "in a cycle", 9.0),
    (3, 3, 2, "user", "under a cycle", 9.0),
    (3, None, None, "user", "no id", 9.0),
    (None, 1, None, "assistant", "", 0.0),
]
CONVERSATIONS = {
    1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    2: [
        ("[/INST]", "<\\/s> \\"),
        ("assistant", "<"),
        ("assistant", "/s>\\\n"),
        ("assistant", ""),
    ],
    3: [("system", "😀" * 3000), ("assistant", "é😀" * 1500 + prose(0, 50_000))],
    4: [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(37)],
    5: [("user", "unanswered")],
}


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_formats_best_branch_with_loss_spans(spark):
    formatted_df = format_conversations(
        with_conflicting_columns(
            create_local_table(spark, MESSAGE_TREES, MESSAGE_SCHEMA)
        )
    )
    actual_df = formatted_df.select(
        "conv_id", "text", "loss_spans.start", "loss_spans.length"
    )
    assert sorted_rows(actual_df) == [
        (None, "<s>[INST]assistant[/INST]</s>", [25], [0]),
        (
            1,
            "<s>[INST]user[/INST]Hi</s>[INST]assistant[/INST]a<\\/s>\\\\</s>",
            [48],
            [8],
        ),
        (2, "<s>[INST][/INST]</s>", [], []),
    ]
    assert not any(
        keyword in get_physical_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_formats_turns_without_collect_list(spark):
    turns_df = format_turns(
        with_conflicting_columns(
            create_local_table(spark, MESSAGE_TREES, MESSAGE_SCHEMA)
        )
    )
    actual_df = turns_df.select(
        "conv_id", "turn", "piece", "loss_span.start", "loss_span.length"
    )
    assert sorted_rows(actual_df) == [
        (None, 0, "<s>[INST]assistant[/INST]</s>", 25, 0),
        (1, 0, "<s>[INST]user[/INST]Hi</s>", None, None),
        (1, 1, "[INST]assistant[/INST]a<\\/s>\\\\</s>", 22, 8),
        (2, 0, "<s>[INST][/INST]</s>", None, None),
    ]
    assert "collect_list" not in get_physical_plan(turns_df)


def test_range_partitioned_reply_trees_match_single_window(spark, small_table_limit):
    rows = [
        (conv_id, n // 2, "user", str(n % 3))
        for conv_id in (1, None)
        for n in range(300)
    ]
    rows += [
        (1, None, None, None),
        *[(1, 7, "user", "again")] * 3,
        (2, 0, "user", "short"),
    ]
    turns_df = create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    single_window_rows = sorted_rows(turns_to_reply_trees(turns_df))
    small_table_limit(0)
    range_partitioned_df = turns_to_reply_trees(
        with_conflicting_columns(turns_df), window_turns=100
    )
    assert "range_no" in get_physical_plan(range_partitioned_df)
    assert sorted_rows(range_partitioned_df) == single_window_rows


def test_turns_and_loss_text_round_trip(spark):
    rows = [
        (conv_id, 10 * turn, role, text)
        for conv_id, turns in CONVERSATIONS.items()
        for turn, (role, text) in enumerate(turns)
    ]
    rows += [(6, None, "user", "last"), (6, 1, "user", "b"), (6, 1, "user", "a")]
    rows += [(6, 1, "user", "a"), (6, 0, None, None)]
    edge_case_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    turns_df = create_local_table(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    audit_df = audit_conversations(
        format_conversations(turns_to_reply_trees(with_conflicting_columns(turns_df)))
    )
    expected = [
        expected_digests(*conversation)
        for conversation in (CONVERSATIONS | {6: edge_case_turns}).items()
    ]
    assert sorted_rows(audit_df.drop("formatted_chars")) == expected


@pytest.mark.parametrize("branches", [3, None])
def test_best_paths_match_brute_force_traversal(spark, branches):
    rng = random.Random(0)
    parents = {0: None}
    parents |= {
        n: rng.choice([0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, 90)
    }
    scores = {node: float(rng.randrange(4)) for node in parents}

    def get_path(node):
        return [] if node is None else [*get_path(parents[node]), node]

    paths = [get_path(leaf) for leaf in parents.keys() - parents.values()]
    paths.sort(
        key=lambda path: (-sum(map(scores.get, path)) / len(path), -len(path), path[-1])
    )
    expected = [
        (p[-1], turn, str(node))
        for p in paths[:branches]
        for turn, node in enumerate(p)
    ]
    rows = [
        (7, node, parent, "user", str(node), scores[node])
        for node, parent in parents.items()
    ]
    actual_df = select_best_paths(
        create_local_table(spark, rows, MESSAGE_SCHEMA), branches
    )
    assert sorted_rows(actual_df.select("leaf_id", "turn", "text")) == sorted(expected)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [*template.controls, "<", "[", "/", "s>", "INST]", "\\", "\n", "$1"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(500)]
    escaped_col = template.escape(F.col("text"))
    df = create_local_table(spark, zip(texts), "text string")
    for text, escaped, unescaped in sorted_rows(
        df.select("text", escaped_col, template.unescape(escaped_col))
    ):
        assert unescaped == text
        assert not any(control in escaped for control in template.controls)
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="<<end>>")


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(create_local_table(spark, [], MESSAGE_SCHEMA)).isEmpty()


def test_cli_writes_one_text_per_conversation(spark, tiny_dir, tmp_path):
    main(["formatted_chats", tiny_dir, str(tmp_path)])
    conv_ids_df = table(spark, tiny_dir, "conversations").select("conv_id").distinct()
    output_df = table(spark, str(tmp_path), "formatted_chats").where(
        "text LIKE '<s>[INST]%</s>'"
    )
    assert sorted_rows(output_df.select("conv_id")) == sorted_rows(conv_ids_df)
