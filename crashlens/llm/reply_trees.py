"""The root-to-leaf paths of reply trees, by iterative self-joins, in DataFrame functions only.

Each join doubles how far a message sees towards its root, so a tree of depth d takes about
2 log d joins. The joins carry ids and sums, never texts or lists, and no tree has to fit a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.corpus import look_up, string_or_empty, checkpoint_to_storage
from crashlens.operators.joins import ROWS_PER_TASK, salt_hot_keys
from crashlens.operators.running import with_row_number

MESSAGE_KEY = ("tree", "node")
WINDOW_TURNS = 100_000
TURN_ORDER = ("turn IS NULL", "turn", "role", "text")


def turns_to_reply_trees(
    turns: DataFrame, window_turns: int = WINDOW_TURNS
) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch.

    Every row replies to the one before it by ``turn``. Null turns come last, and rows with the
    same turn all stay, ordered by role and then text. A conversation of over ``window_turns`` rows
    is numbered range by range instead of in one task, which gives the same numbers.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    ).withColumn("tree", F.struct("conv_id"))
    sizes = rows.groupBy("conv_id").count().where(F.col("count") > window_turns)
    long = checkpoint_to_storage(
        sizes.select(F.struct("conv_id").alias("tree")), "long-conversations"
    )
    place = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*map(F.expr, TURN_ORDER))
    )
    if long.isEmpty():
        placed = rows.withColumn("message_id", place)
    else:
        short_rows, long_rows = (
            look_up(rows, long, ["tree"], how) for how in ("anti", "semi")
        )
        placed = short_rows.withColumn("message_id", place).unionByName(
            with_row_number(long_rows, ["conv_id"], TURN_ORDER, "message_id")
        )
    return placed.selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages on the best ``branches`` paths of each conversation; ``None`` takes every path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``leaf_id``, ``path_score``, ``turn`` from 0, ``role`` and ``text``.
    A path's score is the mean of its messages' scores. Ties go to the longer path, then to the
    smaller leaf id.

    A message whose parent is null or missing is a root. Messages without an id, and those that lead
    into a cycle instead of a root, are on no path. A null or NaN score is 0, a null role or text is
    empty, and the null ``conv_id`` is one conversation. Rows that repeat an id count once, by the
    least parent, score, role and text. Other columns are ignored; no messages give no paths.
    """
    content = F.struct(
        "parent_id",
        F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score"),
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    unique = (
        messages.where("message_id IS NOT NULL")
        .groupBy("conv_id", "message_id")
        .agg(F.min(content).alias("content"))
        .selectExpr("struct(conv_id) AS tree", "message_id AS node", "content.*")
    )
    links = checkpoint_to_storage(
        unique.selectExpr(
            "tree", "node", "parent_id AS above", "1L AS length", "score"
        ),
        "replies",
    )
    rooted, strides = _compute_ancestors(links)

    unanswered = _flag_ancestors(rooted, links).where("NOT is_above")
    leaves = unanswered.selectExpr(
        "tree",
        "node",
        "node AS leaf_id",
        "score / length AS path_score",
        "length - 1 AS turn",
    )
    if branches is not None:
        ranking = Window.partitionBy("tree").orderBy(
            F.desc("path_score"), F.desc("turn"), "node"
        )
        ranked = leaves.withColumn("rank", F.row_number().over(ranking))
        leaves = ranked.where(F.col("rank") <= branches).drop("rank")

    # A message near the root is on many paths.
    members, texts = salt_hot_keys(
        _expand_paths(leaves, strides), unique, MESSAGE_KEY, ROWS_PER_TASK
    )
    return members.join(texts.hint("merge"), [*MESSAGE_KEY, "salt"]).select(
        "tree.conv_id", "leaf_id", "path_score", "turn", "role", "text"
    )


def _compute_ancestors(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's path length and score up to its root, and its ancestors 1, 2, 4... above."""
    rooted = links.where("above IS NULL")
    climbing = links.where("above IS NOT NULL")
    strides: list[DataFrame] = []
    keys, n_before = ["tree", "above"], None
    while (n_climbing := climbing.count()) not in (0, n_before):
        n_before = n_climbing
        strides.append(climbing.select("tree", "node", "above"))
        needed = (
            _flag_ancestors(rooted.union(climbing), climbing)
            .where("is_above")
            .drop("is_above")
        )
        onward = checkpoint_to_storage(
            needed.toDF(*keys, "beyond", "more_length", "more_score"), "replies"
        )
        doubled = checkpoint_to_storage(
            look_up(climbing, onward, keys, "left").selectExpr(
                "tree",
                "node",
                "beyond AS above",
                "length + coalesce(more_length, 0) AS length",
                "score + coalesce(more_score, 0) AS score",
            ),
            "replies",
        )
        rooted = rooted.union(doubled.where("above IS NULL"))
        climbing = doubled.where("above IS NOT NULL")
    return rooted, strides


def _flag_ancestors(links: DataFrame, below: DataFrame) -> DataFrame:
    """``links`` with ``is_above``: whether a row of ``below`` points at the message.

    An aggregation combines the many rows that point at one message before the shuffle, and unlike a
    join it is never turned into a broadcast by the packed size of the files.
    """
    pointers = below.selectExpr("tree", "above AS node", "true AS is_above")
    return (
        links.withColumn("is_above", F.lit(False))
        .unionByName(pointers, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("above", "length", "score", "is_above")
            )
        )
        .where("length IS NOT NULL")
    )


def _expand_paths(leaves: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """Fill in each leaf's ancestors, halving the gaps between the known ones with every join."""
    members = checkpoint_to_storage(leaves, "reply-paths")
    for power, ancestors in reversed(list(enumerate(strides))):
        filled = look_up(members, ancestors, MESSAGE_KEY, "left").selectExpr(
            "tree",
            "leaf_id",
            "path_score",
            f"stack(2, node, turn, above, turn - {2**power}) AS (node, turn)",
        )
        members = checkpoint_to_storage(filled.where("turn >= 0"), "reply-paths")
    return members
