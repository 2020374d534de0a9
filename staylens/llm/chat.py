"""Chat formatting: reply trees become conversations in one reversible template.

Messages point at the message they answer.  Self-joins enumerate every path from a root to a
leaf; each join doubles the length covered, so a thread of a thousand replies takes ten joins.
Paths are ranked by the mean score of their messages and each chosen one is written as

    <|role|>\\ntext</s>\\n<|role|>\\ntext</s>\\n

Control strings inside roles and texts are escaped with a backslash code, so a text can neither
open nor end a turn, and ``read_back`` returns the turns exactly.  Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged

END = "</s>"
#: First characters of control strings: turn headers, sequence marks, instruction and system tags.
_LESS = r"<(?=\||/?s>|</?SYS>>|/?SYS>>)"
_BRACKET = r"\[(?=/?INST\])"
_BAR = r"\|(?=>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; every backslash in the result begins a code."""
    text = F.replace(text, F.lit("\\"), F.lit("\\s"))
    for pattern, code in ((_LESS, "l"), (_BRACKET, "b"), (_BAR, "p")):
        text = F.regexp_replace(text, pattern, "\\\\" + code)
    return text


def unescape(text: Column) -> Column:
    for code, character in (("l", "<"), ("b", "["), ("p", "|"), ("s", "\\")):
        text = F.replace(text, F.lit("\\" + code), F.lit(character))
    return text


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of ``messages`` (tree, node, parent, role, text, score).

    Returns ``(tree, leaf, turns, score, branch)``: the path's turns in order, the mean score of its
    messages and its rank in the tree, 1 for the best (ties: the smaller leaf first).  Nodes are
    unique within a tree; a parent that does not exist makes its node a root.  Messages that
    answer themselves or each other in a circle have no root; they and all replies to them are on no path.
    """
    nodes = staged(messages.select("tree", "node", "parent", "role", "text", "score"), "messages")
    links = nodes.select("tree", "node", F.col("parent").alias("up"))
    exist = nodes.select("tree", F.col("node").alias("up"))
    jumps = links.join(exist, ["tree", "up"], "left_semi").select("tree", "node", "up")
    leaves = nodes.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    reach, before = 1, -1
    while True:
        jumps = staged(jumps, "reply_jumps")
        left = jumps.count()
        # Each doubling leaves fewer messages that hang on a root; those that stay lead into a circle.
        if left in (0, before):
            break
        before = left
        # Who is on the path so far leads ``reach`` steps up; then the jumps double.
        higher = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("height") + reach).alias("height"))
        paths = staged(paths.unionByName(higher), "reply_paths")
        jumps = jumps.join(jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top")),
                           ["tree", "up"]).select("tree", "node", F.col("top").alias("up"))
        reach *= 2
    if left:
        paths = paths.join(jumps.select("tree", F.col("node").alias("leaf")), ["tree", "leaf"], "left_anti")
    turn = F.struct((-F.col("height")).alias("at"), "role", "text")
    whole = (paths.join(nodes, ["tree", "node"]).groupBy("tree", "leaf")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score")))
    return whole.select("tree", "leaf", F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        "score", F.expr("row_number() over (partition by tree order by score desc nulls last, leaf)").alias("branch"))


def format_turns(turns: Column) -> Column:
    """One string for a list of ``(role, text)``; null roles and texts are written as empty."""
    clean = lambda x: escape(F.coalesce(x, F.lit("")))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), clean(t["role"]), F.lit("|>\n"), clean(t["text"]), F.lit(END + "\n"))), "")


def read_back(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    parts = F.filter(F.split(formatted, END + "\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p, F.lit(3), F.instr(p, "|>\n") - 3)).alias("role"),
        unescape(F.substring(p, F.instr(p, "|>\n") + 3, F.length(p))).alias("text")))


def loss_spans(formatted: Column, trained_role: str = "assistant") -> Column:
    """The loss mask: ``(start, end)`` in code points of each text of ``trained_role``, end exclusive."""
    parts = F.filter(F.split(formatted, END + "\n"), lambda p: p != "")
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int>>").alias("spans")), lambda acc, p: F.struct(
            (acc["at"] + F.length(p) + len(END) + 1).alias("at"),
            F.when(F.startswith(p, F.lit(f"<|{trained_role}|>\n")), F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + len(trained_role) + 5).alias("start"), (acc["at"] + F.length(p)).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")))
    return walked["spans"]


def format_conversations(messages: DataFrame, *, best: int | None = None) -> DataFrame:
    """The ``best`` branches of each tree (all by default), formatted, with their loss mask.

    Returns ``(tree, leaf, branch, score, formatted, loss_spans)``.
    """
    chosen = branches(messages)
    if best is not None:
        chosen = chosen.where(F.col("branch") <= best)
    return (chosen.withColumn("formatted", format_turns(F.col("turns")))
            .withColumn("loss_spans", loss_spans(F.col("formatted"))).drop("turns"))


def threads(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of plain conversations: each row answers the one before it.

    Rows go by turn; equal or null turns (these first) by role and text.  Repeated rows stay.
    """
    order = F.expr(f"row_number() over (partition by `{conv_col}` order by `{turn_col}`, role, text)")
    return (rows.withColumn("node", order).select(
        F.struct(F.col(conv_col).alias("conv")).alias("tree"), "node", (F.col("node") - 1).alias("parent"),
        "role", "text", F.lit(None).cast("double").alias("score")))
