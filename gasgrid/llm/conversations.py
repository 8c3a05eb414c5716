"""Reply trees as training conversations.

Messages answer other messages. Iterative self-joins that double their reach each round score every
path from a root and then enumerate the paths of the chosen branches, so a thread of n messages takes
about log2(n) rounds. Each chosen path becomes one formatted text with the spans of the replies that
a model is to learn.

A turn reads ``### role: text</turn>`` and a line end. Backslashes inside texts and roles are doubled
and the marks broken up by a backslash, so that no text can open or close a turn and every text can be
read back exactly.

Defined results: null text, role and score count as empty text, empty role and zero; a parent that is
missing makes its child a root; messages without a tree and those on a cycle of parents belong to no path and are left out; of
equally scored branches the one whose last message has the smaller id comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasgrid.llm.tables import stored

END = "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("### ", "##\\# "), ("</turn>", "</turn\\>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branch_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree``, ``leaf``, ``branch`` (rank by mean score), ``node`` and ``back`` (steps from the
    leaf) of every message on the chosen branches.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``; nodes are unique in a tree.
    """
    parents = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("there"))
    hop = stored(messages.join(parents, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("there"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
        F.lit(1).cast("long").alias("steps")), "replies")
    hops, reach, size = [hop], 1, hop.count()
    while reach < size and not hop.filter("up is not null").isEmpty():
        further = hop.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"),
                             F.col("total").alias("total2"), F.col("steps").alias("steps2"))
        hop = stored(hop.join(further, ["tree", "up"], "left").select(
            "tree", "node", F.col("up2").alias("up"),
            (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps")), "replies")
        hops.append(hop)
        reach *= 2
    leaves = hop.filter("up is null").join(
        hops[0].select("tree", F.col("up").alias("node")).distinct(), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(
        F.desc(F.col("total") / F.col("steps")), "node"))
    chosen = leaves.withColumn("branch", rank)
    if branches is not None:
        chosen = chosen.filter(F.col("branch") <= branches)
    paths = chosen.select("tree", F.col("node").alias("leaf"), "branch", "node",
                          F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(hops))):
        above = hops[k].filter("up is not null").select("tree", "node", "up")
        paths = stored(paths.union(paths.join(above, ["tree", "node"]).select(
            "tree", "leaf", "branch", F.col("up").alias("node"), F.col("back") + (1 << k))), "paths")
    return paths


def format_branches(messages: DataFrame, branches: int | None = None,
                    learn: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree``, ``leaf``, ``branch``, ``formatted`` and ``mask``, the
    (start, length) code-point spans of the texts in role ``learn``."""
    lines = branch_paths(messages, branches).join(messages.select("tree", "node", F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .alias("line")), ["tree", "node"])
    turns = lines.groupBy("tree", "leaf", "branch").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("back")).alias("at"), "line"))).alias("turns"))
    role = lambda t: F.replace(escaped(t["line"]["role"]), F.lit(": "), F.lit(":\\ "))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("### "), role(t), F.lit(": ")).alias("head"),
        escaped(t["line"]["text"]).alias("body"), (t["line"]["role"] == learn).alias("learn")))
    turns = turns.withColumn("parts", parts)
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def step(so_far: Column, p: Column) -> Column:
        begin = so_far["at"] + F.length(p["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct((begin + F.length(p["body"]) + len(END)).alias("at"), F.when(
            p["learn"], F.concat(so_far["mask"], span)).otherwise(so_far["mask"]).alias("mask"))

    return turns.select(
        "tree", "leaf", "branch", F.array_join(F.transform("parts", lambda p: F.concat(
            p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, step, lambda x: x["mask"]).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """(role, text) of each turn of a formatted conversation."""
    turns = F.split(formatted, END)                      # the last part is what follows the end: ""
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescaped(F.regexp_extract(t, r"(?s)^### (.*?): ", 1)).alias("role"),
        unescaped(F.regexp_extract(t, r"(?s)^### .*?: (.*)$", 1)).alias("text")))


def masked_text(formatted: Column | str, mask: Column | str) -> Column:
    """All text under the mask, as it was before formatting."""
    return F.array_join(F.transform(mask, lambda m: unescaped(
        F.substring(formatted, m["start"] + 1, m["length"]))), "")


def threads(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each row answers
    the one before it, by turn, then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    # A structure is never null, so rows without an id are a conversation too.
    return rows.select(F.struct("conv_id").alias("tree"), node.alias("node"), "role", "text",
                       F.lit(0.0).alias("score")).withColumn("parent", F.col("node") - 1)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Every conversation formatted, and what can be read back from the formatted text."""
    found = format_branches(stored(threads(rows), "messages"))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = masked_text("formatted", "mask")
    return found.select(
        "tree.conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
