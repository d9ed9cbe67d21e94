"""Conversations from reply trees, formatted for training, in built-in functions only.

Self-joins that double their reach each time link every reply to its ancestors.
Branches are ranked by score, and each chosen root-to-leaf path becomes one
formatted conversation with the places of the text to learn from.

A turn is written as ``### role: text</turn>`` and a line feed. In texts, a
backslash goes before every ``#``, every backslash and every slash that follows
``<``, so no text can contain a turn mark, and ``unescape`` restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#]|(?<=<)/)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(tree_id, leaf_id, message_id, above) for each message of each chosen root-to-leaf path.

    ``messages`` has tree_id, message_id, parent_id (NULL at a root) and score.
    ``above`` counts the messages between this one and the leaf. The branches of a
    tree are ranked by their summed scores, then by the smaller leaf id;
    ``branches`` keeps that many of each tree, None all. Messages whose ancestors
    lead to no root are on no path.
    """
    own = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint()
    parents = own.filter("parent_id IS NOT NULL").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    jump = own.filter("parent_id IS NOT NULL").select("tree_id", F.col("message_id").alias("from"), F.col("parent_id").alias("to"))
    jumps, reach, size = [], 1, own.count()
    while reach <= size and not jump.isEmpty():
        jumps.append((reach, jump))
        further = jump.select("tree_id", F.col("from").alias("to"), F.col("to").alias("end"))
        jump = jump.join(further, ["tree_id", "to"]).select("tree_id", "from", F.col("end").alias("to")).checkpoint()
        reach *= 2
    on_path = own.join(parents, ["tree_id", "message_id"], "left_anti").select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above"))
    for reach, jump in reversed(jumps):
        step = on_path.join(jump.withColumnRenamed("from", "message_id"), ["tree_id", "message_id"])
        on_path = on_path.unionByName(step.select("tree_id", "leaf_id", F.col("to").alias("message_id"), (F.col("above") + reach).alias("above"))).checkpoint()
    if branches is None:
        return on_path
    scored = on_path.join(own, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("total"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf_id"))
    chosen = scored.withColumn("rank", rank).filter(F.col("rank") <= branches).select("tree_id", "leaf_id")
    return on_path.join(chosen, ["tree_id", "leaf_id"])


def format_conversations(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """(tree_id, leaf_id, formatted, loss): one row per chosen root-to-leaf path.

    ``messages`` has tree_id, message_id, parent_id, role, text and score, with
    each (tree_id, message_id) once. ``loss`` lists the places, as (start, length)
    in UTF-8 bytes of ``formatted``, of the texts of the role ``learn_from``. NULL
    roles and texts count as empty.
    """
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit(MIDDLE))
    turns = paths(messages, branches).join(texts, ["tree_id", "message_id"]).withColumn("head", head)
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)) + F.octet_length("head")
    place = F.when(F.col("role") == learn_from, F.struct(start.alias("start"), F.octet_length("body").cast("long").alias("length")))
    turns = turns.select("tree_id", "leaf_id", (-F.col("above")).alias("at"), "piece", place.alias("place"))
    gathered = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(F.struct("at", "piece", "place"))).alias("turns"))
    return gathered.select("tree_id", "leaf_id", F.array_join("turns.piece", "").alias("formatted"), F.array_compact("turns.place").alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    written = F.filter(F.split(formatted, END), lambda t: t != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), MIDDLE, 1)
        body = F.substring(piece, F.length(role) + len(START) + len(MIDDLE) + 1, F.length(piece))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(written, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss places, unescaped, with nothing between."""
    whole = F.array(F.encode(formatted, "UTF-8"))
    return F.get(F.transform(whole, lambda b: F.array_join(F.transform(loss, lambda p: unescape(F.decode(F.substring(b, (p["start"] + 1).cast("int"), p["length"].cast("int")), "UTF-8"))), "")), 0)


def chain(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as a reply tree in which each turn answers the one before.

    Rows are ordered by turn, then role and text; repeated rows are turns of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))
