"""Format conversations as training text, one for each chosen path through a tree of replies.

Messages name the message they answer. A path runs from a tree's first message to one
without answers; a tree with several answers to one message has several. Ancestors are
found by self-joins that double the distance each time. Paths are ranked by the mean
score of their messages, and each chosen path becomes one text:

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>

Backslashes in a message mark characters that would otherwise read as such marks, so the
turns can be read back exactly. ``loss_spans`` says which characters a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.session import materialize

HEAD, COLON, END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without the marks of the template; ``unescape`` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("###"), F.lit("\\#\\#\\#"))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before it.

    Equal turn numbers go by role and text, null turns first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select("conv_id", place.alias("message"), "role", "text")
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return rows.select("conv_id", "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the ancestors (``up``) 1, 2, 4, 8 ... steps above each message that has one, and every message's ``root``, ``depth`` and total ``score``.

    Messages that answer each other in a circle have no root and are left out.
    """
    known = messages.select("_tree", F.col("message").alias("up"), F.lit(True).alias("_known"))
    state = messages.select("_tree", "message", F.col("parent").alias("up"), "score").join(known, ["_tree", "up"], "left")
    up = F.when(F.col("_known"), F.col("up"))
    state = state.select("_tree", "message", up.alias("up"), F.when(up.isNull(), F.col("message")).alias("root"), F.lit(1).cast("long").alias("depth"), "score")
    state = materialize(state, "reply-steps")
    steps, rooted = [state.where("up is not null")], state.where("up is null")
    left = steps[0].count()
    while left:
        # What is known of a message ends where its far ancestor's part begins.
        far = rooted.union(steps[-1]).select("_tree", F.col("message").alias("up"), F.struct("up", "root", "depth", "score").alias("far"))
        state = steps[-1].drop("root").join(far, ["_tree", "up"]).select(
            "_tree", "message", "far.up", "far.root", (F.col("depth") + F.col("far.depth")).alias("depth"), (F.col("score") + F.col("far.score")).alias("score")
        )
        state = materialize(state, "reply-steps")
        rooted = rooted.union(state.where("up is null"))
        before, left = left, state.where("up is not null").count()
        if left == before:
            break  # only circles are left
        steps.append(state.where("up is not null"))
    return steps, rooted


def choose_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of the best ``branches`` paths of every tree (None: all), as (``_tree``, ``path``, ``place``, ``message``)."""
    steps, rooted = _ancestors(messages)
    answered = steps[0].select("_tree", F.col("up").alias("message")).distinct()
    leaves = rooted.join(answered, ["_tree", "message"], "left_anti")
    if branches is not None:
        best = Window.partitionBy("_tree", "root").orderBy(F.desc(F.col("score") / F.col("depth")), "message")
        leaves = leaves.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches)
    found = leaves.select("_tree", F.col("message").alias("path"), F.col("depth").alias("place"), "message")
    for k in reversed(range(len(steps))):
        # Each row stays, and its ancestor this many steps up joins it.
        further = F.when(F.col("up").isNotNull(), F.struct((F.col("place") - (1 << k)).alias("place"), F.col("up").alias("message")))
        both = F.explode(F.array_compact(F.array(F.struct("place", "message"), further))).alias("m")
        found = found.join(steps[k].select("_tree", "message", "up"), ["_tree", "message"], "left").select("_tree", "path", both).select("_tree", "path", "m.*")
    return found


def format_conversations(messages: DataFrame, branches: int | None = 1, learned: str = "assistant") -> DataFrame:
    """One row per chosen path: ``conv_id``, ``path`` (its last message), ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv_id``, ``message`` (its number in the conversation), ``parent`` (the
    message it answers), ``role``, ``text`` and ``score``. ``loss_spans`` lists ``start`` and
    ``length``, in characters of ``formatted``, of every text whose role is ``learned``.

    A null or unknown parent starts a tree of its own. Messages that answer each other in a
    circle belong to no path. Null texts and roles are empty, a null score is 0, and a null
    ``conv_id`` is a conversation like others. (``conv_id``, ``message``) must not repeat. Other columns
    are ignored. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("_tree")
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    messages = materialize(messages.select(tree, "conv_id", "message", "parent", "role", "text", score), "messages")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(HEAD), F.replace(escape(role), F.lit(COLON), F.lit(":\\ ")), F.lit(COLON))
    turns = messages.select("_tree", "conv_id", "message", head.alias("head"), escape(text).alias("body"), (role == learned).alias("learned"))
    turns = choose_paths(messages, branches).join(turns, ["_tree", "message"])
    path = Window.partitionBy("_tree", "path").orderBy("place")
    sizes = F.length("head") + F.length("body") + len(END)
    start = F.sum(sizes).over(path) - len(END) - F.length("body")
    span = F.when(F.col("learned"), F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    turns = turns.select("_tree", "conv_id", "path", F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")).alias("t"))
    rows = turns.groupBy("_tree", "path").agg(F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list("t")).alias("t"))
    return rows.select(
        "conv_id", "path", F.array_join(F.transform("t", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("t", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, COLON, 1)
        body = F.substr(part, F.length(head) + len(COLON) + 1)
        return F.struct(unescape(F.substr(head, F.lit(len(HEAD) + 1))).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    return unescape(F.array_join(F.transform(spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])), ""))
