"""A hash tree over all documents, with a proof for each of them.

The manifest fixes a dataset: one root digest stands for every row, and a row with
its proof can be checked against the root without the other rows. Documents are leaves,
ordered by id within each group (for example a language). Eight neighbours become one
node, level by level; the groups' top nodes then become the root in the same way.

A leaf's place is the number of smaller ids in its group. It is looked up, not sorted
for: each group's ids form a bitmap, stored as one 64-bit word for every 64 ids that
occur, with the number of ids before each word beside it. From a leaf's place follow
its node and slot on every level, so levels are built by grouping alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.session import materialize

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left: string, right: string>"


def leaf_digest(values: Sequence[Column | str]) -> Column:
    """SHA-256 over the values, each as its length in bytes, ``:`` and its text; a null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its ``path`` of siblings."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _places(leaves: DataFrame) -> DataFrame:
    """Replace ``_id`` by ``_place``, the leaf's number within ``_group``, and add ``_size``, the group's number of leaves."""
    leaves = leaves.withColumn("_word", F.shiftright("_id", 6))
    bit = F.expr("shiftleft(1L, cast(_id & 63 as int))")
    words = leaves.groupBy("_group", "_word").agg(F.bit_or(bit).alias("_bits"), F.count(F.lit(1)).alias("_n"))
    words = materialize(words.withColumn("_block", F.shiftright("_word", 10)), "id-bitmaps")
    # Two levels of counts: blocks of 1,024 words within a group, and words within a block.
    blocks = words.groupBy("_group", "_block").agg(F.sum("_n").alias("_n"))
    earlier = lambda over: F.coalesce(F.sum("_n").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    group = Window.partitionBy("_group")
    blocks = blocks.select("_group", "_block", earlier(group.orderBy("_block")).alias("_before"), F.sum("_n").over(group).alias("_size"))
    within = earlier(Window.partitionBy("_group", "_block").orderBy("_word")).alias("_more")
    repeated = (F.col("_n") != F.bit_count("_bits")).alias("_repeated")
    directory = words.select("_group", "_block", "_word", "_bits", within, repeated).join(blocks, ["_group", "_block"])
    directory = materialize(directory.select("_group", "_word", "_bits", (F.col("_before") + F.col("_more")).alias("_start"), "_size", "_repeated"), "id-ranks")

    found = leaves.join(directory, ["_group", "_word"])
    smaller = F.expr("bit_count(_bits & ~shiftleft(-1L, cast(_id & 63 as int)))")
    placed = found.where("not _repeated").withColumn("_place", F.col("_start") + smaller)
    if not directory.where("_repeated").isEmpty():
        # A bitmap holds an id once. Where ids occur several times, the word's rows are numbered instead.
        number = F.row_number().over(Window.partitionBy("_group", "_word").orderBy("_id", "leaf")) - 1
        placed = placed.union(found.where("_repeated").withColumn("_place", F.col("_start") + number))
    return placed.drop("_id", "_word", "_bits", "_start", "_repeated")


def _levels(nodes: DataFrame, size: int) -> tuple[list[DataFrame], DataFrame]:
    """Group nodes by eight until one is left in each group: the slots of every level's nodes, and the last nodes.

    ``nodes`` has ``_group``, ``_place``, ``_size``, ``_digest`` and whatever its rows carry. A node
    without neighbours on its level is passed up as it is.
    """
    levels = []
    while size > 1 or not levels:
        carried = [c for c in nodes.columns if c not in ("_group", "_place", "_size")]
        slot = F.struct((F.col("_place") % FANOUT).alias("_slot"), *carried)
        above = nodes.groupBy("_group", "_size", F.expr(f"_place div {FANOUT}").alias("_place")).agg(F.sort_array(F.collect_list(slot)).alias("_slots"))
        digests = F.transform("_slots", lambda s: s["_digest"])
        digest = F.when(F.col("_size") > 1, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        levels.append(materialize(above.withColumn("_digest", digest), "manifest-level"))
        nodes = levels[-1].select("_group", "_place", F.ceil(F.col("_size") / FANOUT).alias("_size"), "_digest")
        size = -(-size // FANOUT)
    return levels, nodes


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Rows of the lowest level, each with the columns of its group's top node and its ``path`` of siblings up to the root."""
    for level in reversed(levels):
        above = tops.drop("_slot", "_digest")
        rows = level.select("_group", "_place", "_size", "_slots").join(above, ["_group", "_place"])
        rows = rows.withColumn("_own", F.explode("_slots"))
        side = lambda kept: F.array_join(F.transform(F.filter("_slots", kept), lambda s: s["_digest"]), "")
        left, right = side(lambda s: s["_slot"] < F.col("_own._slot")), side(lambda s: s["_slot"] > F.col("_own._slot"))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        path = F.when(F.col("_size") > 1, F.concat(step, "path")).otherwise(F.col("path"))
        kept = [c for c in above.columns if c not in ("_group", "_place", "path")]
        place = (F.col("_place") * FANOUT + F.col("_own._slot")).alias("_place")
        tops = rows.select("_group", place, *kept, path.alias("path"), "_own.*")
    return tops


def build_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``leaves``, which has its digest in ``leaf``.

    ``path`` holds, from the leaf up to the root, the joined digests of the siblings to
    the left and to the right; ``fold(leaf, path)`` gives the root. Leaves are ordered by
    ``key``, an integer, within each value of ``group``. ``subroot`` is the group's top node.
    The groups' top nodes are ordered by the bytes of the group's name.

    A null group comes first and is one of its own; a null key counts as the smallest number.
    Rows that repeat a key are leaves too, ordered by digest. Other columns pass through
    (they must be of types that can be ordered); those named like the added ones are
    replaced. An empty table gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "path")
    columns = leaves.columns
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_row")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group")
    id_ = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("_id")
    nodes = _places(materialize(leaves.select(name, id_, "leaf", row), "manifest-leaves"))
    size = nodes.agg(F.max("_size")).first()[0] or 0
    levels, subroots = _levels(nodes.withColumnRenamed("leaf", "_digest"), size)
    # One row per group, such as a language.
    groups = subroots.select(F.lit("").alias("_group"), (F.row_number().over(Window.orderBy("_group")) - 1).cast("long").alias("_place"), F.col("_group").alias("_of"), "_digest")
    count = groups.count()
    upper, root = _levels(groups.withColumn("_size", F.lit(count).cast("long")), count)
    tops = root.select("_group", "_place", F.col("_digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("path"))
    tops = _paths(upper, tops).select(F.col("_of").alias("_group"), F.lit(0).cast("long").alias("_place"), F.col("_digest").alias("subroot"), "root", "path")
    found = _paths(levels, materialize(tops, "manifest-groups"))
    return found.select("_row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
