"""Sets of row ids as bits, 64 neighbouring ids to a row.

Picking rows of a wide table by id would shuffle every column. A set of bits is small
enough for every task to hold, so the rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.session import materialize

# About 250 MB in memory: 268 million neighbouring ids. Larger sets meet the rows in a shuffle.
WORDS_HELD = 1 << 22


def id_sets(rows: DataFrame, **sets: Column) -> DataFrame:
    """For each named condition, the ids of the rows where it holds."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = rows.groupBy(F.shiftright(F.col("id").cast("long"), 6).alias("_word"))
    return materialize(words.agg(*(F.bit_or(F.when(holds, bit)).alias(name) for name, holds in sets.items())), "id-sets")


def in_sets(rows: DataFrame, sets: DataFrame, words_held: int = WORDS_HELD) -> DataFrame:
    """All rows and columns plus a boolean column for each of ``sets``: whether it holds the row's ``id``."""
    names = [c for c in sets.columns if c != "_word"]
    words = sets.select("_word", *(F.col(c).alias(f"_{c}") for c in names))
    if words.count() <= words_held:
        words = F.broadcast(words)
    found = rows.withColumn("_word", F.shiftright(F.col("id").cast("long"), 6)).join(words, "_word", "left")
    held = (F.coalesce(F.expr(f"getbit(_{c}, cast(id & 63 as int)) = 1"), F.lit(False)).alias(c) for c in names)
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), *held)
