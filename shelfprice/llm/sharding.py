"""Deal documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a 64-bit key: the checksum of the text, then a hash of
the document id. Equal texts are therefore neighbours. They stay together unless
they fill a good part of a shard; such a group can be cut anywhere. The
boundaries between shards come from counting exact bytes below candidate keys
over all partitions. Each round looks only inside the key ranges that still hold
a boundary and divides them 4,096 times finer, until every boundary is within
tolerance. Then rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.numbering import number_rows
from shelfprice.session import materialize

STEP_BITS = 12
KEY_BITS = 64
TEXT_BITS = 32  # the leading bits of a key, which equal texts share


def find_splitters(rows: DataFrame, shards: int, tolerance: float, whole: float = 0.1) -> list[int]:
    """Keys at which the shards after the first begin, for ``rows`` of (``_key``, ``size``).

    A boundary counts as met when the bytes below it miss their target by at most
    ``tolerance`` of a shard, or when its range holds a single key. It goes beside a
    group of equal texts, not into it, if the group fills at most the part ``whole`` of a shard.
    """
    open_: dict[int, list[int]] = {}  # range of keys (its leading bits) -> the targets in it
    below: dict[int, int] = {}  # bytes below the range
    splitters: list[int] = []
    bits, total = 0, 0
    while bits < KEY_BITS and (open_ or not bits):
        inside = rows.where(F.shiftright("_key", KEY_BITS - bits).isin(list(open_))) if bits else rows
        before, bits = bits, min(TEXT_BITS if bits < TEXT_BITS else KEY_BITS, bits + STEP_BITS)
        cells = inside.groupBy(F.shiftright("_key", KEY_BITS - bits).alias("cell")).agg(F.sum("size").alias("n")).orderBy("cell").collect()
        if not total:
            total = sum(c.n for c in cells)
            open_, below = {0: [total * s // shards for s in range(1, shards)]}, {0: 0}
            parent = dict.fromkeys((c.cell for c in cells), 0)
        else:
            parent = {c.cell: c.cell >> (bits - before) for c in cells}
        slack = tolerance * total / shards
        kept_whole = whole * total / shards if bits == TEXT_BITS else 0
        next_open: dict[int, list[int]] = {}
        next_below: dict[int, int] = {}
        at: dict[int, int] = dict(below)
        for c in cells:
            low = at[parent[c.cell]]
            high = at[parent[c.cell]] = low + c.n
            for target in open_[parent[c.cell]]:
                if not low <= target < high:
                    continue
                nearest = c.cell if target - low <= high - target else c.cell + 1
                if min(target - low, high - target) <= slack or c.n <= kept_whole or bits == KEY_BITS:
                    splitters.append(nearest << (KEY_BITS - bits))
                else:
                    next_open.setdefault(c.cell, []).append(target)
                    next_below[c.cell] = low
        open_, below = next_open, next_below
    return sorted(min(s, (1 << 63) - 1) for s in splitters)


def shard_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key."""
    return F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= key)) if splitters else F.lit(0)


def shard_by_bytes(docs: DataFrame, shards: int = 40, row_bytes: int = 16, tolerance: float = 0.001) -> DataFrame:
    """One row per document: its ``shard`` and its ``slot``, numbered from 0 within the shard.

    A document weighs its text's UTF-8 bytes plus ``row_bytes``; a null text has
    no bytes. Repeated rows share a key and a shard. Without documents the result
    is empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    key = F.shiftleft(crc - F.lit(1 << 31), 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFFFF)))
    rows = docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"), crc.alias("text_crc32"), key.alias("_key"))
    rows = materialize(rows, "shard-keys")
    placed = rows.withColumn("shard", shard_of(F.col("_key"), find_splitters(rows, shards, tolerance)))
    return number_rows(placed, "shard", "_key", "slot").drop("_key")
