"""Interleave the documents of several sources so that every prefix holds them in target proportions.

Each source's documents form blocks. With target weight w, block i (from 1) is
released at slot floor((i - 1) / w) and due by slot ceil(i / w); in every slot
the released block with the earliest deadline goes next. So at any point a
source is less than one block away from its share.

The slots are worked out for all blocks, not for a period that repeats: a period
has whole slots only, and what it rounds off adds up over a long corpus. Blocks grow
with the corpus, so the schedule never has more than about a million of them.
"""

from __future__ import annotations

import heapq
import math
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.numbering import CELLS, number_rows


MOST_BLOCKS = 1 << 20


def schedule(weights: dict[str, float], blocks: dict[str, int], start: int = 0) -> tuple[list[str], dict[str, array]]:
    """The source of every block in mixed order, with ``block``, ``released``, ``due`` and ``slot`` of each; slots count from ``start``.

    Slots of a source that has run out stay free once no other block is released.
    """
    total = math.fsum(weights.values())
    every = {s: total / w for s, w in weights.items()}
    waiting = [(0, s, 0) for s in weights if blocks[s]]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int, int]] = []
    sources: list[str] = []
    columns = {c: array("q") for c in ("block", "released", "due", "slot")}
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            released, source, i = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil((i + 1) * every[source]), source, i, released))
        due, source, i, released = heapq.heappop(ready)
        sources.append(source)
        for column, value in zip(columns.values(), (i, start + released, start + due, start + slot)):
            column.append(value)
        if i + 1 < blocks[source]:
            heapq.heappush(waiting, (math.floor((i + 1) * every[source]), source, i + 1))
        slot += 1
    return sources, columns


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16, smoothing: float = 0.7, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add ``block``, ``released``, ``due``, ``slot`` and ``position`` to every document; ``position`` is the mixed order.

    ``weights`` maps each source to its share of the mix. By default a source with
    n documents weighs n ** ``smoothing``, which lifts small sources. Sources that
    ``weights`` leaves out or gives nothing follow after all others, mixed by their
    sizes, so no document is lost. Where a source has run out, the others follow
    each other in their proportions.

    A block has ``block_rows`` documents, or more where the corpus would need over
    ``most_blocks`` of them: every source stays within a block of its share, which is then
    less than a millionth of the corpus. Besides, each source may have one part-filled block.

    A null source counts as the source ''. Within a source the order is by a hash
    of ``doc_id``. Input columns named like the added ones are replaced.
    """
    added = ("block", "released", "due", "slot", "position")
    docs = docs.drop(*added).withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
    sizes = {r["_source"]: r["count"] for r in docs.groupBy("_source").count().collect()}
    if not sizes:
        return docs.drop("_source").select("*", *(F.lit(None).cast("long").alias(c) for c in added))
    block_rows = max(block_rows, -(-sum(sizes.values()) // most_blocks))
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    shares = {s: (n**smoothing if weights is None else weights.get(s, 0.0)) for s, n in sizes.items()}
    parts, start = [], 0
    for group in ({s: w for s, w in shares.items() if w > 0}, {s: float(blocks[s]) for s, w in shares.items() if not w > 0}):
        if group:
            sources, columns = schedule(group, blocks, start)
            start = columns["slot"][-1] + 1
            parts.append(pa.table({"_of": pa.array(sources, pa.string()), **{c: pa.array(memoryview(v), pa.int64()) for c, v in columns.items()}}))
    # One row per block of documents.
    table = docs.sparkSession.createDataFrame(pa.concat_tables(parts))
    # With so few sources both lookup tables have about a million rows at most, so the documents needn't move to meet them.
    few = len(sizes) * CELLS <= MOST_BLOCKS
    table = F.broadcast(table) if few and most_blocks <= MOST_BLOCKS else table
    numbered = number_rows(docs, "_source", F.xxhash64("doc_id"), "_index", few_groups=few)
    block = F.expr(f"_index div {block_rows}")
    return (
        numbered.withColumn("_block", block)
        .join(table, (F.col("_source") == F.col("_of")) & (F.col("_block") == F.col("block")))
        .withColumn("position", F.col("slot") * block_rows + F.col("_index") % block_rows)
        .drop("_source", "_of", "_block", "_index")
    )
