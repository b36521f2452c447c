"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Unit vectors are projected on random Gaussian directions and cut into intervals;
a few intervals together name a bucket, in several independent tables. A query
also looks into the buckets next to its own, in order of how likely they hold a
neighbour: the closer the query lies to an interval's edge, the sooner the bucket
beyond that edge. Vectors from all visited buckets are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.llm.text_arrays import BASE, mix
from shelfprice.session import materialize

BUCKET_ROWS = 4096
PENDING_ROWS = 400_000


def probes(offsets: np.ndarray, count: int) -> list[list[int]]:
    """Steps (-1, 0 or 1 per function) to the ``count`` likeliest buckets, the own one first.

    ``offsets`` are the distances to the lower edges, in interval widths. A step
    costs the squared distance to the edge it crosses; sets of steps come out of a
    heap from least to most cost.
    """
    k = len(offsets)
    steps = sorted([(x * x, i, -1) for i, x in enumerate(offsets)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(offsets)])
    out = [[0] * k]
    heap = [(steps[0][0], (0,))]
    while heap and len(out) < count:
        cost, chosen = heapq.heappop(heap)
        functions = [steps[j][1] for j in chosen]
        if len(set(functions)) == len(functions):
            move = [0] * k
            for j in chosen:
                move[steps[j][1]] = steps[j][2]
            out.append(move)
        after = chosen[-1] + 1
        if after < 2 * k:
            heapq.heappush(heap, (cost - steps[after - 1][0] + steps[after][0], (*chosen[:-1], after)))
            heapq.heappush(heap, (cost + steps[after][0], (*chosen, after)))
    return out


def projections(dimension: int, tables: int, functions: int, width: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and shifts of every table, in interval widths, the same for a given seed and dimension."""
    rng = np.random.default_rng(seed)
    return rng.normal(size=(tables, dimension, functions)) / width, rng.uniform(0, width, size=(tables, functions)) / width


def bucket(cells: np.ndarray, table: int) -> np.ndarray:
    """One number for each row of interval numbers in a table."""
    key = np.full(len(cells), table, dtype=np.uint64)
    for column in cells.T:
        key = mix(key * BASE + column.astype(np.int64).astype(np.uint64))
    return key.view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
    """Rows with the ``keep`` highest scores of each query, ties to the smaller id, each id once."""
    order = np.lexsort((ids, -scores, queries))
    q, i = queries[order], ids[order]
    same = np.concatenate([[False], (q[1:] == q[:-1]) & (i[1:] == i[:-1])])  # one id has one score, so repeats are neighbours
    order, q = order[~same], q[~same]
    start = np.maximum.accumulate(np.where(np.concatenate([[True], q[1:] != q[:-1]]), np.arange(len(q)), 0)) if len(q) else q
    return order[np.arange(len(q)) - start < keep]


def nearest(vectors: DataFrame, is_query: str, k: int = 5, tables: int = 5, functions: int = 4, width: float = 1.0, visits: int = 80) -> DataFrame:
    """For each query row of (``vec_id``, ``embedding``): its ``k`` nearest other rows, as (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``is_query`` is an SQL condition. ``score`` is the cosine in double precision.
    Ties go to the smaller ``vec_id``. Vectors that are null, zero, of another
    length than most, or that hold null or non-finite numbers take no part. With
    fewer candidates than ``k`` all of them are returned; an empty table gives no rows.
    A query whose buckets hold too few candidates is compared with every row.

    Equal vectors are searched once: their rows share one result, and at most
    ``k`` + 1 of them are candidates, which is all that a query can return.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == sizes["size"]).withColumn("same", F.xxhash64("embedding"))
    hashing = spark.sparkContext.broadcast(projections(sizes["size"], tables, functions, width))
    keep = k + 1

    def place(probe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, 256 if probe else 4096):
                    rows = batch.slice(first, 256 if probe else 4096)
                    x = _matrix(rows.column(1))
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    directions, shifts = hashing.value
                    for table in range(tables):
                        cells = x @ directions[table] + shifts[table]
                        own = np.floor(cells)
                        row = np.arange(len(x))
                        if probe:
                            moves = [probes(c, visits) for c in (cells - own).tolist()]
                            row = np.repeat(row, [len(m) for m in moves])
                            own = own[row] + np.concatenate([np.array(m) for m in moves])
                        keys = pa.array(bucket(own, table))
                        yield pa.RecordBatch.from_arrays([keys, rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row))], names=["bucket", "id", "embedding"])

        return run

    number = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    candidates = usable.withColumn("n", number).where(F.col("n") <= keep).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    asked = usable.where(is_query).select("vec_id", "same")
    queries = usable.where(is_query).groupBy("same").agg(F.first("embedding").cast("array<double>").alias("embedding"))
    schema = "bucket long, id long, embedding array<double>"
    base = materialize(candidates.mapInArrow(place(False), schema), "buckets")
    parts = base.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("parts"))
    # A large bucket is cut into parts; every query that visits it meets each part.
    base = base.join(parts, "bucket").select("bucket", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(False).alias("query"), "id", "embedding")
    visitors = queries.mapInArrow(place(True), schema).join(parts, "bucket")
    visitors = visitors.select("bucket", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(True).alias("query"), "id", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, x, norm = None, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0)
        pending: list[tuple] = []

        def emit() -> tuple:
            q, i, s = (np.concatenate(c) for c in zip(*pending))
            best = _best(q, i, s, keep)
            return q[best], i[best], s[best]

        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, part, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            new = (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1]) | (query[1:] != query[:-1])
            edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(bucket)]]).tolist()
            all_ids, vectors = batch.column(3).to_numpy(), _matrix(batch.column(4))
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            for low, high in zip(edges[:-1], edges[1:]):
                if (bucket[low], part[low]) != now:
                    now, ids = (bucket[low], part[low]), ids[:0]
                if not query[low]:
                    more = len(ids) > 0
                    ids = np.concatenate([ids, all_ids[low:high]])
                    x = np.concatenate([x, vectors[low:high]]) if more else vectors[low:high]
                    norm = np.concatenate([norm, norms[low:high]]) if more else norms[low:high]
                    continue
                if not len(ids):
                    continue
                near = (vectors[low:high] @ x.T) / norm
                take = min(len(ids), 2 * keep + 4)
                at = np.argpartition(-near, take - 1, axis=1)[:, :take]
                row = np.repeat(np.arange(low, high), take)
                at = at.ravel()
                score = (vectors[row] * x[at]).sum(axis=1) / (norms[row] * norm[at])
                pending.append((all_ids[row], ids[at], score))
            if sum(len(p[0]) for p in pending) > PENDING_ROWS:
                pending = [emit()]
                if len(pending[0][0]) > PENDING_ROWS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in pending.pop()], names=["same", "vec_id", "score"])
        if pending:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in emit()], names=["same", "vec_id", "score"])

    def search(base: DataFrame, visitors: DataFrame) -> DataFrame:
        met = base.union(visitors).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "query")
        return met.mapInArrow(compare, "same long, vec_id long, score double").distinct()

    found = materialize(search(base, visitors), "near-vectors")
    total = candidates.count()
    served = found.groupBy("same").count().where(F.col("count") >= min(keep, total)).select(F.col("same").alias("id"))
    lonely = materialize(queries.join(served, queries["same"] == served["id"], "left_anti"), "lonely-queries")
    if not lonely.isEmpty():
        # These meet all candidates, part by part.
        parts = -(-total // BUCKET_ROWS)
        every = candidates.select(F.lit(0).cast("long").alias("bucket"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("query"), F.col("vec_id").alias("id"), "embedding")
        asking = lonely.select(F.lit(0).cast("long"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), F.lit(True), "same", "embedding")
        found = found.union(search(every, asking)).distinct()
    order = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= keep)
    results = asked.select(F.col("vec_id").alias("query_id"), "same").join(found, "same").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("n"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
