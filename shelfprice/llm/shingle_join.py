"""Group documents that share most of their word shingles, by an exact Jaccard join.

A document's set of shingles is spread over 128 groups by hash; the group counts
are a point. Two sets share at most the sum of the smaller counts, so a tree of
bounding boxes over the points rules most pairs out before any set is compared.

Large families of copies would still make pairs without end. So the join runs in
two rounds. First each set is tried against a few others for each of eight groups in
which both have the same least shingle; verified links form families.
Then come all pairs that this could have missed: sets of different families
that share a shingle among their rarest fifth, as any two linked sets must. Those
meet in the tree and are verified on their whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.components import connected_components
from shelfprice.llm.text_arrays import LOWER, mix, text_slices, window_hash, word_hashes, word_spans
from shelfprice.session import materialize

WORDS = 5
GROUPS = 128
STAR_KEYS = 8
STAR_TURNS = 2
SKETCH_BITS = 22
BLOCK_BITS = 16
FILTER_BITS = 23
LEAF = 32
BLOCK_ROWS = 1024
LOWEST = 16
MOST = np.iinfo(np.uint16).max


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words is one shingle, one without words none."""
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(LOWER[data], starts, ends)
    windows = window_hash(words, WORDS)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= WORDS:
            out.append(np.unique(windows[low : high - WORDS + 1]))
        else:
            out.append(window_hash(words[low:high], high - low) + np.uint64(high - low) if high > low else windows[:0])
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64, copy=False).view(np.int64)


def _counts(column: pa.Array) -> np.ndarray:
    """Group counts as stored. A count that doesn't fit its 16 bits stands for any number, so the bound stays one."""
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, GROUPS).astype(np.int32)
    counts[counts == MOST] = 1 << 24
    return counts


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set id, size, group counts and star keys. At the end: how many documents hold each hashed shingle."""
    names = ["doc_id", "row_key", "set_id", "n", "counts", "keys", "block"]
    held = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
    no_doc = None
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            sets = shingle_sets(data, offsets)
            slots, more = np.unique((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), return_counts=True)
            held[slots] = np.minimum(held[slots] + more, 255)
            ids = [int(_signed(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0]) if len(s) else None for s in sets]
            counts, keys = [], []
            for s in sets:
                group = (s & np.uint64(GROUPS - 1)).astype(np.int64)
                counts.append(np.minimum(np.bincount(group, minlength=GROUPS), MOST).astype(np.uint16).tobytes())
                # The set is sorted, so the first of each key group is its least.
                at = np.unique(s // np.uint64(GROUPS) % np.uint64(STAR_KEYS), return_index=True)[1]
                keys.append(_signed(s[at]).tolist())
            n = len(sets)
            no_doc = rows.column(0).slice(0, 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int32()), pa.array(counts, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.nulls(n, pa.int32())], names=names,
            )
    if no_doc is not None:
        for block, part in enumerate(held.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, no_doc.type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.array([zlib.compress(part, 1)], pa.binary()),
                     pa.nulls(1, pa.list_(pa.int64())), pa.array([block], pa.int32())], names=names,
                )


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            held[block] = held.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.uint8).astype(np.int64)
    for block, counts in held.items():
        level = np.minimum(4 * np.log2(1 + counts), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([level.tobytes()], pa.binary())], names=["block", "level"])


def shingle_frequency(points: DataFrame) -> np.ndarray:
    """How common each hashed shingle is, as a logarithmic level: one byte for each of 4 million slots, at any corpus size.

    It only orders shingles from rare to common. Every set uses the same order, so
    shingles that share a slot cost time but no links.
    """
    levels = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
    parts = points.where("block is not null").select("block", "counts").repartition("block").mapInArrow(_add_blocks, "block int, level binary")
    for row in parts.collect():
        levels[row.block << BLOCK_BITS : row.block + 1 << BLOCK_BITS] = np.frombuffer(row.level, np.uint8)
    return levels


def rarest(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set: two sets with a Jaccard similarity of 0.8 or more have at least one of them in common."""
    n = len(shingles)
    if not n:
        return shingles
    take = n - (4 * n + 4) // 5 + 1
    order = np.argsort(levels[shingles >> np.uint64(64 - SKETCH_BITS)], kind="stable")
    return shingles[order[:take]]


def bitmap(values: DataFrame, column: str) -> np.ndarray:
    """A fixed bit array (1 MB) that holds a hash of every value: most other values can be left out before a shuffle."""
    h = F.pmod(F.col(column), F.lit(1 << FILTER_BITS))
    words = values.groupBy(F.shiftright(h, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    h = values.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(h >> np.uint64(6)).astype(np.int64)] >> (h & np.uint64(63)) & np.uint64(1)).astype(bool)


def row_key() -> Column:
    """Names a document by id and text, as ids may be null or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def verify(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Of set pairs (``a``, ``b``), those with at least 80 shingles in common per 100 in either."""
    pairs = materialize(pairs, "pairs")
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = materialize(needed.join(sets, "set_id").select("set_id", F.col("rep").alias("_rep")), "needed-sets")
    held = docs.sparkSession.sparkContext.broadcast(bitmap(needed, "_rep"))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(held.value, batch.column(0).to_numpy())))

    texts = docs.select("row_key", "text")
    texts = texts.mapInArrow(wanted, texts.schema).dropDuplicates(["row_key"]).join(needed, F.col("row_key") == F.col("_rep"))
    texts = materialize(texts.select("set_id", "text"), "set-texts")
    both = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text_a"):
                left = shingle_sets(data, offsets)
                right = [s for _, d, o in text_slices(rows, "text_b") for s in shingle_sets(d, o)]
                linked = []
                for x, y in zip(left, right):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * shared >= 80 * (len(x) + len(y) - shared))
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long").distinct()


def _boxes(points: np.ndarray, sizes: np.ndarray, members: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper corner and least set size of each run of ``members`` rows."""
    at = np.arange(0, len(points), members)
    return np.maximum.reduceat(points, at), np.minimum.reduceat(sizes, at)


def _may_link(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Which of all rows of ``a`` and ``b`` can share enough: 9 * overlap >= 4 * (sum of sizes) at 0.8."""
    most = np.minimum(a[:, None, :], b[None, :, :]).sum(axis=2, dtype=np.int64)
    return 9 * most >= 4 * (size_a[:, None] + size_b[None, :])


def tree_pairs(points: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that the count bound can't rule out, through a tree of bounding boxes.

    Rows are packed by halving on the coordinate of widest spread, so a box holds
    neighbours. Boxes of 1,024, then of 32 rows are compared before single rows.
    """
    order, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF:
            order.append(rows)
            continue
        coordinates = np.column_stack([sizes[rows], points[rows]])
        rows = rows[np.argsort(coordinates[:, np.argmax(np.ptp(coordinates, axis=0))], kind="stable")]
        cut = -(-len(rows) // 2 // LEAF) * LEAF
        stack += [rows[cut:], rows[:cut]]
    order = np.concatenate(order)
    points, sizes = points[order].astype(np.int32), sizes[order].astype(np.int64)
    leaves, leaf_sizes = _boxes(points, sizes, LEAF)
    nodes, node_sizes = _boxes(leaves, leaf_sizes, LEAF)
    for i, j in np.argwhere(np.triu(_may_link(nodes, node_sizes, nodes, node_sizes))).tolist():
        a, b = slice(i * LEAF, (i + 1) * LEAF), slice(j * LEAF, (j + 1) * LEAF)
        for p, q in (np.argwhere(_may_link(leaves[a], leaf_sizes[a], leaves[b], leaf_sizes[b])) + [i * LEAF, j * LEAF]).tolist():
            if p > q:
                continue
            x, y = slice(p * LEAF, (p + 1) * LEAF), slice(q * LEAF, (q + 1) * LEAF)
            left, right = np.nonzero(_may_link(points[x], sizes[x], points[y], sizes[y]))
            left, right = left + p * LEAF, right + q * LEAF
            yield order[left[left < right]], order[right[left < right]]


def _met_before(low_a: np.ndarray, low_b: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Which pairs also share a shingle below ``token`` that is among the lowest of both: they meet in its block too."""
    shared = low_a[:, :, None] == low_b[:, None, :]
    return (shared & (low_a < token[:, None])[:, :, None]).any(axis=(1, 2))


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets from different families within each block; rows arrive sorted by block.

    A pair that shares several rare shingles is named in the block of the least
    one, and where a shingle's rows fill several parts, once for its two parts.
    """
    rest: list[pa.RecordBatch] = []
    found: set[tuple[int, int]] = set()

    def flush(rows: pa.Table) -> None:
        block = rows["block"].to_numpy()
        ids, family, sizes = (rows[c].to_numpy() for c in ("set_id", "family", "n"))
        points = _counts(rows["counts"])
        lowest = np.frombuffer(b"".join(rows["lowest"].to_pylist()), np.int64).reshape(-1, LOWEST)
        token, side = rows["token"].to_numpy(), rows["side"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            for i, j in tree_pairs(points[low:high], sizes[low:high]):
                i, j = i + low, j + low
                apart = (family[i] != family[j]) & ((side[i] != side[j]) | (side[i] == 0))
                i, j = i[apart], j[apart]
                new = ~_met_before(lowest[i], lowest[j], token[i])
                a, b = ids[i[new]], ids[j[new]]
                found.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))

    def emit() -> Iterator[pa.RecordBatch]:
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            found.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(0).to_numpy()
        last = int(np.searchsorted(block, block[-1]))  # the last block may go on in the next batch
        if last or (rest and rest[-1].column(0)[-1].as_py() != block[-1]):
            flush(pa.Table.from_batches([*rest, batch.slice(0, last)]))
            rest = []
        rest.append(batch.slice(last))
        if len(found) > 200_000:
            yield from emit()
    if rest:
        flush(pa.Table.from_batches(rest))
    yield from emit()


def missed_pairs(docs: DataFrame, points: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of sets in different families that share a rare shingle and that the count bound can't rule out."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(shingle_frequency(points))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                tokens = [_signed(rarest(s, levels.value)) for s in shingle_sets(data, offsets)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(tokens, pa.list_(pa.int64()))], names=["rep", "tokens"])

    tokens = docs.select("row_key", "text").mapInArrow(rare, "rep long, tokens array<long>").dropDuplicates(["rep"])
    family = F.coalesce("root", "set_id").alias("family")
    labelled = sets.join(families, F.col("set_id") == F.col("node"), "left").select("set_id", "rep", family)
    rows = materialize(tokens.join(labelled, "rep").select("set_id", "family", "tokens"), "rare-shingles")
    crossing = rows.select(F.explode("tokens").alias("token"), "family").groupBy("token").agg(F.min("family").alias("x"), F.max("family").alias("y"))
    crossing = materialize(crossing.where("x <> y").select("token"), "crossing-shingles")
    held = spark.sparkContext.broadcast(bitmap(crossing, "token"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(2).flatten().to_numpy()
            keep = in_bitmap(held.value, tokens)
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))[keep]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(tokens[keep])], names=["set_id", "family", "token"])

    def lows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowest = []
            for tokens in batch.column(2):
                tokens = np.sort(tokens.values.to_numpy())
                tokens = tokens[in_bitmap(held.value, tokens)][:LOWEST]
                # The greatest number fills short lists: it is below no shingle.
                lowest.append(np.concatenate([tokens, np.full(LOWEST - len(tokens), np.iinfo(np.int64).max)]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lowest, pa.binary())], names=["set_id", "lowest"])

    blocks = rows.mapInArrow(shared, "set_id long, family long, token long").join(crossing, "token").distinct()
    sizes = blocks.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    # A block of many rows is cut into parts, and every two parts meet in a task of their own.
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    blocks = blocks.join(sizes, "token").withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    key = F.xxhash64("token", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    side = F.signum(F.col("part") - F.col("other")).cast("int").alias("side")
    points = sets.select("set_id", "n", "counts").join(rows.mapInArrow(lows, "set_id long, lowest binary"), "set_id")
    blocks = blocks.select(key, "set_id", "family", "token", side).join(points, "set_id")
    blocks = blocks.select("block", "set_id", "family", "n", "counts", "token", "side", "lowest")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_block_pairs, "a long, b long").distinct()


def star_pairs(keyed: DataFrame, families: DataFrame | None, turn: int) -> DataFrame:
    """Each set with two centers of each of its keys, where they are not yet of one family.

    Each key has centers of its own in every turn, so a copy is tried against many
    others of its family.
    """
    if families is None:
        keyed = keyed.withColumn("family", F.col("set_id"))
    else:
        keyed = keyed.join(families, F.col("set_id") == F.col("node"), "left").select("set_id", "key", F.coalesce("root", "set_id").alias("family"))
    shuffled = F.struct(F.xxhash64("set_id", "key", F.lit(turn)).alias("h"), "set_id", "family")
    ends = keyed.groupBy("key").agg(F.min(shuffled).alias("x"), F.max(shuffled).alias("y"), F.min("family").alias("low"), F.max("family").alias("high"))
    centers = ends.where("low <> high").select("key", F.explode(F.array("x", "y")).alias("center"))
    pairs = keyed.join(centers, "key").where("center.family <> family")
    return pairs.select(F.least("center.set_id", "set_id").alias("a"), F.greatest("center.set_id", "set_id").alias("b")).distinct()


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that the count bound can't rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.struct("n", "counts").alias(f"point_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (size_a, a), (size_b, b) = (batch.column(k).flatten() for k in (2, 3))
            a, b = _counts(a), _counts(b)
            most = np.minimum(a, b).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(9 * most >= 4 * (size_a.to_numpy().astype(np.int64) + size_b.to_numpy())))

    return pairs.select("a", "b", "point_a", "point_b").mapInArrow(run, "a long, b long")


def linked_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``n_shingles``, ``family`` (null without a set) and the family's least id."""
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, set_id long, n int, counts binary, keys array<long>, block int"
    points = materialize(docs.mapInArrow(_points, schema), "shingle-points")
    texts = points.where("block is null")
    sets = texts.where("n > 0").groupBy("set_id").agg(F.min(F.struct("row_key", "n", "counts")).alias("s"), F.min("doc_id").alias("least_id"))
    sets = materialize(sets.select("set_id", F.col("s.row_key").alias("rep"), "s.n", "s.counts", "least_id"), "shingle-sets")

    keyed = texts.select("set_id", F.explode("keys").alias("key")).distinct()
    links = families = None
    for turn in range(STAR_TURNS):
        new = materialize(verify(plausible(star_pairs(keyed, families, turn), sets), sets, docs), "links")
        links = links.union(new) if links else new
        families = connected_components(links)
    more = materialize(verify(missed_pairs(docs, points, sets, families), sets, docs), "links")
    families = connected_components(links.union(more))

    rooted = sets.join(families, F.col("set_id") == F.col("node"), "left").select("set_id", F.coalesce("root", "set_id").alias("family"), "least_id")
    least = rooted.groupBy("family").agg(F.min("least_id").alias("component"))
    found = rooted.join(least, "family").select("set_id", "family", "component")
    return texts.join(found, "set_id", "left").select("doc_id", "row_key", F.col("n").cast("long").alias("n_shingles"), "family", "component")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    A document's set holds its distinct five-word shingles, with A-Z in lower case;
    a text of one to four words is one shingle. Documents link when their sets have
    at least 80 shingles in common per 100 in either, and ``component_id`` is the
    smallest ``doc_id`` that links lead to. Null ids count only where a group has no
    other; its ``component_id`` is null then. Null and empty texts have no set and
    link with nothing. Repeated rows count as copies; an empty table gives no rows.
    """
    return linked_documents(docs).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
