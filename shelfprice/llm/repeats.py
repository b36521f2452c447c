"""Remove every passage of 200 bytes or more that also occurs elsewhere in the corpus.

A 200-byte window must meet its copies in one place, though windows start at
every byte. So each window is named by the 48-byte string in it with the least
hash, its anchor: equal windows have equal anchors. Neighbouring windows mostly
share an anchor and travel as one segment.

- Anchors that occur once hold no repeats. Where an anchor's segments are all
  alike, all their windows repeat. Neither needs its text again.
- The other segments are dealt to shards by anchor. Each shard builds a suffix
  array of its text; neighbours in it with 200 bytes in common are repeats.
- The segments of a very common anchor fill several shards. What these leave
  open is merged across shards by binary search in their sorted windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.llm.shingle_join import bitmap, in_bitmap
from shelfprice.llm.text_arrays import range_hash, running_hash, text_slices
from shelfprice.session import materialize

LENGTH = 200
ANCHOR = 48
SHARD_SEGMENTS = 2048
MERGE_RANGES = 1024
SHARD_BYTES = 1 << 18
SLICE_BYTES = 1 << 18


def segments_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first and last window start, anchor hash and content hash of each segment.

    Starts count from the beginning of the slice.
    """
    n, span = len(data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    running = running_hash(data)
    at = np.arange(n - ANCHOR + 1)
    hashes = range_hash(running, at, at + ANCHOR)
    # Hash in the upper half, position in the lower: a minimum is the leftmost least anchor.
    keyed = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    padded = np.full(-(-len(keyed) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keyed)] = keyed
    blocks = padded.reshape(-1, span)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    from_ = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - LENGTH + 1)
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + LENGTH <= offsets[text + 1]
    starts, text = starts[whole], text[whole]
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    anchor = (np.minimum(from_[starts], up_to[starts + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([new[1:], [len(starts)]]) - 1
    first, last = starts[new], starts[last]
    return text[new], first, last, hashes[anchor[new]].view(np.int64), range_hash(running, first, last + LENGTH).view(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text", SLICE_BYTES):
            # A long text is cut into pieces; neighbours share what a window needs to start in one of them only.
            for piece in range(0, max(len(data) - LENGTH + 1, 1), 2 * SLICE_BYTES):
                part = data[piece : piece + 2 * SLICE_BYTES + LENGTH - 1]
                text, first, last, anchor, content = segments_of(part, offsets if len(part) == len(data) else np.array([0, len(part)]))
                if not len(text):
                    continue
                start = (first + piece - offsets[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), pa.array(start), pa.array((last - first + 1).astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["doc", "start", "windows", "anchor", "content"],
                )


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        out |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    return out


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Suffixes in order of at least their first ``depth`` bytes.

    Larsson-Sadakane refinement: sort by eight bytes, then double the sorted length
    by the ranks already known, and only within groups that are still tied.
    """
    first = _words_at(data)
    order = np.argsort(first, kind="stable")
    ranked = first[order]
    place = np.arange(len(data))
    start = np.maximum.accumulate(np.where(np.concatenate([[True], ranked[1:] != ranked[:-1]]), place, 0))
    rank = np.zeros(len(data) + 1, dtype=np.int64)  # 0 stands for what follows the end
    rank[order] = start + 1
    length = 8
    while length < depth:
        tied = np.zeros(len(data), dtype=bool)
        same = start[1:] == start[:-1]
        tied[1:] = same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffixes = order[at]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + length, len(data))]
        by = np.argsort(keys, kind="stable")
        keys = keys[by]
        order[at] = suffixes[by]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        start[at] = np.maximum.accumulate(np.where(new, at, 0))
        rank[order[at]] = start[at] + 1
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, enough: int = LENGTH) -> np.ndarray:
    """Bytes that each suffix in ``order`` has in common with the one before it, exact up to ``enough``.

    Kasai's observation: one position further in the text, the common prefix with
    the matching neighbour is one byte shorter. Only where the neighbour changes,
    and at every 128th position, are bytes compared.
    """
    n, step = len(data), 128
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    fresh = place % step == 0
    fresh[1:] |= (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (data[:-1] != data[before[:-1]])
    at = np.flatnonzero(fresh)
    words = np.concatenate([_words_at(data), np.zeros(1, dtype=np.uint64)])
    common = np.zeros(n, dtype=np.int64)
    open_ = at[before[at] >= 0]
    for length in range(0, enough + step + 8, 8):
        x, y = open_ + length, before[open_] + length
        differ = words[np.minimum(x, n)] ^ words[np.minimum(y, n)]
        for k in range(1, 9):
            common[open_] += differ >> np.uint64(64 - 8 * k) == 0
        common[open_] = np.minimum(common[open_], n - np.maximum(open_, before[open_]))
        open_ = open_[(differ == 0) & (np.maximum(x, y) + 8 < n)]
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(common[last] - (place - last), 0)[order]


def repeated_windows(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which of the ``valid`` window starts have the same window as another valid start."""
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < LENGTH)
    member = valid[order]
    several = np.bincount(group[member], minlength=group[-1] + 1) > 1
    out = np.zeros(len(data), dtype=bool)
    out[order] = member & several[group]
    return out


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted segment, from rows of (text, segments)."""
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            rows = batch.slice(first, 64)
            out = []
            for text, wanted in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                data = text.encode("utf-8")
                out += [{**s, "bytes": data[s["start"] : s["start"] + s["windows"] + LENGTH - 1]} for s in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s["shard"] for s in out], pa.int64()), pa.array([s["anchor"] for s in out], pa.int64()), pa.array([s["content"] for s in out], pa.int64()),
                 pa.array([s["several"] for s in out], pa.bool_()), pa.array([s["parts"] for s in out], pa.int32()), pa.array([s["bytes"] for s in out], pa.binary())],
                names=["shard", "anchor", "content", "several", "parts", "bytes"],
            )


FOUND_SCHEMA = "anchor long, content long, repeats binary, windows binary, part int"


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each segment, found in suffix arrays over whole shards; rows arrive sorted by shard.

    Segments of an anchor with several shards also carry their windows' hashes.
    The shard's sorted windows follow in rows of their own, cut into ranges.
    """
    held: list[tuple] = []
    names = ["anchor", "content", "repeats", "windows", "part"]

    def flush() -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(row[5] for row in held), dtype=np.uint8)
        ends = np.cumsum([len(row[5]) for row in held])
        starts = np.concatenate([[0], ends[:-1]])
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, ends - LENGTH + 1, -1)
        repeated = repeated_windows(data, np.cumsum(change[:-1]) > 0)
        running = running_hash(data)
        masks, windows, loose = [], [], []
        for (_, _, _, several, parts, _), low, high in zip(held, starts.tolist(), (ends - LENGTH + 1).tolist()):
            masks.append((np.ones(high - low, dtype=bool) if several else repeated[low:high]).tobytes())
            at = np.arange(low, high)
            hashes = range_hash(running, at, at + LENGTH) if parts > 1 else None
            windows.append(None if hashes is None else hashes.tobytes())
            if hashes is not None:
                loose.append(hashes)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in held], pa.int64()), pa.array([r[2] for r in held], pa.int64()), pa.array(masks, pa.binary()),
             pa.array(windows, pa.binary()), pa.nulls(len(held), pa.int32())], names=names,
        )
        if loose:
            run = np.unique(np.concatenate(loose))
            cuts = np.searchsorted(run >> np.uint64(54), np.arange(MERGE_RANGES + 1))
            parts = [(k, run[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            nothing = pa.nulls(len(parts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [nothing, nothing, pa.nulls(len(parts), pa.binary()), pa.array([p[1] for p in parts], pa.binary()), pa.array([p[0] for p in parts], pa.int32())], names=names
            )
        held.clear()

    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > SHARD_BYTES and held[-1][0] != row[0]:
                yield from flush()
                size = 0
            held.append(row)
            size += len(row[5])
    if held:
        yield from flush()


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that more than one shard holds: each sorted run is looked up in those before it; rows arrive sorted by range."""
    part, merged = None, np.zeros(0, dtype=np.uint64)
    for batch in batches:
        for now, windows in zip(*(c.to_pylist() for c in batch.columns)):
            if now != part:
                part, merged = now, np.zeros(0, dtype=np.uint64)
            run = np.frombuffer(windows, dtype=np.uint64)
            at = np.searchsorted(merged, run)
            known = np.zeros(len(run), dtype=bool)
            inside = at < len(merged)
            known[inside] = merged[at[inside]] == run[inside]
            if known.any():
                yield pa.RecordBatch.from_arrays([pa.array(run[known].view(np.int64))], names=["window"])
            merged = np.insert(merged, at[~known], run[~known])


def _open_windows(known: np.ndarray):
    """Windows of each segment that its own shard left open and that several shards may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, repeats, windows in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = np.frombuffer(windows, dtype=np.int64)
                at = np.flatnonzero(~np.frombuffer(repeats, dtype=bool) & in_bitmap(known, hashes))
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), anchor)), pa.array(np.full(len(at), content)), pa.array(at.astype(np.int32)), pa.array(hashes[at])],
                        names=["anchor", "content", "at", "window"],
                    )

    return run


def find_repeats(texts: DataFrame) -> DataFrame:
    """For each text (``doc``, ``text``) with repeats: its segments, with the windows in them that occur elsewhere."""
    segments = materialize(texts.mapInArrow(_segments, "doc long, start int, windows int, anchor long, content long"), "segments")
    anchors = segments.groupBy("anchor").agg(F.min("content").alias("x"), F.max("content").alias("y"), F.count(F.lit(1)).alias("n"))
    # Written first: Spark can split a common anchor's rows only in a join that no grouping feeds.
    anchors = materialize(anchors.where("n > 1").select("anchor", (F.col("x") == F.col("y")).alias("alike")), "shared-anchors")
    shared = materialize(segments.join(anchors, "anchor"), "shared-segments")

    place = F.struct("doc", "start", "windows")
    distinct = shared.where("not alike").groupBy("anchor", "content").agg(F.min(place).alias("at"), (F.count(F.lit(1)) > 1).alias("several"))
    distinct = materialize(distinct, "distinct-segments")
    parts = distinct.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARD_SEGMENTS).cast("int").alias("parts"))
    wanted = distinct.join(parts, "anchor").select(
        "at.doc", F.struct(F.xxhash64("anchor", F.pmod("content", "parts")).alias("shard"), "anchor", "content", "several", "parts", "at.start", "at.windows").alias("s")
    )
    wanted = wanted.groupBy("doc").agg(F.collect_list("s").alias("wanted"))
    pieces = split_by(texts, distinct.select("at.doc"), True).dropDuplicates(["doc"]).join(wanted, "doc").select("text", "wanted")
    pieces = pieces.mapInArrow(_cut_segments, "shard long, anchor long, content long, several boolean, parts int, bytes binary")
    found = pieces.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search_shards, FOUND_SCHEMA)
    found = materialize(found, "repeated-windows")

    runs = found.where("part is not null").select("part", "windows").repartition("part").sortWithinPartitions("part")
    across = materialize(runs.mapInArrow(_merge_shards, "window long").distinct(), "windows-across-shards")
    loose = found.where("part is null and windows is not null").select("anchor", "content", "repeats", "windows")
    loose = loose.mapInArrow(_open_windows(bitmap(across, "window")), "anchor long, content long, at int, window long").join(across, "window")
    loose = loose.groupBy("anchor", "content").agg(F.collect_list("at").alias("more"))
    masks = found.where("part is null").select("anchor", "content", "repeats").join(loose, ["anchor", "content"], "left")
    # A segment that occurs several times repeats as a whole; only the others need what the shards found.
    uneven, single = shared.where("not alike"), distinct.where("not several").select("content")
    whole = shared.where("alike").union(split_by(uneven, single, False, "content"))
    whole = whole.select("doc", "start", "windows", F.lit(None).cast("binary").alias("repeats"), F.lit(None).cast("array<int>").alias("more"))
    some = split_by(uneven, single, True, "content").join(masks, ["anchor", "content"]).select("doc", "start", "windows", "repeats", "more")
    some = some.where(F.col("more").isNotNull() | F.col("repeats").cast("string").contains("\x01"))
    # Repeated rows of the table name the same segments again.
    return whole.union(some).groupBy("doc").agg(F.collect_set(F.struct("start", "windows", "repeats", "more")).alias("segments"))


def split_by(rows: DataFrame, values: DataFrame, inside: bool, name: str = "doc") -> DataFrame:
    """Rows whose column ``name`` may be among ``values`` (a few others pass too), or all the rest."""
    held = rows.sparkSession.sparkContext.broadcast(bitmap(values, name))
    column = rows.columns.index(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(held.value, batch.column(column).to_numpy()) == inside))

    return rows.mapInArrow(run, rows.schema)


def _covered(length: int, segments: list[dict]) -> np.ndarray:
    """Bytes that a repeated window covers."""
    change = np.zeros(length + 1, dtype=np.int64)
    for s in segments:
        if s["repeats"] is None:
            change[s["start"]] += 1
            change[s["start"] + s["windows"] + LENGTH - 1] -= 1
            continue
        at = np.concatenate([np.flatnonzero(np.frombuffer(s["repeats"], dtype=bool)), np.array(s["more"] or [], dtype=np.int64)]) + s["start"]
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    A byte goes when some 200-byte string that covers it also starts anywhere else,
    in the same text or another. Strings are judged on the texts as they came in
    and never run from one text into the next. ``n_spans`` counts the runs removed.

    A null text is empty, and a text under 200 bytes stays whole. Repeated rows are
    copies of each other. Input columns named like the added ones are replaced.
    """
    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    added = [T.StructField("kept", T.BinaryType()), *counts]
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    columns = docs.columns
    docs = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    segments = find_repeats(docs.select(F.col("_doc").alias("doc"), F.coalesce("text", F.lit("")).alias("text")))
    segments = materialize(segments.select(F.col("doc").alias("_doc"), F.col("segments").alias("_segments")), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                out = []
                for text, found in zip(rows.column(columns.index("text")).to_pylist(), rows.column(len(columns)).to_pylist()):
                    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
                    gone = _covered(len(data), found or [])
                    out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum())))
                kept, *counts = zip(*out)
                arrays = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *arrays], names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    names = [F.col(f"`{c}`") for c in columns]
    touched = split_by(docs, segments, True, "_doc").join(segments, "_doc", "left").select(*names, "_segments")
    schema = T.StructType([*touched.schema.fields[:-1], *added])
    whole = split_by(docs, segments, False, "_doc").select(
        *names, F.coalesce("text", F.lit("")).cast("binary").alias("kept"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
    )
    return touched.mapInArrow(run, schema).union(whole)


@F.pandas_udf(T.StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Kept bytes as text; a character that lost some of its bytes goes as a whole."""
    return kept.map(lambda b: b.decode("utf-8", "ignore"), na_action="ignore")
