"""Find stretches of words that repeat with a fixed period, and collapse each to one turn.

A run is a stretch of at least four periods that can't be extended. Runs of short
periods come from comparing every word with the one a few places further on.
Longer periods are searched at scales 8, 16, 32 and so on. At each scale a hash of
the next words selects positions, and whether a position is selected depends only on
the words around it. So a run selects the same positions in every period. Where
neighbouring selected positions have equal surroundings, their distance is proposed as a
period and then extended as far as the words allow. Stretches of much shorter
periods would select nearly every position; they are known by then and left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.llm.text_arrays import BASE, mix, powers, range_hash, text_slices, word_hashes, word_spans

LEAST_WORDS = 6
TURNS = 4
FIRST_SCALE = 8
SLICE_BYTES = 1 << 20


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last position of every unbroken stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(onward[:n], up_to[width - 1 : width - 1 + n])


def _common(running: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on (or before them), at most ``room``, by binary search on hashes."""
    agreed = np.zeros(len(a), dtype=np.int64)
    step = 1 << max(int(room.max(initial=0)).bit_length() - 1, 0)
    while step:
        at = np.flatnonzero(agreed + step <= room)
        x, y = (a[at] - agreed[at] - step, b[at] - agreed[at] - step) if back else (a[at] + agreed[at], b[at] + agreed[at])
        agreed[at[range_hash(running, x, x + step) == range_hash(running, y, y + step)]] += step
        step >>= 1
    return agreed


def _at_scale(words: np.ndarray, running: np.ndarray, scale: int, periodic: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Start, length and period of runs whose period is at least ``scale`` and less than twice that.

    ``periodic`` holds starts and ends of stretches whose period is at most a quarter of the scale.
    """
    n = len(words) - 2 * scale + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    at = np.arange(len(words) - scale + 1)
    names = range_hash(running, at, at + scale)
    low, high = periodic
    inside = high - low >= scale
    change = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(change, low[inside], 1)
    np.add.at(change, high[inside] - scale + 1, -1)
    none = np.iinfo(np.uint64).max
    names[np.cumsum(change[:-1]) > 0] = none
    least = _sliding_min(names, scale + 1)[:n]
    chosen = np.flatnonzero((least != none) & ((names[:n] == least) | (names[scale : scale + n] == least)))
    around = range_hash(running, chosen, chosen + 2 * scale)
    order = np.argsort(around, kind="stable")
    first, second = chosen[order[:-1]], chosen[order[1:]]
    period = second - first
    equal = (around[order[:-1]] == around[order[1:]]) & (period >= scale) & (period < 2 * scale)
    first, second, period = first[equal], second[equal], period[equal]
    before = _common(running, first, second, first, True)
    after = _common(running, first, second, len(words) - second, False)
    return first - before, before + after + period, period


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, in order of start.

    ``words`` are hashes. Texts are laid end to end with a word between them that
    occurs nowhere else, so no run crosses from one to the next. ``longest`` is the
    number of words in the longest text.
    """
    found = []
    for period in range(1, min(FIRST_SCALE, longest // TURNS + 1)):
        low, high = _stretches(words[period:] == words[:-period])
        long = high - low + period >= max(LEAST_WORDS, TURNS * period)
        found.append((low[long], (high - low)[long] + period, np.full(int(long.sum()), period)))
    scale = FIRST_SCALE
    if TURNS * scale <= longest:
        running = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers(len(words) + 1)[0][: len(words)], out=running[1:])
    while TURNS * scale <= longest:
        start, length, period = (np.concatenate(c) for c in zip(*found))
        short = 4 * period <= scale
        found.append(_at_scale(words, running, scale, (start[short], (start + length)[short])))
        scale *= 2
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    start, length, period = (np.concatenate(c) for c in zip(*found))
    long = length >= np.maximum(LEAST_WORDS, TURNS * period)
    start, length, period = start[long], length[long], period[long]
    # The same stretch may also have been found with a multiple of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all words, each followed by one space."""
    lengths = ends - starts + 1
    out_ends = np.cumsum(lengths)
    source = np.repeat(starts - (out_ends - lengths), lengths)
    source += np.arange(len(source))
    out = data[np.minimum(source, len(data) - 1)]
    out[out_ends - 1] = 0x20
    return out


def _collapse(column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, batch.schema.names[column], SLICE_BYTES):
                yield _collapsed_slice(rows, data, offsets)

    return run


def _collapsed_slice(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    starts, ends, first = word_spans(data, offsets)
    texts = len(offsets) - 1
    count = np.diff(first)
    text = np.repeat(np.arange(texts), count)
    # Between two texts goes a word of its own, named by the text's number.
    words = mix(np.arange(len(starts) + texts, dtype=np.uint64) * BASE + np.uint64(1))
    words[np.arange(len(starts)) + text] = word_hashes(data, starts, ends)
    start, length, period = find_runs(words, int(count.max(initial=0)))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = (np.cumsum(change[:-1]) == 0)[np.arange(len(starts)) + text]
    owner = np.searchsorted(first + np.arange(texts + 1), start, "right") - 1

    joined = _joined(data, starts[keep], ends[keep]) if keep.any() else data[:0]
    kept_bytes = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum((ends - starts + 1) * keep, out=kept_bytes[1:])
    at = kept_bytes[first]
    # Each text's last space goes.
    full = np.diff(at) > 0
    stays = np.ones(len(joined), dtype=bool)
    stays[at[1:][full] - 1] = False
    text_ends = at - np.concatenate([[0], np.cumsum(full)])
    collapsed = pa.LargeStringArray.from_buffers(texts, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(joined[stays])).cast(pa.string())

    inside = start - (first + np.arange(texts + 1))[owner]
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (inside, length, period)], names=["start", "length", "period"])
    per_text = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))]).astype(np.int32)
    arrays = [*rows.columns, pa.array(count.astype(np.int64)), pa.ListArray.from_arrays(pa.array(per_text), runs), collapsed]
    return pa.RecordBatch.from_arrays(arrays, names=[*rows.schema.names, "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every document.

    Words are separated by spaces, tabs and line breaks. ``runs`` lists every stretch
    of words that repeats with a smallest period q over at least 4 * q and at least six
    words, as long as it goes: its ``start`` (a word number from 0), ``length`` and
    ``period``, by start. In ``collapsed`` each run keeps its first period only, and words
    are joined by one space.

    Texts are handled whole. A null or empty text has no words, no runs and an empty
    ``collapsed``. Repeated rows get equal results. Input columns named like the
    added ones are replaced; others pass through. An empty table gives no rows.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    run = T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "length", "period")])
    added = [("n_words", T.LongType()), ("runs", T.ArrayType(run)), ("collapsed", T.StringType())]
    schema = T.StructType([*docs.schema.fields, *(T.StructField(*field) for field in added)])
    return docs.mapInArrow(_collapse(docs.columns.index("text")), schema)


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: number of runs, its longest run, and digests of the runs and the collapsed text.

    Among runs of equal length the first counts, then the one of smaller period. Without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(listed, "").alias("listed"), "collapsed")
    return found.select(
        "doc_id", "n_runs",
        F.col("best.start").cast("long").alias("start"), F.col("best.length").cast("long").alias("length"), F.col("best.period").cast("long").alias("period"),
        F.expr("1000L * best.length div best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
