"""Byte-level BPE: whole texts to token ids and back to the exact bytes.

Text is cut into pre-tokens by a pattern. A minimal perfect hash over the
vocabulary settles each pre-token that is itself a token; the others are merged
from single bytes, lowest rank first, with a heap over linked bytes. Each task
does this once per distinct pre-token and then joins the ids of each text.

The vocabulary file is read where the job is planned and sent to the tasks: it
holds some ten thousands of tokens, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfprice.llm.text_arrays import mix, range_hash, running_hash, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_HELD = 600_000


def _hashes(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys])
    running = running_hash(np.frombuffer(b"".join(keys), dtype=np.uint8))
    return range_hash(running, np.concatenate([[0], ends[:-1]]), ends)


class PerfectHash:
    """A minimal perfect hash: ``n`` keys to the slots 0 to ``n`` - 1, one each.

    Keys fall into small buckets. Each bucket stores the first seed that sends
    all its keys to free slots; a bucket of one key stores a free slot itself.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = _hashes(keys)
        self.seeds = np.zeros(max(1, self.n), dtype=np.int64)
        bucket_of = (hashes % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(bucket_of, kind="stable")
        starts = np.searchsorted(bucket_of[order], np.arange(len(self.seeds) + 1))
        sizes = np.diff(starts)
        used = np.zeros(self.n, dtype=bool)
        self.slots = np.zeros(self.n, dtype=np.int64)
        for size in range(int(sizes.max(initial=0)), 1, -1):
            buckets, seed = np.flatnonzero(sizes == size), 0
            while len(buckets):  # all buckets of one size try the same seed at once
                members = order[starts[buckets][:, None] + np.arange(size)]
                at = self._slot(hashes[members], seed)
                first = np.zeros(at.size, dtype=bool)
                first[np.unique(at, return_index=True)[1]] = True
                placed = (first.reshape(at.shape) & ~used[at]).all(axis=1)
                self.seeds[buckets[placed]] = seed
                self.slots[members[placed]] = at[placed]
                used[at[placed]] = True
                buckets, seed = buckets[~placed], seed + 1
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~used)
        self.seeds[single] = -1 - free
        self.slots[order[starts[single]]] = free

    def _slot(self, hashes: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
        return (mix(hashes + np.asarray(seed).astype(np.uint64)) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        """The slot each key has if it is one of the set; some slot otherwise."""
        hashes = _hashes(keys)
        seeds = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._slot(hashes, np.maximum(seeds, 0)))


class ByteBpe:
    """A vocabulary of byte strings with their ranks (the token ids) and the pre-token pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        tokens = list(ranks)
        self.hash = PerfectHash(tokens)
        self.by_slot: list[bytes] = [b""] * len(tokens)
        for token, slot in zip(tokens, self.hash.slots.tolist()):
            self.by_slot[slot] = token

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: one token in base64 and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}, pattern)

    def tables(self) -> dict:
        """Everything the tasks need as plain arrays, lists and dicts, which workers can read without this package."""
        self.tokens, self.pairs, self.bytes_ranks
        return {**vars(self), "hash": vars(self.hash)}

    @classmethod
    def from_tables(cls, tables: dict) -> ByteBpe:
        self, self_hash = cls.__new__(cls), PerfectHash.__new__(PerfectHash)
        vars(self_hash).update(tables["hash"])
        vars(self).update(tables, hash=self_hash)
        return self

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def pairs(self) -> dict[int, int]:
        """For each two tokens whose bytes join to a third: its rank, under both ranks packed in one integer."""
        get = self.ranks.get
        return {
            left << 32 | right: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None
        }

    @cached_property
    def bytes_ranks(self) -> list[int]:
        return [self.ranks[bytes([b])] for b in range(256)]

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals, until none can merge.

        The parts are linked by position. The heap holds ``rank << 32 | position`` of
        each pair that can merge; an entry is out of date once ``best`` at its position
        has changed.
        """
        pairs = self.pairs.get
        ids = [*map(self.bytes_ranks.__getitem__, piece), 0]
        n = len(piece)
        best = [pairs(ids[i] << 32 | ids[i + 1], -1) for i in range(n - 1)]
        heap = [rank << 32 | i for i, rank in enumerate(best) if rank >= 0]
        if not heap:
            return ids[:n]
        best.append(-1)
        heapq.heapify(heap)
        push, pop = heapq.heappush, heapq.heappop
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while heap:
            entry = pop(heap)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            if best[left] != rank:
                continue
            gone = after[left]
            after[left] = right = after[gone]
            before[right] = left
            ids[left], ids[gone], best[gone] = rank, -1, -1
            if right < n:
                best[left] = new = pairs(rank << 32 | ids[right], -1)
                if new >= 0:
                    push(heap, new << 32 | left)
            else:
                best[left] = -1
            if left:
                start = before[left]
                best[start] = new = pairs(ids[start] << 32 | rank, -1)
                if new >= 0:
                    push(heap, new << 32 | start)
        return [i for i in ids[:n] if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each pre-token as little-endian 32-bit integers."""
        if not pieces:
            return []
        keys = [piece.encode("utf-8") for piece in pieces]
        out = []
        for key, slot in zip(keys, self.hash(keys).tolist()):
            ids = [self.ranks[key]] if self.by_slot[slot] == key else self.merge(key)
            out.append(pack(f"<{len(ids)}I", *ids))
        return out


def encode(docs: DataFrame, bpe: ByteBpe, column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Replace the text column by its token ids: little-endian unsigned 32-bit integers in one binary value.

    Null and empty texts have no ids. All other columns stay as they are; one
    named like ``ids_column`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(bpe.tables())
    docs = docs.drop(*{ids_column} - {column})
    kept = [f for f in docs.schema.fields if f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_tables(held.value)
        split = regex.compile(bpe.pattern).findall
        known: dict[str, bytes] = {}
        for batch in batches:
            for rows, _, _ in text_slices(batch, column):
                texts = [split(text or "") for text in rows.column(rows.schema.get_field_index(column)).to_pylist()]
                if len(known) > PIECES_HELD:
                    known.clear()
                new = list({piece for text in texts for piece in text} - known.keys())
                known.update(zip(new, bpe.encode_pieces(new)))
                ids = pa.array([b"".join(map(known.__getitem__, text)) for text in texts], pa.binary())
                yield _with(rows, column, ids, ids_column)

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(ids_column, T.BinaryType())]))


def decode(docs: DataFrame, bpe: ByteBpe, ids_column: str = "token_ids", column: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; a null id list gives no bytes."""
    held = docs.sparkSession.sparkContext.broadcast(bpe.tables())
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = held.value["tokens"].__getitem__
        for batch in batches:
            at = batch.schema.get_field_index(ids_column)
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in rows.column(at).to_pylist()]
                yield _with(rows, None, pa.array(texts, pa.binary()), column)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.BinaryType())]))


def _with(rows: pa.RecordBatch, dropped: str | None, values: pa.Array, name: str) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(rows.schema.names) if n != dropped]
    return pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), values], names=[*(rows.schema.names[i] for i in kept), name])
