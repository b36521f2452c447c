"""Write one whole document per row to an exact path (snapshot envelopes, the category list).

Spark's file writers choose their own file names, while these documents have
fixed names that readers look up. Each task writes its rows' documents with
``pyarrow.fs`` (local, HDFS or object stores), first to a temporary name and
then moved over the final path, so a rerun or a retried task simply replaces
the file.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfprice.session import file_system, small_batches


@contextmanager
def _file(path: str, root: str) -> Iterator[BinaryIO]:
    """A stream to a temporary file that replaces ``path`` once all is written; ``root`` is the file system of paths that name none."""
    from pyarrow import fs

    path = path if "://" in path else root + path
    filesystem, target = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    parent, name = target.rsplit("/", 1)
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as stream:
        yield stream
    filesystem.move(tmp, target)


def _writer(root: str):
    """Writes each row's ``body``, straight from the batch, as bodies can fill much of a worker's memory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body")):
                data = body.as_buffer()
                with _file(path, root) as stream:
                    stream.write(data)
                sizes.append(data.size)
            yield batch.drop_columns(["body"]).append_column("n_bytes", pa.array(sizes, pa.int64()))

    return write


def _list_writer(root: str):
    """Writes runs of rows with the same ``path`` as one document: ``opening``, the ``item`` of each, and what closes them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = held = stream = first = None
        size = 0

        def finish() -> pa.RecordBatch:
            end = stream.write(b"]}")
            held.__exit__(None, None, None)
            return first.append_column("n_bytes", pa.array([size + end], pa.int64()))

        for batch in batches:
            paths = batch.column("path").to_pylist()
            edges = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
            for low, high in zip(edges[:-1], edges[1:]):
                if low == high:
                    continue
                opening = ","
                if paths[low] != path:
                    if held:
                        yield finish()
                    path, size, opening = paths[low], 0, batch.column("opening")[low].as_py()
                    first = batch.slice(low, 1).drop_columns(["opening", "item"])
                    held = _file(path, root)
                    stream = held.__enter__()
                size += stream.write((opening + ",".join(batch.column("item").slice(low, high - low).to_pylist())).encode("utf-8"))
        if held:
            yield finish()

    return write


def default_root(spark: SparkSession) -> str:
    """The cluster's default file system as a URI without a path; empty where that is the local one."""
    root = file_system(spark, "/")[0].getUri().toString()
    return "" if root.startswith("file:") else root.rstrip("/")


def _write(docs: DataFrame, writer: Callable, parts: tuple[str, ...], manifest_dir: str) -> DataFrame:
    kept = [f for f in docs.schema.fields if f.name not in parts]
    schema = T.StructType(kept + [T.StructField("n_bytes", T.LongType())])
    manifest = f"{manifest_dir.rstrip('/')}/{uuid.uuid4().hex}"
    with small_batches(docs.sparkSession):
        docs.mapInArrow(writer(default_root(docs.sparkSession)), schema).write.mode("errorifexists").parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def write_documents(docs: DataFrame, manifest_dir: str) -> DataFrame:
    """Write every row's ``body`` to its ``path`` and return the manifest of written files.

    The manifest (all other columns of ``docs`` plus ``n_bytes``) is itself
    written as Parquet in a new folder under ``manifest_dir``; that write runs
    the job once, and the returned DataFrame reads it back. A document
    replaces an earlier file of the same name, which is the point of the
    write; nothing else is removed.
    """
    return _write(docs, _writer, ("body",), manifest_dir)


def write_lists(items: DataFrame, manifest_dir: str) -> DataFrame:
    """Write JSON objects that end in a long list, item by item, so that none has to fit in memory.

    Rows of one ``path`` lie next to each other in one partition, in the order of the list. ``opening``
    is the text before the first ``item``. The manifest has one row per document, otherwise
    as for ``write_documents``.
    """
    return _write(items, _list_writer, ("opening", "item"), manifest_dir)


# Functions of this module run in Python workers (mapInArrow). Pickling the
# module by value lets workers run them even where the package is not
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
