"""Documents written to exact paths, and how many of them a Python worker holds."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from shelfprice.session import BATCH_BYTES, materialize
from shelfprice.sources import documents


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])


def test_workers_get_few_long_texts_at_once(spark):
    texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    sizes = materialize(texts.mapInArrow(batch_sizes, "n long"), "sizes").agg(F.max("n")).first()[0]
    assert sizes < BATCH_BYTES + 2_000_000


def test_large_documents_reach_the_writer_one_by_one(spark, tmp_path):
    def sizes(root):
        def write(batches):
            for batch in batches:
                yield batch.drop_columns(["body"]).append_column("n_bytes", pa.array([batch.nbytes] * batch.num_rows))
        return write

    size = BATCH_BYTES + 1
    docs = spark.range(0, 6, 1, 1).select(F.concat(F.lit(f"{tmp_path}/"), "id").alias("path"), F.repeat(F.lit("x"), size).alias("body"))
    assert documents._write(docs, sizes, ("body",), f"{tmp_path}/seen").agg(F.max("n_bytes")).first()[0] < 2 * size
    assert {r.n_bytes for r in documents.write_documents(docs, f"{tmp_path}/manifest").collect()} == {size}
    assert (tmp_path / "5").read_text() == "x" * size


def test_a_list_longer_than_a_batch_is_one_document(spark, tmp_path):
    # Made-up lists: one of 12 MB between two of a single item.
    lengths = {"a": 1, "b": 1200, "c": 1}
    rows = [(f"{tmp_path}/{name}.json", name, i) for name, n in lengths.items() for i in range(n)]
    items = spark.createDataFrame(rows, "path string, name string, i int").coalesce(1).select(
        "path", "name", F.concat(F.lit('{"of":"'), "name", F.lit('","list":[')).alias("opening"),
        F.to_json(F.struct("i", F.repeat(F.lit("é"), 5000).alias("text"))).alias("item"),
    )
    written = {r.name: r for r in documents.write_lists(items.sortWithinPartitions("path", "i"), f"{tmp_path}/manifest").collect()}
    assert written.keys() == lengths.keys()
    for name, n in lengths.items():
        data = (tmp_path / f"{name}.json").read_bytes()
        found = json.loads(data)
        assert found["of"] == name and [x["i"] for x in found["list"]] == list(range(n))
        assert written[name].n_bytes == len(data)
