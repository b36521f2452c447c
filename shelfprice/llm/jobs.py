"""One function per job over stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one ``<table>.parquet`` for each table.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import byte_bpe, mixing, neighbours, perplexity, quality, repeats, sharding, shingle_join, url_filter
from shelfprice.session import materialize
from shelfprice.sources.tables import read_table

URL_RULES = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def learn_quality(spark: SparkSession, data_dir: str, docs: DataFrame, sample_rows: int = 5000) -> np.ndarray:
    """A quality model from the ``labels`` table: rows labelled good are trusted, all labelled rows serve as unlabelled text.

    A quarter of the documents, by checksum of the id, is held out. At most
    ``sample_rows`` labelled rows are used, those with the lowest id hash.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", (F.col("quality") == 1).alias("good"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most sample_rows rows of two columns.
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "quality-sample")
    return quality.fit_quality(texts.where("good"), texts, sample_rows)


def held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, learn_quality(spark, data_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept: base rules, then its language's perplexity band."""
    return perplexity.perplexity_filter(read_table(spark, data_dir, "documents"))


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    """The multilingual byte-level vocabulary in ``tokenizer_dir`` (by default the folder ``TOKENIZER_DIR`` names)."""
    return byte_bpe.ByteBpe.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    bpe = load_vocabulary(tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), bpe)
    return byte_bpe.decode(encoded, bpe).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL: by host and path rules, else by the character language-model ratio."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that follows the sources' target weights at any length."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes over all documents."""
    shards = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth row of ``embeddings``."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return shingle_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that also occur elsewhere."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
