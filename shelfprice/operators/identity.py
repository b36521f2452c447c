"""A product key that doesn't collide.

The name-derived ``product_id`` is truncated, so different products share one and their price
histories mix. The key is the SKU where the row, or another row of the same product, states it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import plain_words
from shelfprice.operators.extract import percent_decode


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def with_product_key(shelf_rows: DataFrame) -> DataFrame:
    """All rows and columns plus ``product_key`` (replaced, if there), the first of these that exists.

    The SKU in the row's URL; a number of 5 or more digits that ends its name; the SKU of the
    URLs that spell the same name, if they agree on one; the name itself, in lower case and
    without punctuation. Null if the name has no letter or digit either.
    """
    url_sku = _filled(F.regexp_extract("url", r"-(\d+)/p$", 1))
    slug = F.regexp_extract("url", r"/([^/]+)-\d+/p$", 1)
    # Few rows: one for each distinct URL, then one for each name that URLs spell.
    urls = shelf_rows.select("url").distinct().select(plain_words(percent_decode(slug)).alias("_spelled"), url_sku.alias("sku"))
    spelled = urls.where("_spelled != '' and sku is not null").groupBy("_spelled").agg(F.min("sku").alias("_sku"), F.max("sku").alias("_other"))
    spelled = spelled.where("_sku = _other").drop("_other")

    name = plain_words("nombre")
    stated = shelf_rows.withColumn("product_key", F.coalesce(url_sku, _filled(F.regexp_extract(name, r"(?:^| )([0-9]{5,})$", 1))))
    # Only rows that state no number themselves have to meet the names that URLs spell.
    silent = stated.where("product_key is null").join(spelled, name == F.col("_spelled"), "left")
    silent = silent.withColumn("product_key", F.coalesce("_sku", _filled(name))).drop("_spelled", "_sku")
    return stated.where("product_key is not null").union(silent)
