"""Compare offers of the same product between stores that spell its name differently.

Names match when they hold the same numbers and share at least 80% of their three-character
substrings. Only names with a rare substring in common are compared: order any two matching
sets from rare to common, and they meet within their first fifth. So the join's size
follows the number of similar names, not the square of the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import plain_words
from shelfprice.session import materialize

SIMILARITY = 80


def product_name(c: str | Column) -> Column:
    """A name's words in lower case with single spaces, without the SKU that some stores append."""
    return F.regexp_replace(plain_words(c), r"(^| )[0-9]{5,}$", "")


def _substrings(name: Column, size: int = 3) -> Column:
    """The distinct substrings of ``size`` characters."""
    at = F.when(F.length(name) >= size, F.sequence(F.lit(1), F.length(name) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(at, lambda i: F.substr(name, i, F.lit(size))))


def similar_names(names: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (``name``, ``other``) of different names in ``names`` that match, each in both directions."""
    name = F.col("name")
    numbers = F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(name, F.lit(r"(?<![^ ])[0-9]+(?![^ ])"), 0))), " ")
    sets = names.select("name").distinct().select("name", numbers.alias("numbers"), _substrings(name).alias("parts"))
    sets = materialize(sets, "name-parts")
    each = sets.select("name", "numbers", F.size("parts").alias("n"), F.explode("parts").alias("part"))
    # How often a substring occurs among names with the same numbers, as only those are compared.
    common = each.groupBy("numbers", "part").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    shared = each.join(common, ["numbers", "part"])
    # Substrings of one name only can't be shared. They come first in the order and use up its places.
    ranked = shared.groupBy("name", "numbers", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "part"))).alias("parts"))
    places = F.col("n") - F.ceil(F.col("n") * similarity / 100) + 1 - (F.col("n") - F.size("parts"))
    rare = ranked.where(places > 0).select("name", "numbers", "n", F.explode(F.slice("parts", 1, places.cast("int"))).alias("p"))
    rare = materialize(rare.select("name", "numbers", "n", "p.part"), "rare-parts")
    others = rare.select("numbers", "part", F.col("name").alias("other"), F.col("n").alias("m"))
    # Sets whose sizes differ by more than a fifth can't match.
    near = (F.col("name") < F.col("other")) & (100 * F.least("n", "m") >= similarity * F.greatest("n", "m"))
    met = rare.join(others, ["numbers", "part"]).where(near).select("name", "other").distinct()
    a, b = _substrings(F.col("name")), _substrings(F.col("other"))
    both = met.select("name", "other", F.size(F.array_intersect(a, b)).alias("both"), (F.size(a) + F.size(b)).alias("sum"))
    matching = both.where(100 * F.col("both") >= similarity * (F.col("sum") - F.col("both"))).select("name", "other")
    matching = materialize(matching, "similar-names")
    return matching.union(matching.select("other", "name"))


def cheaper_elsewhere(catalog: DataFrame) -> DataFrame:
    """For each product the cheapest offer of the same product in another store, dearer ones included.

    ``catalog`` holds the rows on the shelf now. Each name's two cheapest stores are enough:
    a product takes the first that is not its own. Rows without store, price or name take no part.
    """
    rows = catalog.where(F.col("tienda").isNotNull() & (F.col("precio") > 0))
    rows = rows.select("id", "tienda", product_name("nombre").alias("name"), F.col("precio").cast("double").alias("precio")).where("name <> ''")
    rows = materialize(rows, "products-on-shelf")
    offers = rows.groupBy("name", "tienda").agg(F.min(F.struct("precio", "id")).alias("o"))
    offers = offers.select("name", F.struct("o.precio", "o.id", "tienda", "name").alias("offer"))
    other = similar_names(rows).join(offers.withColumnRenamed("name", "other"), "other").select("name", "offer")
    stores = offers.union(other).groupBy("name", F.col("offer.tienda").alias("_store")).agg(F.min("offer").alias("offer"))
    first = stores.groupBy("name").agg(F.min("offer").alias("first"))
    second = stores.join(first, "name").where("_store <> first.tienda").groupBy("name").agg(F.min("offer").alias("second"))
    best = F.when(F.col("first.tienda") != F.col("tienda"), F.col("first")).otherwise(F.col("second")).alias("best")
    found = rows.join(first.join(second, "name"), "name").select("id", "tienda", "name", "precio", best)
    return found.select(
        "id", "tienda", "name", "precio",
        F.col("best.id").alias("best_id"), F.col("best.tienda").alias("best_tienda"), F.col("best.name").alias("best_name"),
        F.col("best.precio").alias("best_price"), ((F.col("precio") - F.col("best.precio")) / F.col("precio") * 100).alias("saving_pct"),
    )
