"""Fill blank departments and subcategories from product names.

Some stores' pages name no category, or only the department. The rows that name both teach a
naive Bayes model which words of a name go with which pair of department and subcategory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import name_key, plain_words

SMOOTHING = 0.1
PAIR = ["cat", "sub"]


def _name_features(name: Column) -> Column:
    """A name's distinct words and pairs of neighbouring words, numbers left out: 'te verde 5 g' has 'te', 'verde', 'te verde'."""
    words = F.filter(F.split(plain_words(name), " "), lambda w: w.rlike(r"^\p{L}{2,}$"))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _learned(known: DataFrame, smoothing: float) -> tuple[DataFrame, DataFrame]:
    """From distinct (name, cat, sub): each pair's ``names`` and ``base`` and ``miss`` scores, and each feature's ``gain`` in a pair.

    A name's score for a pair is ``base``, plus ``miss`` for each of its features, plus the ``gain``
    of those that the pair's names have. So pairs that share no feature with a name need no row.
    """
    features = known.select(*PAIR, F.explode(_name_features(F.col("name"))).alias("feature"))
    counts = features.groupBy("feature", *PAIR).agg(F.count(F.lit(1)).alias("n"))
    size = counts.agg(F.count_distinct("feature")).scalar()
    totals = counts.groupBy(*PAIR).agg(F.sum("n").alias("total"))
    pairs = known.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("names")).join(totals, PAIR, "left")
    miss = F.log(F.lit(smoothing) / (F.coalesce("total", F.lit(0)) + smoothing * F.coalesce(size, F.lit(0)) + smoothing))
    pairs = pairs.select(*PAIR, "names", F.log("names").alias("base"), miss.alias("miss"))
    return pairs, counts.select("feature", *PAIR, F.log((F.col("n") + smoothing) / smoothing).alias("gain"))


def _best_pairs(blank: DataFrame, known: DataFrame, smoothing: float) -> DataFrame:
    """For each (name, cat, sub) with a blank, the likeliest pair that agrees with the value present.

    A present value that no known pair has agrees with every pair.
    """
    pairs, gains = _learned(known, smoothing)
    cats = pairs.groupBy("cat").agg(F.max(F.struct("names", *PAIR)).alias("top_of_cat"))
    subs = pairs.groupBy("sub").agg(F.max(F.struct("names", *PAIR)).alias("top_of_sub"))
    blank = blank.join(cats, "cat", "left").join(subs, "sub", "left")
    # The commonest pair that agrees stands in where no word of the name is known.
    usual = F.coalesce("top_of_cat", "top_of_sub", pairs.agg(F.max(F.struct("names", *PAIR))).scalar())
    wanted_cat, wanted_sub = F.col("top_of_cat.cat"), F.col("top_of_sub.sub")
    names = blank.select("name", *PAIR, usual.alias("usual"), wanted_cat.alias("wanted_cat"), wanted_sub.alias("wanted_sub"),
                         _name_features(F.col("name")).alias("features"))
    shared = names.select("name", *PAIR, "wanted_cat", "wanted_sub", F.size("features").alias("n"), F.explode("features").alias("feature"))
    gains = gains.withColumnsRenamed({"cat": "to_cat", "sub": "to_sub"})
    agrees = F.coalesce(F.col("wanted_cat") == F.col("to_cat"), F.lit(True)) & F.coalesce(F.col("wanted_sub") == F.col("to_sub"), F.lit(True))
    gained = shared.join(gains, "feature").where(agrees).groupBy("name", *PAIR, "to_cat", "to_sub").agg(F.sum("gain").alias("gain"), F.first("n").alias("n"))
    scored = gained.join(pairs.select(F.col("cat").alias("to_cat"), F.col("sub").alias("to_sub"), "base", "miss"), ["to_cat", "to_sub"])
    # Sums of floating-point numbers depend on their order; rounding lets the names settle a tie.
    score = F.round(F.col("base") + F.col("n") * F.col("miss") + F.col("gain"), 6).alias("score")
    best = scored.groupBy("name", *PAIR).agg(F.max(F.struct(score, F.col("to_cat").alias("cat"), F.col("to_sub").alias("sub"))).alias("best"))
    pair = lambda side: F.coalesce(F.col(f"best.{side}"), F.col(f"usual.{side}")).alias(f"to_{side}")
    return names.join(best, ["name", *PAIR], "left").select("name", *PAIR, pair("cat"), pair("sub"))


def fill_categories(shelf_rows: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """The product table with blank (null or empty) ``categoria`` and ``subcategoria`` filled, and ``category_filled``: whether they were.

    Values that are present stay. Rows that agree in name (case and outer white space aside) and
    in the values present get the same result. If no row has both values, blanks become null.
    """
    value = lambda c: F.coalesce(F.col(c), F.lit(""))
    keys = [name_key("nombre").alias("name"), value("categoria").alias("cat"), value("subcategoria").alias("sub")]
    # The model and the join see each name once, however many days it was on the shelf.
    seen = shelf_rows.select(*keys).distinct()
    has_both = (F.col("cat") != "") & (F.col("sub") != "")
    found = _best_pairs(seen.where(~has_both), seen.where(has_both), smoothing)
    keyed = shelf_rows.select("*", F.struct(*keys).alias("_key"))
    found = found.select(F.struct("name", *PAIR).alias("_key"), "to_cat", "to_sub")
    fill = lambda c, to: F.coalesce(F.when(value(c) != "", F.col(c)), F.col(to))
    filled = keyed.join(found, "_key", "left").withColumns({
        "category_filled": (value("categoria") == "") | (value("subcategoria") == ""),
        "categoria": fill("categoria", "to_cat"),
        "subcategoria": fill("subcategoria", "to_sub"),
    })
    return filled.select(*shelf_rows.columns, "category_filled")
