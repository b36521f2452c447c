"""Accept or block URLs: host and path rules first, then a character language-model ratio.

URLs that a rule decides teach two character models, one of accepted and one of
blocked URLs. Every other URL is scored by the difference of its two log
likelihoods per character, and blocked below a threshold set on rule-decided
URLs that the models did not learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Characters fold to the codes 0 to 30: anything else 0, a-z 1-26, digits 27, then '.', '/' and '-'.
FOLD_FROM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789./-`{|}~"
FOLD_TO = "abcdefghijklmnopqrstuvwxyz{{{{{{{{{{|}~_____"
SYMBOLS = 31
UPPER, LOWER = FOLD_FROM[:26], FOLD_TO[:26]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://`` or for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain, with a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def codes(url: Column) -> Column:
    """The URL's characters as folded codes."""
    folded = F.regexp_replace(F.translate(url, FOLD_FROM, FOLD_TO), "[^a-z{|}~]", "`")
    return F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.ascii(c) - 96)


def grams(url: Column) -> Column:
    """Each character with the two before it, as one number; the text starts after two characters of code 0."""
    chars = codes(url)
    before = lambda n: F.slice(F.concat(F.array_repeat(F.lit(0), n), chars), F.lit(1), F.size(chars))
    pairs = F.zip_with(before(1), chars, lambda b, c: b * SYMBOLS + c)
    return F.zip_with(before(2), pairs, lambda a, bc: a * SYMBOLS**2 + bc)


def fit_ratio(labelled: DataFrame, smoothing: float = 4.0) -> str | None:
    """Log ratio of accepted to blocked probability for each of the 31**3 grams, as comma-separated text.

    A character's probability after a context mixes its count there with its
    probability after the shorter context, weighted as ``smoothing`` more
    characters; the shortest context mixes with equal probabilities. None if one
    of the classes has no characters.
    """
    spark = labelled.sparkSession
    counts = labelled.select("accepted", F.explode(grams(F.col("url"))).alias("gram")).groupBy("accepted", "gram").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.range(2 * SYMBOLS**3).select((F.col("id") % 2 == 1).alias("accepted"), F.floor(F.col("id") / 2).cast("int").alias("gram"))
    p: Column = F.lit(1.0 / SYMBOLS)
    table = cells.join(counts, ["accepted", "gram"], "left").fillna(0, "n")
    for length in (1, 2, 3):
        tail, context = F.col("gram") % SYMBOLS**length, F.floor(F.col("gram") % SYMBOLS**length / SYMBOLS)
        seen = F.sum("n").over(Window.partitionBy("accepted", F.lit(length), tail))
        total = F.sum("n").over(Window.partitionBy("accepted", F.lit(length), context))
        table = table.withColumn("p", (seen + smoothing * p) / (total + smoothing))
        p = F.col("p")
    ratio = table.groupBy("gram").agg(
        (F.log(F.max(F.when(F.col("accepted"), p))) - F.log(F.max(F.when(~F.col("accepted"), p)))).alias("ratio"),
        F.sum(F.when(F.col("accepted"), F.col("n"))).alias("yes"), F.sum(F.when(~F.col("accepted"), F.col("n"))).alias("no"),
    )
    rows = ratio.orderBy("gram").collect()
    if not sum(r.yes for r in rows) or not sum(r.no for r in rows):
        return None
    return ",".join(f"{r.ratio:.4f}" for r in rows)


def ratio_score(url: Column, model: str) -> Column:
    """Mean log ratio per character; null for an empty URL."""
    values = F.split(F.lit(model), ",").cast("array<double>")
    found = F.transform(grams(url), lambda g: F.get(values, g))
    return F.aggregate(found, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(found), F.lit(0))


def filter_urls(pages: DataFrame, rules: dict[str, bool], wrongly_blocked: float = 0.05) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and ``score``.

    ``rules`` maps ``host/path`` to whether it is accepted. Of the rule-decided
    URLs, three quarters (by checksum) fit the models; the rest set the threshold
    so that ``wrongly_blocked`` of the accepted ones fall below it. Where rules
    accept nothing or block nothing there is no model, and the other URLs are
    allowed. So is a null or empty URL, which has no score.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.col("rule").isin([r for r, accepted in rules.items() if accepted])
    labelled = parsed.where(F.col("rule").isNotNull()).select("url", ruled.alias("accepted"))
    held_out = F.crc32(F.col("url").cast("binary")) % 4 == 0
    model = fit_ratio(labelled.where(~held_out))
    score, low = F.lit(None).cast("double"), None
    if model:
        score = ratio_score(F.col("url"), model)
        low = labelled.where(held_out & F.col("accepted")).agg(F.percentile_approx(score, wrongly_blocked, 10000)).first()[0]
    passed = F.when(F.col("rule").isNotNull(), ruled).otherwise(F.coalesce(F.col("score") >= F.lit(low).cast("double"), F.lit(True)))
    return parsed.withColumn("score", score).select(
        "page_id", "host", "path", "rule", F.when(passed, "allow").otherwise("block").alias("verdict"), "score"
    )
