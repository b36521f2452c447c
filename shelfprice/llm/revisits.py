"""Resolve not-modified revisits of a web archive to the full responses they stand for.

A revisit record says that a page had not changed, and holds no content. It
resolves to the latest earlier full response of the same canonical URL, provided
that the validators agree. Its own headers then update those of that response,
except the ones that describe the stored content.

Records lie on a time line cut into 256 slices of about equal size. The as-of
search runs within each slice of a URL and then over one row per slice, so a URL
with a large share of all records is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICES = 256
# Headers that describe the stored content or a single connection; a 304 response must not change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment; an empty path is ``/``."""
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)([^#]*)(#.*)?$"
    scheme, host, rest = (F.regexp_extract(url, parts, k) for k in (1, 2, 3))
    scheme, host = F.lower(scheme), F.lower(host)
    host = F.when(scheme == "http://", F.regexp_replace(host, r":(80)?$", "")).when(scheme == "https://", F.regexp_replace(host, r":(443)?$", "")).otherwise(host)
    rest = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(url.rlike(parts), F.concat(scheme, host, rest)).otherwise(url)


def header(headers: Column, name: str) -> Column:
    """The value of a header by its lower-case name, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those that the fresh response may change taken from it."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url`` (canonical), ``resolved_id``, ``outcome`` and the merged ``headers``.

    ``records`` has ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``,
    ``status`` and ``headers`` (array of ``name``, ``value``). Full responses are
    records of type ``response`` with status 200; ``revisit`` records of any
    status are resolved. Content stays where it is: ``resolved_id`` names the
    record that holds it.

    ``outcome`` is ``resolved``; ``changed`` where an entity tag (compared weakly)
    or else a modification date of both records differs; or ``missing`` without an
    earlier response. Only resolved rows have an id and merged headers. A response
    of the same time counts as earlier if its id is smaller. Without a URL or a
    time a revisit is missing its response. Null headers count as none; repeated
    revisits are resolved each; other columns are ignored.
    """
    nothing = F.array().cast("array<struct<name:string,value:string>>")
    r = records.where("warc_type in ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("target_uri")).alias("url"), F.col("warc_date").alias("date"),
        (F.col("warc_type") == "revisit").alias("revisit"),
        ((F.col("warc_type") == "response") & (F.col("status") == 200) & F.col("warc_date").isNotNull()).alias("full"),
        F.coalesce("headers", nothing).alias("headers"),
    ).where("revisit or full")
    seconds = F.unix_seconds(F.col("date").cast("timestamp"))
    bounds = r.agg(F.percentile_approx(seconds, F.array(*(F.lit(k / SLICES) for k in range(1, SLICES))), 10000)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<bigint>")
    r = r.withColumn("slice", F.size(F.filter(bounds, lambda b: b <= seconds)))

    response = F.when(F.col("full"), F.struct("date", "record_id", "headers"))
    earlier = Window.partitionBy("url", "slice").orderBy("date", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("near", F.last(response, ignorenulls=True).over(earlier))
    # One row per URL and slice leads from each slice to the latest response of those before it.
    latest = r.groupBy("url", "slice").agg(
        F.max_by(response, F.when(F.col("full"), F.struct("date", "record_id"))).alias("latest"), F.bool_or("revisit").alias("asked")
    )
    slices = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = latest.withColumn("latest", F.last("latest", ignorenulls=True).over(slices)).where("asked")
    before = before.select(F.col("url").alias("of"), F.col("slice").alias("at"), "latest")
    open_ = r.where("revisit").join(before, (F.col("url") == F.col("of")) & (F.col("slice") == F.col("at")), "left")
    found = F.when(F.col("date").isNotNull(), F.coalesce("near", "latest"))
    open_ = open_.withColumn("found", found)

    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = [weak(header(F.col(c), "etag")) for c in ("headers", "found.headers")]
    dates = [header(F.col(c), "last-modified") for c in ("headers", "found.headers")]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    resolved = lambda c: F.when(F.col("outcome") == "resolved", c)
    return open_.withColumn("outcome", outcome).select(
        "record_id", "url", resolved(F.col("found.record_id")).alias("resolved_id"), "outcome",
        resolved(merged_headers(F.col("found.headers"), F.col("headers"))).alias("headers"),
    )
