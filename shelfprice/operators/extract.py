"""Extraction jobs over fetched documents (sitemaps, product pages, listing pages, category lookups).

Refresh runs store what they fetched in a ``responses`` table (seq, run_id,
store, url, status, body, fetched_at, category, subcategory); these jobs turn
it into locations, a fetch frontier and price observations. Product pages are
flat enough for regular expressions over ``<script>`` and ``<img>`` tags, so
they are parsed JVM-side with built-in functions. Listing pages nest their
product cards, so cards are cut out by a small stdlib HTML walker in
``mapInPandas``; prices, ids and filters are built-in expressions again.
Responses whose status is not 200 yield nothing.
"""

from __future__ import annotations

import json
import sys

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.entities import name2codepoint

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.functions.text import (
    listing_product_id,
    product_id_from_name,
    strip_unicode,
    title_words,
)
from shelfprice.sources.tables import spread


@dataclass(frozen=True)
class SiteProfile:
    """Markup names of the shop's pages; the defaults are those of the pages in our tables."""

    cdn_marker: str = "cdnprod"
    main_image_class: str = "vtex-store-components-3-x-productImageTag--main"
    image_class_part: str = "productImageTag"
    gallery_item_class: str = "tiendaio-search-result-0-x-galleryItem"
    card_name_class: str = "vtex-product-summary-2-x-productBrand vtex-product-summary-2-x-brandName t-body"
    card_price_class: str = "tiendaio-store-5-x-sellingPriceValue"
    detail_image_test_id: str = "product-image"


DEFAULT_PROFILE = SiteProfile()

SITEMAP_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/sitemap/product-\d+\.xml(?:[?#].*)?$"
PRICE_PATTERN = r'"Price"\s*:\s*(\d+\.?\d*)'
# The inside of a tag: a '>' within a quoted value doesn't end it.
_INSIDE = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
SCRIPT_PATTERN = rf"(?is)<script\b{_INSIDE}>(.*?)</script\s*>"
TITLE_PATTERN = rf"(?is)<title\b{_INSIDE}>(.*?)</title\s*>"
# Read in document order, so a tag inside a comment or a script is not taken for one of the page.
MARKUP_PATTERN = rf"(?is)<!--.*?-->|<script\b{_INSIDE}>.*?</script\s*>|<title\b{_INSIDE}>.*?</title\s*>|<img\b{_INSIDE}>"
ATTRIBUTE_PATTERN = r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?"""
ENTITY_PATTERN = r"^(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"
PRODUCT_CAP = 2000


# --- shared pieces -----------------------------------------------------------


def ok_pages(responses: DataFrame) -> DataFrame:
    """Status-200 product pages (url ending in '/p'), spread over the cores for parsing."""
    return spread(responses.where((F.col("status") == 200) & F.col("url").endswith("/p")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def decode_entities(text: Column) -> Column:
    """Text with named and numeric character references decoded; anything else after a '&' stays as written."""
    codes = F.from_json(F.lit(json.dumps(name2codepoint)), "map<string,int>")

    def number(name: Column) -> Column:
        numeral = F.when(name.rlike("^#[xX]"), F.conv(F.substr(name, F.lit(3)), 16, 10)).when(name.startswith("#"), F.substr(name, F.lit(2)))
        return F.coalesce(numeral.try_cast("int"), F.try_element_at(codes, name))

    def char(code: Column) -> Column:
        known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return F.when(known, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))

    def decoded(part: Column, i: Column) -> Column:
        after = lambda name: F.concat(_bound(number(name), char), F.substr(part, F.length(name) + 2))
        return F.when(i == 0, part).otherwise(F.coalesce(_bound(F.regexp_extract(part, ENTITY_PATTERN, 1), after), F.concat(F.lit("&"), part)))

    joined = lambda t: F.when(t.contains("&"), F.array_join(F.transform(F.split(t, "&"), decoded), "")).otherwise(t)
    return _bound(text, joined)


def _attributes(tag: Column) -> Column:
    """Names (lower case) and values of a tag's attributes, read from left to right."""
    inside = F.regexp_replace(tag, r"^<\w+", "")
    names = F.regexp_extract_all(inside, F.lit(ATTRIBUTE_PATTERN), 1)
    return F.struct(F.transform(names, lambda n: F.lower(n)).alias("names"), F.regexp_extract_all(inside, F.lit(ATTRIBUTE_PATTERN), 2).alias("values"))


def _attr(attributes: Column, name: str) -> Column:
    """Value of the first attribute of that name ('' when absent), quotes removed and entities decoded."""
    at = F.nullif(F.array_position(attributes.getField("names"), F.lit(name)).cast("int"), F.lit(0))
    raw = F.coalesce(F.try_element_at(attributes.getField("values"), at), F.lit(""))
    return decode_entities(F.regexp_replace(raw, r"""(?s)^(["'])(.*)\1$""", "$2"))


def _elements(body: Column, tag: str) -> Column:
    """The page's elements of one kind (script, title or img) as written, in document order."""
    return F.filter(F.regexp_extract_all(body, F.lit(MARKUP_PATTERN), 0), lambda e: e.rlike(rf"(?i)^<{tag}\b"))


def scripts_of(body: Column) -> Column:
    """Texts of the page's <script> elements, in document order."""
    return F.transform(_elements(body, "script"), lambda e: F.regexp_extract(e, SCRIPT_PATTERN, 1))


_IMG_FIELDS = {"class": "cls", "src": "src", "data-src": "data_src", "data-testid": "test_id"}


def images_of(body: Column, attrs=("class", "src", "data-src")) -> Column:
    """The page's <img> tags as structs of the wanted attributes (cls, src, data_src, test_id), in order."""
    tags = F.transform(_elements(body, "img"), _attributes)
    return F.transform(tags, lambda t: F.struct(*[_attr(t, a).alias(_IMG_FIELDS[a]) for a in attrs]))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _src_or_data_src(img: Column) -> Column:
    return F.coalesce(F.nullif(img.getField("src"), F.lit("")), F.nullif(img.getField("data_src"), F.lit("")))


def _class_tokens(img: Column) -> Column:
    return F.split(F.trim(img.getField("cls")), r"\s+")


def _with_https(c: Column) -> Column:
    return F.when(c.isNull() | c.startswith("http"), c).otherwise(F.concat(F.lit("https:"), c))


# --- sitemaps and frontier -------------------------------------------------


def sitemap_urls(responses: DataFrame) -> DataFrame:
    """Every <loc> of the well-formed status-200 product sitemaps, trimmed, in document order.

    ``from_xml`` returns null for a body that is not well-formed, so a
    truncated sitemap gives no rows; repeated locations stay.
    """
    maps = spread(responses.where((F.col("status") == 200) & F.col("url").rlike(SITEMAP_PATH) & F.col("body").isNotNull()))
    parsed = maps.select("seq", "run_id", F.from_xml("body", "url array<struct<loc:string>>").alias("x"))
    return parsed.select("seq", "run_id", F.posexplode("x.url").alias("p", "u")).select(
        "seq", "run_id", (F.col("p") + 1).cast("int").alias("pos"), strip_unicode(F.col("u.loc")).alias("loc")
    )


def product_frontier(urls: DataFrame, cap: int | None = PRODUCT_CAP) -> DataFrame:
    """Per run, the first ``cap`` locations by (seq, pos), then only those ending in '/p'.

    Positions within a sitemap are dense (1..n), so a location's place in its
    run is the number of locations in the run's earlier sitemaps plus its own
    position. Those offsets come from a tiny per-sitemap count, windowed per
    run; the locations themselves are never sorted or gathered per run, so a
    run with huge sitemaps spreads over as many tasks as its rows do.
    """
    per_map = urls.groupBy("run_id", "seq").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("run_id").orderBy("seq")
    offsets = per_map.select("run_id", "seq", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    ranked = urls.join(offsets, ["run_id", "seq"]).select(
        "run_id", (F.col("_before") + F.col("pos")).alias("rank_no"), "loc"
    )
    if cap is not None:
        ranked = ranked.where(F.col("rank_no") <= cap)
    return ranked.where(F.col("loc").endswith("/p")).select(
        "run_id", F.col("rank_no").cast("int").alias("rank_no"), F.col("loc").alias("url")
    )


def url_path_first_segment(url: Column) -> Column:
    """First segment of a URL's path, slashes at both ends stripped."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.regexp_extract(path, r"^/*([^/]*)", 1)


def percent_decode(text: Column) -> Column:
    """Percent-decoding as UTF-8 where '+' and malformed escapes stay as written."""
    protected = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(protected), text)


def name_from_url(url: Column) -> Column:
    """Display name from a product URL: decoded slug, '-' to space, title case, unit fixes."""
    words = F.replace(percent_decode(url_path_first_segment(url)), F.lit("-"), F.lit(" "))
    name = title_words(words)
    for old, new in (("Ml", "ml"), ("Gr", "g"), ("Cm", "cm")):
        name = F.replace(name, F.lit(old), F.lit(new))
    return name


def names_from_urls(frontier: DataFrame) -> DataFrame:
    """One display name per distinct frontier URL."""
    return frontier.select("url").distinct().select("url", name_from_url(F.col("url")).alias("name"))


def product_keys(frontier: DataFrame) -> DataFrame:
    """SKU (digits before the final '/p') and slug of each distinct frontier URL; no SKU, no row."""
    urls = frontier.select("url").distinct()
    sku = F.regexp_extract("url", r"-(\d+)/p$", 1)
    return urls.where(sku != "").select(
        "url", sku.alias("sku"), F.regexp_extract("url", r"/([^/]+)/p$", 1).alias("slug")
    )


# --- product pages -----------------------------------------------------------


def page_price(body: Column) -> Column:
    """First price of the last script stating one; 0.0 when no script does."""
    priced = F.filter(scripts_of(body), lambda s: s.rlike(PRICE_PATTERN))
    last = F.try_element_at(priced, F.lit(-1))
    return F.coalesce(F.regexp_extract(last, PRICE_PATTERN, 1).cast("double"), F.lit(0.0))


def extract_offers(responses: DataFrame) -> DataFrame:
    """One observation per fetched product page: URL-derived name and the page's price."""
    pages = ok_pages(responses)
    return pages.select(
        "seq",
        "run_id",
        "url",
        name_from_url(F.col("url")).alias("nombre"),
        page_price(F.col("body")).alias("precio"),
        F.lit("").alias("marca"),
        F.lit("").alias("categoria"),
    )


def page_image(body: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Image URL by fallback: CDN image in a script, main image tag, then a vetted secondary image."""
    script_pattern = rf'"image"\s*:\s*"([^"]*{profile.cdn_marker}[^"]+)"'
    from_scripts = _first(
        F.filter(F.transform(scripts_of(body), lambda s: F.regexp_extract(s, script_pattern, 1)), lambda v: v != "")
    )

    def from_tags(imgs: Column) -> Column:
        main = _first(F.filter(imgs, lambda i: F.array_contains(_class_tokens(i), profile.main_image_class)))
        secondary = _first(F.filter(imgs, lambda i: i.getField("cls").contains(profile.image_class_part)))
        vetted = lambda src: F.when(src.contains("ids/") & ~src.contains("footer") & ~F.lower(src).contains("logo"), src)
        other = _bound(_bound(secondary, _src_or_data_src), vetted)
        return _bound(main, lambda m: F.when(m.isNotNull(), _src_or_data_src(m)).otherwise(other))

    return _bound(F.coalesce(from_scripts, _bound(images_of(body), from_tags)), _with_https)


def resolve_images(responses: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Image URL of every fetched product page."""
    return ok_pages(responses).select("seq", page_image(F.col("body"), profile).alias("image_url"))


def lookup_categories(lookups: DataFrame) -> DataFrame:
    """Per (run_id, sku): the department of the lowest-seq lookup ('' on any failure)."""
    parsed = F.from_json(
        "body", "data struct<product: struct<categoryTree: array<struct<name: string>>>>", {"mode": "PERMISSIVE"}
    )
    first_name = F.try_element_at(parsed.getField("data").getField("product").getField("categoryTree"), F.lit(1)).getField("name")
    named = lookups.select(
        "run_id", "sku", "seq", F.when(F.col("status") == 200, F.coalesce(first_name, F.lit(""))).otherwise(F.lit("")).alias("categoria")
    )
    best = named.groupBy("run_id", "sku").agg(F.min(F.struct("seq", "categoria")).alias("b"))
    return best.select("run_id", "sku", F.col("b.categoria").alias("categoria"))


def enrich_category(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Department of each fetched product page from its run's lookup of the page's SKU."""
    sku = F.nullif(F.regexp_extract("url", r"-(\d+)/p$", 1), F.lit(""))
    pages = ok_pages(responses).select("seq", "run_id", sku.alias("sku"))
    cats = lookup_categories(lookups)
    return pages.join(cats, ["run_id", "sku"], "left").select(
        "seq", "sku", F.coalesce("categoria", F.lit("")).alias("categoria")
    )


def extract_details(responses: DataFrame, lookups: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Detail-page observations: title or script name, first script's price and brand, image, category.

    Only rows with a non-empty name and a price > 0 are kept.
    """
    body = F.col("body")
    title = decode_entities(F.regexp_extract(_first(_elements(body, "title")), TITLE_PATTERN, 1))
    title_name = strip_unicode(F.substring_index(strip_unicode(title), "|", 1))
    first_script = _first(
        F.filter(scripts_of(body), lambda s: s.contains('"productName"') | s.contains('"Price"'))
    )

    def grab(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(first_script, pattern, 1), F.lit(""))

    nombre = F.coalesce(grab(r'"productName"\s*:\s*"([^"]+)"'), title_name)
    precio = F.coalesce(grab(PRICE_PATTERN).cast("double"), F.lit(0.0))
    marca = F.coalesce(grab(r'"brand"\s*:\s*"([^"]+)"'), F.lit(""))

    def image(imgs: Column) -> Column:
        chosen = F.coalesce(
            _first(F.filter(imgs, lambda i: i.getField("test_id") == profile.detail_image_test_id)),
            _first(F.filter(imgs, lambda i: i.getField("cls").contains("image"))),
            _first(imgs),
        )
        return _bound(chosen, _src_or_data_src)

    imagen = _bound(images_of(body, ("class", "src", "data-src", "data-testid")), image)
    pages = ok_pages(responses).select(
        "seq", "run_id", "url", nombre.alias("nombre"), precio.alias("precio"), marca.alias("marca"),
        imagen.alias("imagen"),
    )
    kept = pages.where(F.col("nombre").isNotNull() & (F.col("nombre") != "") & (F.col("precio") > 0))
    cats = enrich_category(responses, lookups).select("seq", "categoria")
    return kept.join(cats, "seq", "left").select(
        "seq",
        "url",
        product_id_from_name("nombre").alias("product_id"),
        "nombre",
        "precio",
        "marca",
        "imagen",
        F.coalesce("categoria", F.lit("")).alias("categoria"),
    )


# --- listing pages -----------------------------------------------------------


CARD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("has_image", T.BooleanType()),
    ]
)


def _cards_of_page(html: str, profile: SiteProfile) -> list[tuple]:
    """Cards of one listing page: (name text or None, price text or None, first img src, has img)."""
    from html.parser import HTMLParser

    void = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

    class Walker(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.depth = 0
            self.cards: list[dict] = []
            self.card = None  # open card and the depth of its div
            self.capture = None  # (field, depth of the span) while inside a wanted span

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            cls = a.get("class") or ""
            if tag in void:
                if tag == "img" and self.card is not None and not self.card["img_seen"]:
                    self.card["img_seen"] = True
                    self.card["img"] = a.get("src")
                return
            self.depth += 1
            if tag == "div" and self.card is None and (profile.gallery_item_class in cls.split() or cls == profile.gallery_item_class):
                self.card = {"depth": self.depth, "name": None, "price": None, "img": None, "img_seen": False, "buf": []}
                return
            if self.card is not None and tag == "span" and self.capture is None:
                if cls == profile.card_name_class and self.card["name"] is None:
                    self.capture = ("name", self.depth)
                    self.card["buf"] = []
                elif profile.card_price_class in cls.split() and self.card["price"] is None:
                    self.capture = ("price", self.depth)
                    self.card["buf"] = []

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)
            if tag not in void:
                self.handle_endtag(tag)

        def handle_endtag(self, tag):
            if tag in void:
                return
            if self.capture is not None and self.depth == self.capture[1]:
                self.card[self.capture[0]] = "".join(self.card["buf"])
                self.capture = None
            if self.card is not None and self.depth == self.card["depth"]:
                self.cards.append(self.card)
                self.card = None
            self.depth = max(self.depth - 1, 0)

        def handle_data(self, data):
            if self.capture is not None:
                self.card["buf"].append(data)

    walker = Walker()
    walker.feed(html)
    walker.close()
    if walker.card is not None:
        if walker.capture is not None:
            walker.card[walker.capture[0]] = "".join(walker.card["buf"])
        walker.cards.append(walker.card)
    return [(c["name"], c["price"], c["img"], c["img_seen"]) for c in walker.cards]


def _cards_batches(profile: SiteProfile):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for seq, body in zip(batch["seq"], batch["body"]):
                if body is None:
                    continue
                for i, (name, price, img, seen) in enumerate(_cards_of_page(body, profile), 1):
                    rows.append((int(seq), i, name, price, img, bool(seen)))
            yield pd.DataFrame(rows, columns=CARD_SCHEMA.fieldNames())

    return run


def gallery_cards(responses: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every gallery card of the status-200 listing pages: seq, pos, name and price span texts, image."""
    listings = spread(responses.where((F.col("status") == 200) & F.col("category").isNotNull()).select("seq", "body"))
    cards = listings.mapInPandas(_cards_batches(profile), CARD_SCHEMA)
    return cards.join(responses.select("seq", "category", "subcategory"), "seq")


def parse_price(text: Column) -> Column:
    """Shop price text to a number: drop '$' and '.', ',' to '.', trim; 0.0 unless a plain numeral remains."""
    cleaned = strip_unicode(F.replace(F.replace(F.replace(text, F.lit("$"), F.lit("")), F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
    numeral = cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(text.isNotNull() & numeral, cleaned.cast("double")).otherwise(F.lit(0.0))


def parse_price_text(cards: DataFrame) -> DataFrame:
    """Price of every card's price text."""
    return cards.where(F.col("price_text").isNotNull()).select(
        "seq", "pos", "price_text", parse_price(F.col("price_text")).alias("price")
    )


def extract_listings(cards: DataFrame) -> DataFrame:
    """One observation per card with both a name and a price, carrying the page's category."""
    both = cards.where(F.col("name_text").isNotNull() & F.col("price_text").isNotNull())
    nombre = strip_unicode(F.col("name_text"))
    return both.select(
        "seq",
        "pos",
        listing_product_id(nombre, F.col("category")).alias("product_id"),
        nombre.alias("nombre"),
        parse_price(strip_unicode(F.col("price_text"))).alias("precio"),
        F.col("image_src").alias("imagen"),
        F.col("category").alias("categoria"),
        F.col("subcategory").alias("subcategoria"),
        F.lit("").alias("marca"),
    )


# Page categories stated in SQL (DuckDB dialect) over the stored tables; the tests compare the two.
ENRICH_CATEGORY_SQL = r"""
WITH pages AS (SELECT seq, run_id, nullif(regexp_extract(url, '-(\d+)/p$', 1), '') AS sku
               FROM responses WHERE status = 200 AND suffix(url, '/p')),
lk AS (SELECT run_id, sku, status, body FROM category_lookups
       QUALIFY row_number() OVER (PARTITION BY run_id, sku ORDER BY seq) = 1),
named AS (SELECT run_id, sku,
            CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                 THEN coalesce(json_extract_string(body, '$.data.product.categoryTree[0].name'), '')
                 ELSE '' END AS categoria
          FROM lk)
SELECT p.seq, p.sku, coalesce(n.categoria, '') AS categoria
FROM pages p LEFT JOIN named n ON p.run_id = n.run_id AND p.sku = n.sku
"""


# Functions of this module run in Python workers (mapInPandas). Pickling the
# module by value lets workers run them even where the package is not
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
