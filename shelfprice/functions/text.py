"""Column expressions for names, match keys, price text and percent changes.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls 9-13 and 28-31, the
# space, NEL, no-break space and the Unicode space separators. The class is
# valid both as a Java and as an RE2 regular expression.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters as a plain set, for ``trim``, which strips by character
# without a regular expression.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` only drops spaces)."""
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def name_key(c: str | Column) -> Column:
    """Match key of a product name: full Unicode lower case, outer white space removed."""
    return strip_unicode(F.lower(col_of(c)))


def plain_words(c: str | Column) -> Column:
    """A text's letters and digits in lower case, everything between them as single spaces."""
    return F.trim(F.regexp_replace(F.lower(col_of(c)), r"[^\p{L}\p{Nd}]+", " "))


def pct(a: str | Column, b: str | Column) -> Column:
    """Percent change from ``a`` to ``b``: ((b - a) / a) * 100; null when ``a`` is 0 or null."""
    a, b = col_of(a), col_of(b)
    return F.try_divide(b - a, a) * F.lit(100.0)


def pesos_text(c: str | Column, zero_when_null: bool = True) -> Column:
    """'$' and the whole pesos, truncated toward zero, '.' between thousands: 1234.99 -> '$1.234'."""
    whole = col_of(c).cast("double").cast("long")
    text = F.concat(F.lit("$"), F.translate(F.format_number(whole, 0), ",", "."))
    return F.coalesce(text, F.lit("$0")) if zero_when_null else text


def title_words(c: str | Column) -> Column:
    """Python-style title case: in each run of letters the first is upper case, the rest lower.

    ``initcap`` only capitalises after white space ('1l' stays '1l'); here any
    non-letter ends a run, so '1l' becomes '1L'.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def signed_pct_label(c: str | Column) -> Column:
    """'+2.5%' / '-0.3%' / '+0.0%' from a percent value; null stays null."""
    v = col_of(c)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string("%+.1f", v), F.lit("%"))
    )


def short_name(c: str | Column, width: int = 40) -> Column:
    """The name itself when it has at most ``width`` characters, else its first ``width`` and '...'."""
    v = col_of(c)
    return F.when(F.length(v) <= width, v).otherwise(F.concat(F.substring(v, 1, width), F.lit("...")))


def product_id_from_name(c: str | Column, width: int = 30) -> Column:
    """Name-derived product id: lower case, spaces to '-', first ``width`` code points."""
    return F.substring(F.replace(F.lower(col_of(c)), F.lit(" "), F.lit("-")), 1, width)


def listing_product_id(name: str | Column, category: str | Column) -> Column:
    """Listing-style id: the first 20 characters of the page-style id, '_', the category."""
    return F.concat(product_id_from_name(name, 20), F.lit("_"), col_of(category))
