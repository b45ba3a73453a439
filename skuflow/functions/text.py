"""Column expressions for comparing and cleaning point-of-sale text.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and can be pushed around
by the optimizer like any other projection.

Three comparison rules are used across the catalog jobs:

* database-style keys (``key``): letter case and trailing spaces are ignored,
  the way the store database's collation compares codes;
* import-style equality (``same_text``): letter case is ignored but spaces
  are significant;
* keyword de-duplication: exact, case-sensitive (``array_distinct``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WS = f"[{WHITE_SPACE}]"
BLANK_PATTERN = f"^{_WS}*$"
EDGE_SPACE_PATTERN = f"^{_WS}+|{_WS}+$"
SPACE_RUN_PATTERN = f"{_WS}+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: Column | str) -> Column:
    """Comparison key of a code: lower case, trailing spaces dropped."""
    return F.lower(F.rtrim(col_of(c)))


def is_blank(c: Column | str) -> Column:
    """True for null, the empty string, or a string of white space only."""
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def strip(c: Column | str) -> Column:
    """Remove Unicode white space (including no-break space) from both ends."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")


def text_or_empty(c: Column | str) -> Column:
    """The value, with null read as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def same_text(a: Column | str, b: Column | str) -> Column:
    """Case-insensitive equality with spaces significant; null counts as ''."""
    return F.lower(text_or_empty(a)) == F.lower(text_or_empty(b))


def clean_product_name(name: Column | str) -> Column:
    """Name cleaned for keyword use.

    Strip white space from both ends, delete every '&', and turn every '/',
    '-' and ':' into a space. Null gives ''. Other punctuation stays.
    """
    return F.translate(strip(text_or_empty(name)), "/-:&", "   ")


def tokenize_name(clean_name: Column | str) -> Column:
    """Words of a cleaned name; 'tshirt' in any case is spelled 'T-Shirt'."""
    pieces = F.split(col_of(clean_name), SPACE_RUN_PATTERN)
    words = F.filter(pieces, lambda w: w != F.lit(""))
    return F.transform(
        words,
        lambda w: F.when(F.lower(w) == F.lit("tshirt"), F.lit("T-Shirt")).otherwise(w),
    )


def parse_keywords(search_keywords: Column | str) -> Column:
    """Supplied keywords: split on ',', strip, drop empties and repeats.

    Repeats are compared case-sensitively and the first occurrence keeps its
    place. A blank input gives an empty array.
    """
    kw = col_of(search_keywords)
    pieces = F.transform(F.split(text_or_empty(kw), ",", -1), strip)
    kept = F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
    return F.when(is_blank(kw), F.array().cast("array<string>")).otherwise(kept)


def build_search_keywords(
    keywords: Column | str, product: Column | str, tokens: Column | str
) -> Column:
    """Supplied keywords, then the stripped product code, then name words.

    The first occurrence of each value is kept (case-sensitive); the list is
    joined with ', '.
    """
    product = col_of(product)
    code = F.when(is_blank(product), F.array().cast("array<string>")).otherwise(
        F.array(strip(product))
    )
    merged = F.concat(col_of(keywords), code, col_of(tokens))
    return F.array_join(F.array_distinct(merged), ", ")


def option_segment(label: Column | str, value: Column | str) -> Column:
    """One storefront option, or null when the value is blank."""
    value = col_of(value)
    label = F.lit(label) if isinstance(label, str) else label
    return F.when(
        ~is_blank(value),
        F.concat(F.lit("Type=Rectangle|Name="), label, F.lit("|Value="), value),
    )


def build_variant_options(
    color: Column | str,
    size: Column | str,
    width: Column | str,
    header_item_type: Column | str,
    separator: str = "",
) -> Column:
    """Colour, size and width as option segments, joined with no separator.

    Item type '5' (waist and length apparel) labels the last two Waist and
    Length; anything else, including no header, uses Size and Width.
    """
    waist = text_or_empty(header_item_type) == F.lit("5")
    size_label = F.when(waist, F.lit("Waist")).otherwise(F.lit("Size"))
    width_label = F.when(waist, F.lit("Length")).otherwise(F.lit("Width"))
    return F.concat_ws(
        separator,
        option_segment("Color", color),
        option_segment(size_label, size),
        option_segment(width_label, width),
    )
