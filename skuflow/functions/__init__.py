"""Column-level building blocks: comparison keys, text cleaning and formats."""

from skuflow.functions.formats import (
    classify_item_type,
    escape_description,
    format_price,
    format_received_date,
    normalize_barcode,
    normalize_color,
    normalize_size,
    quote_label,
    style_literal,
)
from skuflow.functions.text import (
    build_search_keywords,
    build_variant_options,
    clean_product_name,
    is_blank,
    key,
    parse_keywords,
    same_text,
    strip,
    text_or_empty,
    tokenize_name,
)

__all__ = [
    "build_search_keywords",
    "build_variant_options",
    "classify_item_type",
    "clean_product_name",
    "escape_description",
    "format_price",
    "format_received_date",
    "is_blank",
    "key",
    "normalize_barcode",
    "normalize_color",
    "normalize_size",
    "parse_keywords",
    "quote_label",
    "same_text",
    "strip",
    "style_literal",
    "text_or_empty",
    "tokenize_name",
]
