"""Text rules against a plain-Python model on random strings.

The strings mix letters, the keyword separators and punctuation the rules
treat specially, ASCII and Unicode white space, and the 'tshirt' alias in
several letter cases. All cases run in one Spark job.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skuflow.functions import formats, text

WS = {chr(c) for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}
PIECES = [
    "a", "B", "x1", "Work", "work", "tshirt", "TShirt", "T-Shirt", ",", ", ", "&", "/", "-", ":", '"',
    " ", "  ", "\u00a0", "\u3000", "\t", "\u2009", "n/a", "l_xl",
]


def strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def blank(s) -> bool:
    return s is None or all(c in WS for c in s)


def clean(name) -> str:
    s = strip(name or "").replace("&", "")
    for c in "/-:":
        s = s.replace(c, " ")
    return s


def tokens(cleaned: str) -> list[str]:
    out, cur = [], ""
    for c in cleaned:
        if c in WS:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += c
    if cur:
        out.append(cur)
    return ["T-Shirt" if t.lower() == "tshirt" else t for t in out]


def first_occurrences(items):
    seen, out = set(), []
    for i in items:
        if i not in seen:
            seen.add(i)
            out.append(i)
    return out


def keywords(kw) -> list[str]:
    if blank(kw):
        return []
    return first_occurrences([p for p in (strip(x) for x in kw.split(",")) if p != ""])


def search_keywords(kw, product, name) -> str:
    code = [] if blank(product) else [strip(product)]
    return ", ".join(first_occurrences(keywords(kw) + code + tokens(clean(name))))


def size_of(s):
    if s is None:
        return "One Size"
    sq = s.upper().replace("/", "").replace("_", "")
    return "One Size" if sq.rstrip(" ") == "NA" else sq


def random_text(rng: random.Random):
    if rng.random() < 0.08:
        return None
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 8)))


def test_text_rules_match_model(spark):
    rng = random.Random(11)
    rows = [(i, random_text(rng), random_text(rng), random_text(rng)) for i in range(600)]
    df = spark.createDataFrame(rows, "i int, kw string, product string, name string")
    got = df.select(
        "i",
        text.is_blank("name").alias("blank"),
        text.strip("name").alias("strip"),
        text.clean_product_name("name").alias("clean"),
        text.tokenize_name(text.clean_product_name("name")).alias("tokens"),
        text.parse_keywords("kw").alias("keywords"),
        text.build_search_keywords(
            text.parse_keywords("kw"), F.col("product"), text.tokenize_name(text.clean_product_name("name"))
        ).alias("search"),
        formats.normalize_size("name").alias("size"),
    ).collect()
    by_id = {r.i: r for r in got}
    for i, kw, product, name in rows:
        r = by_id[i]
        assert r.blank == blank(name), (name,)
        assert r.strip == (None if name is None else strip(name)), (name,)
        assert r.clean == clean(name), (name,)
        assert r.tokens == tokens(clean(name)), (name,)
        assert r.keywords == keywords(kw), (kw,)
        assert r.search == search_keywords(kw, product, name), (kw, product, name)
        assert r.size == size_of(name), (name,)
