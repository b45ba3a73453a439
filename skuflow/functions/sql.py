"""SQL spellings of the comparison rules, used by the reference SQL that sits
beside each query (DuckDB dialect, tables as views under their names)."""

from __future__ import annotations

from skuflow.functions.text import WHITE_SPACE

_WS = f"[{WHITE_SPACE}]"


def key(x: str) -> str:
    """Lower case, trailing spaces dropped."""
    return f"lower(rtrim({x}))"


def blank(x: str) -> str:
    """Null, empty, or white space only."""
    return f"({x} IS NULL OR regexp_matches({x}, '^{_WS}*$'))"


def strip(x: str) -> str:
    """Unicode white space removed from both ends."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def price_text(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(18,2)) AS VARCHAR)"


EXCLUDED_SEASON_KEYS = "('nstock', 'disco', 'so', '')"


def season_ok(x: str) -> str:
    return f"({x} IS NOT NULL AND {key(x)} NOT IN {EXCLUDED_SEASON_KEYS})"


def active(x: str) -> str:
    return f"{key(x)} = 'n'"


# Store-1 ticket rows of active styles in sellable seasons.
ELIGIBLE_TICKETS = f"""
  SELECT t.* FROM pos_tickets t
  WHERE t.store_id = 1 AND {season_ok('t.of1')}
    AND EXISTS (SELECT 1 FROM pos_styles s WHERE s.style_id = t.style_id AND {active('s.status_finish')})
"""


def request_keys_of(kind: str) -> str:
    """Distinct (request_id, k) of the non-blank lines of one kind."""
    return (
        f"SELECT DISTINCT request_id, {key('line_text')} AS k FROM request_keys "
        f"WHERE kind = '{kind}' AND NOT {blank('line_text')}"
    )


def staging_runs(source: str = "staging_rows") -> str:
    """CTEs over staging rows in ``source``: ``runs`` (is_header, run_start and
    the header's raw price and item type, null for leading rows) and
    ``bad_files`` (files with an orphan run, with the first offending record)."""
    return f"""
  runs_a AS (
    SELECT s.*, lower(coalesce(s.product, '')) AS pk,
           lower(coalesce(s.product, '')) <> coalesce(
             lag(lower(coalesce(s.product, ''))) OVER (PARTITION BY s.file_name ORDER BY s.rec_no), ''
           ) AS is_header
    FROM {source} s
  ),
  runs_b AS (
    SELECT *, max(CASE WHEN is_header THEN rec_no END) OVER (
             PARTITION BY file_name ORDER BY rec_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
           ) AS run_start
    FROM runs_a
  ),
  runs AS (
    SELECT r.*, h.price AS header_price, h.item_type AS header_item_type
    FROM runs_b r LEFT JOIN runs_b h ON h.file_name = r.file_name AND h.rec_no = r.run_start
  ),
  bad_files AS (
    SELECT file_name, min(rec_no) AS first_bad_rec_no FROM runs
    WHERE is_header AND NOT {blank('primary_barcode')} GROUP BY file_name
  )
"""


STAGING_RUNS = staging_runs()


def squeezed(x: str) -> str:
    return f"replace(replace(upper({x}), '/', ''), '_', '')"


def size_of(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR rtrim({squeezed(x)}) = 'NA' THEN 'One Size' ELSE {squeezed(x)} END"


def color_of(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR rtrim({squeezed(x)}) = 'NA' THEN '' ELSE {squeezed(x)} END"


def barcode(x: str) -> str:
    return f"substr(rtrim({x}), 1, 30)"


def quoted(x: str) -> str:
    return f"'\"' || coalesce({x}, '') || '\"'"


def item_type_of(typ: str, of2: str) -> str:
    return f"""CASE
      WHEN upper({typ}) LIKE '%SOCKS%' OR upper({typ}) LIKE '%INSOL%' THEN '2'
      WHEN upper(rtrim({of2})) = 'FOOT' THEN '1'
      WHEN upper({typ}) LIKE 'BOTDEN%' OR upper({typ}) LIKE 'BOTND%' THEN '5'
      WHEN upper(rtrim({of2})) = 'APPAR' THEN '3'
      ELSE '4' END"""


def clean_name(x: str) -> str:
    stripped = strip(f"coalesce({x}, '')")
    return f"translate({stripped}, '/-:&', '   ')"


def tokens(clean: str) -> str:
    pieces = f"list_filter(regexp_split_to_array({clean}, '{_WS}+'), lambda w: w <> '')"
    return f"list_transform({pieces}, lambda w: CASE WHEN lower(w) = 'tshirt' THEN 'T-Shirt' ELSE w END)"


def first_occurrences(lst: str) -> str:
    """The list with repeats removed, first occurrences kept in place."""
    return f"list_filter({lst}, lambda v, i: list_position({lst}, v) = i)"


def keywords(x: str) -> str:
    pieces = f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda p: {strip('p')}), lambda p: p <> '')"
    return f"CASE WHEN {blank(x)} THEN CAST([] AS VARCHAR[]) ELSE {first_occurrences(pieces)} END"


def search_keywords(kw: str, product: str, name: str) -> str:
    code = f"CASE WHEN {blank(product)} THEN CAST([] AS VARCHAR[]) ELSE [{strip(product)}] END"
    merged = f"list_concat(list_concat({keywords(kw)}, {code}), {tokens(clean_name(name))})"
    return f"array_to_string({first_occurrences(merged)}, ', ')"


def options(color: str, size: str, width: str, header_item_type: str) -> str:
    waist = f"coalesce({header_item_type}, '') = '5'"

    def seg(label: str, v: str) -> str:
        return f"CASE WHEN NOT {blank(v)} THEN 'Type=Rectangle|Name=' || {label} || '|Value=' || {v} END"

    size_label = f"CASE WHEN {waist} THEN 'Waist' ELSE 'Size' END"
    width_label = f"CASE WHEN {waist} THEN 'Length' ELSE 'Width' END"
    color_seg = seg("'Color'", color)
    return f"concat_ws('', {color_seg}, {seg(size_label, size)}, {seg(width_label, width)})"
