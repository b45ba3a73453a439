"""Extract: style codes in, staging table out.

For each request (a list of style codes) the staging table holds one header
row per requested style and one variant row per sellable SKU and UPC of store
1, in staging order. The steps: a semi-join of tickets to active styles, a join
to the requested keys, a partial aggregation that picks each style's
representative row, a left join to the UPCs, a union, a range-partitioned sort
of these rows, and a join that deals them to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions.formats import (
    classify_item_type,
    format_price,
    normalize_barcode,
    normalize_color,
    normalize_size,
    quote_label,
)
from skuflow.functions import sql
from skuflow.functions.text import is_blank, key
from skuflow.operators.aggregates import pick_style_representative
from skuflow.operators.filters import (
    DEFAULT_STORE,
    EXCLUDED_SEASONS,
    filter_active,
    filter_store,
    season_condition,
)
from skuflow.operators.joins import UPC_LOOKUP_TYPE, attach_upcs, restrict_to_keys
from skuflow.operators.ordering import number_rows
from skuflow.session import materialize, shuffle_partitions
from skuflow.sources.keys import STYLE_KIND, request_key_set
from skuflow.sources.staging_csv import STAGING_LABELS, staging_line, write_staging_files, write_staging_lines

STAGING_COLUMNS = tuple(STAGING_LABELS)

# Rows in the staging order that are dealt to requests together.
PART_ROWS = 250
# Rows in the staging order whose blocks are placed together.
SLICE_ROWS = 100_000

# Ticket columns the staging rows are built from.
EXTRACT_TICKET_COLUMNS = (
    "sku_id", "store_id", "style_id", "style", "description", "price", "typ", "of2", "of6",
    "brand", "lookup", "siz", "attr1", "attr2",
)


def eligible_tickets(
    tickets: DataFrame,
    styles: DataFrame,
    store_id: int = DEFAULT_STORE,
    seasons=EXCLUDED_SEASONS,
) -> DataFrame:
    """Ticket rows that can go online: one store, active style, sellable season.

    The style master has one row per style id, so the join to active styles
    is a semi-join: it never multiplies ticket rows.
    """
    active_ids = filter_active(styles).select("style_id")
    return (
        filter_store(tickets, store_id)
        .where(season_condition(seasons))
        .join(active_ids, "style_id", "left_semi")
    )


def staging_header_rows(eligible: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One header row per style code (and group): the representative row's
    name, price and item type, brand and vendor in literal quotes."""
    rep = pick_style_representative(
        eligible,
        group_cols=group_cols,
        carry=("style", "description", "price", "typ", "of2", "brand", "of6"),
    )
    return rep.select(
        *group_cols,
        F.col("style").alias("product"),
        F.lit("").alias("search_keywords"),
        F.col("description").alias("name"),
        format_price("price").alias("price"),
        classify_item_type("typ", "of2").alias("item_type"),
        F.lit("").alias("upc"),
        F.lit("").alias("primary_barcode"),
        F.lit("").alias("size"),
        F.lit("").alias("width"),
        F.lit("").alias("color"),
        quote_label("brand").alias("brand"),
        quote_label("of6").alias("pref_vendor"),
        F.lit(1).alias("row_priority"),
    )


def staging_variant_rows(
    eligible: DataFrame,
    sku_lookups: DataFrame,
    group_cols: tuple[str, ...] = (),
    lookup_type: int = UPC_LOOKUP_TYPE,
) -> DataFrame:
    """One variant row per eligible row and each of its UPCs (one if none)."""
    with_upc = attach_upcs(eligible, sku_lookups, lookup_type)
    return with_upc.select(
        *group_cols,
        F.col("style").alias("product"),
        F.lit("").alias("search_keywords"),
        F.lit("").alias("name"),
        format_price("price").alias("price"),
        F.lit("").alias("item_type"),
        F.coalesce(normalize_barcode("upc"), F.lit("")).alias("upc"),
        normalize_barcode("lookup").alias("primary_barcode"),
        normalize_size("siz").alias("size"),
        F.coalesce(F.col("attr2"), F.lit("")).alias("width"),
        normalize_color("attr1").alias("color"),
        quote_label("brand").alias("brand"),
        quote_label("of6").alias("pref_vendor"),
        F.lit(0).alias("row_priority"),
    )


def union_staging(headers: DataFrame, variants: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return headers.unionByName(variants)


def extract_sort_order() -> list[Column]:
    """Staging order: brand, product, colour, size, width (by key), headers
    first, then every other column so that only identical rows tie."""
    order = [key(c).asc_nulls_first() for c in ("brand", "product", "color", "size", "width")]
    order.append(F.col("row_priority").desc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in STAGING_COLUMNS if c != "row_priority"]
    return order


def stage_styles(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    codes: DataFrame,
    store_id: int = DEFAULT_STORE,
) -> DataFrame:
    """Staging rows of the styles with the distinct comparison keys ``k``, numbered by ``seq``.

    The union of header and variant rows is written once to a table in the
    shared folder, so the range sort's sampling pass and the sort itself
    read those rows instead of joining and aggregating the tickets again.
    """
    base = restrict_to_keys(
        eligible_tickets(tickets, styles, store_id).select(*EXTRACT_TICKET_COLUMNS), codes, "style"
    )
    staged = materialize(
        union_staging(staging_header_rows(base), staging_variant_rows(base, sku_lookups)), "staged_rows"
    )
    return number_rows(staged, extract_sort_order(), name="seq", split_copies=True)


def sizes_before(blocks: DataFrame, size: str, name: str) -> DataFrame:
    """Add the sum of ``size`` over a request's earlier blocks, in the order of ``_first``.

    It is added up by slices of that order, so that no task gets all blocks of a
    long key list.
    """
    sliced = blocks.withColumn("_slice", F.floor(F.col("_first") / SLICE_ROWS))
    earlier = Window.partitionBy("request_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("request_id", "_slice")
        .agg(F.sum(size).alias("_size"))
        .select(F.col("request_id").alias("_request"), F.col("_slice").alias("_of"), F.sum("_size").over(earlier).alias("_before"))
    )
    within = Window.partitionBy("request_id", "_slice").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_above", F.sum(size).over(within)).join(
        slices, F.col("request_id").eqNullSafe(F.col("_request")) & (F.col("_slice") == F.col("_of"))
    )
    return placed.withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_above", F.lit(0))).drop(
        "_slice", "_request", "_of", "_before", "_above"
    )


def _blocks_of_requests(staged: DataFrame, keys: DataFrame) -> DataFrame:
    """Where each request has the rows of a brand and product, which are consecutive in it.

    Columns: request_id, _brand, _product, the block's place ``_first`` and size
    ``_n`` in ``staged``, how many of its rows are headers (``_headers``), whether
    it begins with a barcode (``_barcoded``), and ``_shift`` from its place in
    ``staged`` to its place in the request.
    """
    blocks = staged.groupBy("_brand", "_product").agg(
        F.min("seq").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("row_priority") == 1).alias("_headers"),
        F.min_by(~is_blank("primary_barcode"), "seq").alias("_barcoded"),
    )
    asked = blocks.join(keys.withColumnRenamed("k", "_product"), "_product")
    placed = sizes_before(asked, "_n", "_earlier")
    return placed.withColumn("_shift", F.col("_earlier") + 1 - F.col("_first")).drop("_earlier")


def stage_requests(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    keys: DataFrame,
    store_id: int = DEFAULT_STORE,
) -> tuple[DataFrame, DataFrame]:
    """Staging rows of all styles that (request_id, k) keys name, and the blocks of them that each request has.

    A style has the same rows in every request that names it. So they are built
    and sorted once for all requests, and :func:`deal_blocks` deals them out.
    """
    staged = stage_styles(tickets, styles, sku_lookups, keys.select("k").distinct(), store_id)
    staged = staged.withColumns({"_brand": key("brand"), "_product": key("product")})
    return staged, _blocks_of_requests(staged, keys)


def deal_blocks(rows: DataFrame, place: str, asked: DataFrame, on: list[str]) -> DataFrame:
    """Join blocks of rows to all who ask for them.

    The columns ``on`` name a block and ``place`` numbers its rows. ``asked`` has
    a row for each time a block is wanted, with its first place ``_first`` and its
    size ``_n``. A part of a block meets those who want it in one task; a large
    block has many parts.
    """
    last = F.col("_first") + F.col("_n") - 1
    parts = F.explode(F.sequence(F.floor(F.col("_first") / PART_ROWS), F.floor(last / PART_ROWS)))
    by = (shuffle_partitions(rows.sparkSession), *on, "_part")
    wanted = asked.withColumn("_part", parts).drop("_first", "_n").repartition(*by)
    return rows.withColumn("_part", F.floor(F.col(place) / PART_ROWS)).repartition(*by).join(wanted, [*on, "_part"]).drop("_part")


def extract_for_keys(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    keys: DataFrame,
    store_id: int = DEFAULT_STORE,
) -> DataFrame:
    """Staging rows for (request_id, k) keys, numbered by ``seq`` per request.

    A row's place in a request follows from the sizes of the blocks before it, so
    the rows of a style that many requests name are never sorted per request.
    """
    staged, blocks = stage_requests(tickets, styles, sku_lookups, keys, store_id)
    asked = blocks.select("request_id", "_brand", "_product", "_first", "_n", "_shift")
    dealt = deal_blocks(staged, "seq", asked, ["_brand", "_product"])
    return dealt.select("request_id", (F.col("seq") + F.col("_shift")).alias("seq"), *STAGING_COLUMNS)


def extract_staging(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    request_keys: DataFrame,
    store_id: int = DEFAULT_STORE,
) -> DataFrame:
    """The staging table of every style-code request.

    Blank key lines are dropped; an empty key list gives no rows.
    Columns: request_id, seq, then the 13 staging columns.
    """
    keys = request_key_set(request_keys, STYLE_KIND)
    return extract_for_keys(tickets, styles, sku_lookups, keys, store_id)


def extract_to_files(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    request_keys: DataFrame,
    folder: str,
    store_id: int = DEFAULT_STORE,
) -> DataFrame:
    """Extract every style-code request and write its staging CSV to ``folder``.

    Each request gets a file, with the header only if nothing matches its
    keys. All files are published at once when they are complete, and then
    replace earlier ones (see :func:`skuflow.sources.staging_csv.write_staging_files`).
    Returns request_id, product_rows and variant_rows of every file.
    """
    keys = request_key_set(request_keys, STYLE_KIND)
    staged, blocks = stage_requests(tickets, styles, sku_lookups, keys, store_id)
    blocks = materialize(blocks, "blocks")
    # A part of a style is turned into text once; each file that has it gets the text as a whole.
    lines = F.transform(F.sort_array(F.collect_list(F.struct("seq", "text"))), lambda line: line["text"])
    parts = (
        staged.select("_brand", "_product", "seq", staging_line().alias("text"))
        .groupBy("_brand", "_product", F.floor(F.col("seq") / PART_ROWS))
        .agg(F.min("seq").alias("seq"), F.array_join(lines, "\n").alias("text"))
        .select("_brand", "_product", "seq", "text")
    )
    asked = blocks.select("request_id", "_brand", "_product", "_first", "_n", "_shift")
    dealt = deal_blocks(materialize(parts, "staged_text"), "seq", asked, ["_brand", "_product"])
    requests = request_keys.where((F.col("kind") == STYLE_KIND) & F.col("request_id").isNotNull())
    requests = requests.select("request_id").distinct()
    total = blocks.agg(F.sum("_n")).first()[0] or 0
    write_staging_lines(dealt.select("request_id", (F.col("seq") + F.col("_shift")).alias("seq"), "text"), folder, requests, rows=total)
    counts = blocks.groupBy("request_id").agg(
        F.sum("_headers").alias("product_rows"), F.sum(F.col("_n") - F.col("_headers")).alias("variant_rows")
    )
    return requests.join(counts, "request_id", "left").fillna(0, ["product_rows", "variant_rows"])


def extract_styles(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    codes: DataFrame,
    code_col: str = "style",
    store_id: int = DEFAULT_STORE,
    folder: str | None = None,
) -> DataFrame:
    """The staging table of one key list given as a DataFrame of codes.

    Columns: seq, then the 13 staging columns. With ``folder`` they are also
    written there, as the staging file of the request ``code_col``, with the
    header only if there are none.
    """
    keys = codes.where(~is_blank(code_col)).select(key(code_col).alias("k")).distinct()
    staged = stage_styles(tickets, styles, sku_lookups, keys, store_id).select("seq", *STAGING_COLUMNS)
    if folder:
        staged = materialize(staged, "extract")
        request = staged.sparkSession.createDataFrame([(code_col,)], "request_id string")
        write_staging_files(staged.withColumn("request_id", F.lit(code_col)), folder, request)
    return staged


# Reference SQL (DuckDB, tables as views under their names) for the extract.
_HEADER_SELECT = f"""
    style AS product, '' AS search_keywords, description AS name, {sql.price_text('price')} AS price,
    {sql.item_type_of('typ', 'of2')} AS item_type, '' AS upc, '' AS primary_barcode, '' AS size,
    '' AS width, '' AS color, {sql.quoted('brand')} AS brand, {sql.quoted('of6')} AS pref_vendor,
    1 AS row_priority"""

_VARIANT_SELECT = f"""
    b.style AS product, '' AS search_keywords, '' AS name, {sql.price_text('b.price')} AS price,
    '' AS item_type, coalesce({sql.barcode('l.lookup')}, '') AS upc,
    {sql.barcode('b.lookup')} AS primary_barcode, {sql.size_of('b.siz')} AS size,
    coalesce(b.attr2, '') AS width, {sql.color_of('b.attr1')} AS color,
    {sql.quoted('b.brand')} AS brand, {sql.quoted('b.of6')} AS pref_vendor, 0 AS row_priority"""

_REPRESENTATIVE_ORDER = (
    f"{sql.key('description')} NULLS FIRST, price NULLS FIRST, sku_id NULLS FIRST, store_id NULLS FIRST"
)

STAGING_HEADER_ROWS_SQL = f"""
WITH e AS ({sql.ELIGIBLE_TICKETS}),
     h AS (SELECT *, row_number() OVER (PARTITION BY {sql.key('style')} ORDER BY {_REPRESENTATIVE_ORDER}) AS rn
           FROM e WHERE style IS NOT NULL)
SELECT {_HEADER_SELECT} FROM h WHERE rn = 1
"""

STAGING_VARIANT_ROWS_SQL = f"""
WITH e AS ({sql.ELIGIBLE_TICKETS})
SELECT {_VARIANT_SELECT}
FROM e b LEFT JOIN sku_lookups l ON l.sku_id = b.sku_id AND l.typ = 1
"""

UNION_STAGING_SQL = f"""
SELECT * FROM ({STAGING_HEADER_ROWS_SQL}) UNION ALL SELECT * FROM ({STAGING_VARIANT_ROWS_SQL})
"""

_SEQ_ORDER = ", ".join(
    [f"{sql.key(c)} NULLS FIRST" for c in ("brand", "product", "color", "size", "width")]
    + ["row_priority DESC NULLS LAST"]
    + [f"{c} NULLS FIRST" for c in STAGING_COLUMNS if c != "row_priority"]
)


def extract_sql(keys_sql: str) -> str:
    """The extract for (request_id, k) keys given by ``keys_sql``."""
    return f"""
WITH e AS ({sql.ELIGIBLE_TICKETS}),
     keys AS ({keys_sql}),
     base AS (SELECT k.request_id, e.* FROM e JOIN keys k ON {sql.key('e.style')} = k.k),
     h AS (SELECT *, row_number() OVER (
             PARTITION BY request_id, {sql.key('style')} ORDER BY {_REPRESENTATIVE_ORDER}) AS rn
           FROM base),
     staged AS (
       SELECT request_id, {_HEADER_SELECT} FROM h WHERE rn = 1
       UNION ALL
       SELECT b.request_id, {_VARIANT_SELECT}
       FROM base b LEFT JOIN sku_lookups l ON l.sku_id = b.sku_id AND l.typ = 1)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_SEQ_ORDER}) AS seq,
       {', '.join(STAGING_COLUMNS)}
FROM staged
"""


EXTRACT_STAGING_SQL = extract_sql(sql.request_keys_of("style"))

EXTRACT_TO_FILES_SQL = f"""
SELECT r.request_id,
       count(*) FILTER (s.row_priority = 1) AS product_rows,
       count(*) FILTER (s.row_priority = 0) AS variant_rows
FROM (SELECT DISTINCT request_id FROM request_keys WHERE kind = 'style' AND request_id IS NOT NULL) r
LEFT JOIN ({EXTRACT_STAGING_SQL}) s USING (request_id)
GROUP BY r.request_id
"""
