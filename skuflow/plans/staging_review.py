"""Work on hand-made staging files before their import.

* What do they lack or say differently than the point-of-sale tables would?
* Fill in what those tables know.
* Which import rows would collide in the storefront?
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import is_blank, key, text_or_empty
from skuflow.operators.runs import drop_unbarcoded_variants, segment_product_runs, valid_file_rows
from skuflow.plans.extract import STAGING_COLUMNS, STAGING_HEADER_ROWS_SQL, STAGING_VARIANT_ROWS_SQL
from skuflow.plans.importer import KNOWN_ITEM_TYPES, import_rows_sql, staging_runs, variant_options
from skuflow.session import materialize

COMPARED_FIELDS = ("price", "upc", "size", "width", "color")
# Digits with at most two decimals: such prices compare as numbers.
PLAIN_PRICE = r"^[0-9]{1,30}(\.[0-9]{1,2})?$"


def _compared(field: str) -> Column:
    value = F.rtrim(text_or_empty(field))
    if field != "price":
        return value
    return F.when(value.rlike(PLAIN_PRICE), F.expr("try_cast(rtrim(price) AS decimal(38,2))").cast("string")).otherwise(value)


def _variants(rows: DataFrame, *groups: str) -> DataFrame:
    """The set of values of each compared field, per variant: key() of product and barcode."""
    variants = rows.where(~is_blank("product") & ~is_blank("primary_barcode"))
    return variants.groupBy(*groups, key("product").alias("_p"), key("primary_barcode").alias("_b")).agg(
        F.struct(*[F.sort_array(F.collect_set(_compared(c))).alias(c) for c in COMPARED_FIELDS]).alias("_values")
    )


def compare_staging_to_extract(staging: DataFrame, variants: DataFrame) -> DataFrame:
    """Where staging files differ from the extract's ``variants`` of the same products.

    A file's variants are compared with all variants of every product that occurs
    in the file. One row per file, variant and field: ``primary_barcode`` for a
    variant that only one side has, else each field whose sets of values differ.
    Files of the older layout, without colours, are not blamed for them.
    Columns: file_name, product, primary_barcode, field, file_values, extract_values.
    """
    files = staging.groupBy("file_name").agg((F.count("color") > 0).alias("_colored"))
    products = staging.where(~is_blank("product")).select("file_name", key("product").alias("_p")).distinct()
    expected = products.join(_variants(variants).withColumnRenamed("_values", "_expected"), "_p")
    both = _variants(staging, "file_name").join(expected, ["file_name", "_p", "_b"], "full").join(files, "file_name")
    nothing = F.array().cast("array<string>")

    def side(values: str, field: str) -> Column:
        own = F.when(F.col(values).isNull(), nothing).otherwise(F.array("_b"))
        return own if field == "primary_barcode" else F.col(f"{values}.{field}")

    def difference(field: str) -> Column:
        on_both = F.col("_values").isNotNull() & F.col("_expected").isNotNull()
        if field == "primary_barcode":
            found = ~on_both
        else:
            found = on_both & (side("_values", field) != side("_expected", field))
            found = found & F.col("_colored") if field == "color" else found
        values = side("_values", field).alias("file_values"), side("_expected", field).alias("extract_values")
        return F.when(found, F.struct(F.lit(field).alias("field"), *values))

    fields = F.array(*[difference(field) for field in ("primary_barcode", *COMPARED_FIELDS)])
    found = both.select("file_name", "_p", "_b", F.explode(F.array_compact(fields)).alias("_d"))
    return found.select("file_name", F.col("_p").alias("product"), F.col("_b").alias("primary_barcode"), "_d.*")


HEADER_FILLED = ("name", "price", "item_type", "brand", "pref_vendor")
VARIANT_FILLED = ("price", "upc", "primary_barcode", "size", "width", "color", "brand", "pref_vendor")


def _known_values(rows: DataFrame, kind: str, columns: tuple[str, ...], code: str | None = None) -> DataFrame:
    """Least non-blank value of each column per product and, if given, per ``code``."""
    there = rows.where(~is_blank("product"))
    there = there.where(~is_blank(code)) if code else there
    second = key(code) if code else F.lit("")
    least = [F.min(F.when(~is_blank(c), F.col(c))).alias(f"_known_{c}") for c in columns]
    found = there.groupBy(key("product").alias("_p"), second.alias("_code")).agg(*least)
    return found.withColumn("_kind", F.lit(kind))


def complete_staging(staging: DataFrame, headers: DataFrame, variants: DataFrame) -> DataFrame:
    """Staging rows with blank values filled from the extract's ``headers`` and ``variants``.

    Run headers take the values of their product, other rows those of the variant
    with the same product and barcode, or UPC where the file has no barcode. An
    item type of a header that is not '1' to '5' counts as blank. What nothing is
    known about stays, null as ''. Columns: file_name, rec_no and the 13 staging
    columns.
    """
    known = (
        _known_values(headers, "header", HEADER_FILLED)
        .unionByName(_known_values(variants, "barcode", VARIANT_FILLED, "primary_barcode"), allowMissingColumns=True)
        .unionByName(_known_values(variants, "upc", VARIANT_FILLED, "upc"), allowMissingColumns=True)
    )
    has_barcode, has_upc = ~is_blank("primary_barcode"), ~is_blank("upc")
    rows = segment_product_runs(staging).withColumns(
        {
            "_kind": F.when(F.col("is_header"), "header").when(has_barcode, "barcode").when(has_upc, "upc"),
            "_code": F.when(F.col("is_header"), "").when(has_barcode, key("primary_barcode")).otherwise(key("upc")),
            "_p": F.when(~is_blank("product"), key("product")),
        }
    )
    joined = rows.join(known, ["_kind", "_p", "_code"], "left")

    def filled(column: str) -> Column:
        value = F.col(column)
        if column not in HEADER_FILLED + VARIANT_FILLED:
            return text_or_empty(value)
        missing = is_blank(value)
        if column == "item_type":
            missing = missing | (F.col("is_header") & ~value.isin(*KNOWN_ITEM_TYPES))
        return F.when(missing, F.coalesce(f"_known_{column}", value, F.lit(""))).otherwise(value)

    return joined.select("file_name", "rec_no", *[filled(c).alias(c) for c in STAGING_COLUMNS])


def import_conflicts(staging: DataFrame) -> DataFrame:
    """Import rows that would collide in the storefront, over all valid files.

    ``code`` 'product': another product row has the same SKU; 'sku': another
    variant row has it; 'options': a variant of the same run with another SKU has
    the same options. Codes and options compare by key(). ``row_count`` counts the
    rows that share the value, this one included.
    Columns: code, file_name, rec_no, value, row_count.
    """
    included = drop_unbarcoded_variants(valid_file_rows(staging_runs(staging)))
    sku = F.when(F.col("is_header"), F.col("product")).otherwise(F.col("primary_barcode"))
    options = F.when(~F.col("is_header"), variant_options())
    rows = materialize(
        included.select("file_name", "rec_no", "run_start", "is_header", sku.alias("sku"), options.alias("options")),
        "import_skus",
    )
    products, variants = rows.where("is_header").where(~is_blank("sku")), rows.where("NOT is_header")

    def shared(code: str, own: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
        keyed = own.withColumn("_k", key(value))
        distinct = F.min(key("sku")) != F.max(key("sku")) if value == "options" else F.count(F.lit(1)) > 1
        counts = keyed.groupBy("_k", *groups).agg(F.count(F.lit(1)).alias("row_count"), distinct.alias("_clash"))
        found = keyed.join(counts.where("_clash"), ["_k", *groups])
        return found.select(F.lit(code).alias("code"), "file_name", "rec_no", F.col(value).alias("value"), "row_count")

    in_runs = variants.where(F.col("run_start").isNotNull())
    return (
        shared("product", products, "sku")
        .unionByName(shared("sku", variants, "sku"))
        .unionByName(shared("options", in_runs, "options", ("file_name", "run_start")))
    )


# Reference SQL (DuckDB, tables as views under their names).
def _compared_sql(field: str) -> str:
    value = f"rtrim(coalesce({field}, ''))"
    if field != "price":
        return value
    return f"CASE WHEN regexp_matches({value}, '{PLAIN_PRICE}') THEN CAST(CAST({value} AS DECIMAL(38,2)) AS VARCHAR) ELSE {value} END"


_SETS = ", ".join(f"list_sort(list(DISTINCT {_compared_sql(c)})) AS {c}" for c in COMPARED_FIELDS)
_VARIANT = f"NOT {sql.blank('product')} AND NOT {sql.blank('primary_barcode')}"

COMPARE_STAGING_SQL = f"""
WITH f AS (SELECT file_name, {sql.key('product')} AS p, {sql.key('primary_barcode')} AS b, {_SETS}
           FROM staging_rows WHERE {_VARIANT} GROUP BY ALL),
     x AS (SELECT {sql.key('product')} AS p, {sql.key('primary_barcode')} AS b, {_SETS}
           FROM ({STAGING_VARIANT_ROWS_SQL}) WHERE {_VARIANT} GROUP BY ALL),
     e AS (SELECT n.file_name, x.* FROM x JOIN (
             SELECT DISTINCT file_name, {sql.key('product')} AS p FROM staging_rows WHERE NOT {sql.blank('product')}) n
           ON n.p = x.p),
     colored AS (SELECT file_name FROM staging_rows GROUP BY 1 HAVING count(color) > 0)
SELECT coalesce(f.file_name, e.file_name) AS file_name, coalesce(f.p, e.p) AS product,
       coalesce(f.b, e.b) AS primary_barcode, 'primary_barcode' AS field,
       CASE WHEN f.b IS NULL THEN [] ELSE [f.b] END AS file_values,
       CASE WHEN e.b IS NULL THEN [] ELSE [e.b] END AS extract_values
FROM f FULL JOIN e ON f.file_name = e.file_name AND f.p = e.p AND f.b = e.b
WHERE f.b IS NULL OR e.b IS NULL
""" + "".join(
    f"""UNION ALL
SELECT f.file_name, f.p, f.b, '{c}', f.{c}, e.{c}
FROM f JOIN e ON f.file_name = e.file_name AND f.p = e.p AND f.b = e.b
WHERE f.{c} <> e.{c}{" AND f.file_name IN (SELECT file_name FROM colored)" if c == "color" else ""}
"""
    for c in COMPARED_FIELDS
)


def _filled_sql(column: str) -> str:
    sources = []
    if column in HEADER_FILLED:
        sources.append(f"CASE WHEN r.is_header THEN h.{column} END")
    if column in VARIANT_FILLED:
        sources.append(f"CASE WHEN NOT r.is_header THEN coalesce(b.{column}, u.{column}) END")
    if not sources:
        return f"coalesce(r.{column}, '') AS {column}"
    missing = sql.blank(f"r.{column}")
    if column == "item_type":
        missing = f"({missing} OR (r.is_header AND r.item_type NOT IN ('1', '2', '3', '4', '5')))"
    return f"CASE WHEN {missing} THEN coalesce({', '.join(sources)}, r.{column}, '') ELSE r.{column} END AS {column}"


def _least_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"min({c}) FILTER (NOT {sql.blank(c)}) AS {c}" for c in columns)


COMPLETE_STAGING_SQL = f"""
WITH {sql.STAGING_RUNS},
  v AS ({STAGING_VARIANT_ROWS_SQL}),
  h AS (SELECT {sql.key('product')} AS p, {_least_sql(HEADER_FILLED)} FROM ({STAGING_HEADER_ROWS_SQL})
        WHERE NOT {sql.blank('product')} GROUP BY 1),
  b AS (SELECT {sql.key('v.product')} AS p, {sql.key('v.primary_barcode')} AS k, {_least_sql(VARIANT_FILLED)} FROM v
        WHERE {_VARIANT} GROUP BY 1, 2),
  u AS (SELECT {sql.key('v.product')} AS p, {sql.key('v.upc')} AS k, {_least_sql(VARIANT_FILLED)} FROM v
        WHERE NOT {sql.blank('product')} AND NOT {sql.blank('upc')} GROUP BY 1, 2)
SELECT r.file_name, r.rec_no, {', '.join(_filled_sql(c) for c in STAGING_COLUMNS)}
FROM runs r
LEFT JOIN h ON h.p = {sql.key('r.product')}
LEFT JOIN b ON b.p = {sql.key('r.product')} AND b.k = {sql.key('r.primary_barcode')}
LEFT JOIN u ON {sql.blank('r.primary_barcode')} AND u.p = {sql.key('r.product')} AND u.k = {sql.key('r.upc')}
"""

IMPORT_CONFLICTS_SQL = f"""
WITH {import_rows_sql()},
  rows AS (SELECT i.*, r.run_start, {sql.key('i.sku')} AS k, {sql.key('i.options')} AS o
           FROM import_rows i JOIN runs r USING (file_name, rec_no)),
  p AS (SELECT *, count(*) OVER (PARTITION BY k) AS n FROM rows WHERE item = 'Product' AND NOT {sql.blank('sku')}),
  v AS (SELECT *, count(*) OVER (PARTITION BY k) AS n FROM rows WHERE item = 'Variant'),
  s AS (SELECT *, count(*) OVER w AS same, min(k) OVER w <> max(k) OVER w AS clash FROM v WHERE run_start IS NOT NULL
        WINDOW w AS (PARTITION BY file_name, run_start, o))
SELECT 'product' AS code, file_name, rec_no, sku AS value, n AS row_count FROM p WHERE n > 1
UNION ALL SELECT 'sku', file_name, rec_no, sku, n FROM v WHERE n > 1
UNION ALL SELECT 'options', file_name, rec_no, options, same FROM s WHERE clash
"""
