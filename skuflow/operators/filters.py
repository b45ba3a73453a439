"""Row filters of the extract, listing and audit jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions.text import key

# The store whose tickets feed the storefront.
DEFAULT_STORE = 1

# Seasons that are never put online: not stocked, discontinued, special order
# and blank.
EXCLUDED_SEASONS = ("NSTOCK", "DISCO", "SO", "")

# Stock of departments with this pattern in their name, in any case, is left
# out of the online catalog.
IMPULSE_PATTERN = "%impulse%"


def filter_store(tickets: DataFrame, store_id: int = DEFAULT_STORE) -> DataFrame:
    """Ticket rows of one store; the bare column comparison reaches the scan."""
    return tickets.where(F.col("store_id") == F.lit(store_id))


def active_condition(status_col: str = "status_finish"):
    return key(status_col) == F.lit("n")


def filter_active(styles: DataFrame) -> DataFrame:
    """Styles still active: finish status N in any case, trailing spaces ignored."""
    return styles.where(active_condition())


def season_condition(seasons: Iterable[str] = EXCLUDED_SEASONS, season_col: str = "of1"):
    keys = [s.lower().rstrip(" ") for s in seasons]
    c = F.col(season_col)
    return c.isNotNull() & ~key(c).isin(keys)


def exclude_seasons(df: DataFrame, seasons: Iterable[str] = EXCLUDED_SEASONS) -> DataFrame:
    """Drop rows of the excluded seasons; a null season drops too."""
    return df.where(season_condition(seasons))


def department_condition(pattern: str = IMPULSE_PATTERN, dept_col: str = "dept"):
    c = F.col(dept_col)
    return c.isNotNull() & ~c.ilike(pattern)


def exclude_departments(df: DataFrame, pattern: str = IMPULSE_PATTERN) -> DataFrame:
    """Drop rows whose department matches the pattern; a null department drops too."""
    return df.where(department_condition(pattern))


# Reference SQL (DuckDB, tables as views under their names) for the filters.
FILTER_STORE_SQL = "SELECT * FROM pos_tickets WHERE store_id = 1"

FILTER_ACTIVE_SQL = "SELECT * FROM pos_styles WHERE lower(rtrim(status_finish)) = 'n'"

EXCLUDE_SEASONS_SQL = """
SELECT sku_id, store_id, of1 FROM stock_report
WHERE of1 IS NOT NULL AND lower(rtrim(of1)) NOT IN ('nstock', 'disco', 'so', '')
"""

EXCLUDE_DEPARTMENTS_SQL = """
SELECT sku_id, store_id, dept FROM stock_report
WHERE dept IS NOT NULL AND lower(dept) NOT LIKE '%impulse%'
"""
