"""Database-level plans: installed databases, their ids and usage symbols.

Installed databases are matched to evidence on normalized names, but stay separate
rows on their raw names: 'VM-A' and 'vm-a' share evidence yet are two devices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from estate_audit import schemas
from estate_audit.functions.keys import normalize_key, present
from estate_audit.operators.columns import fill_blanks, select_names
from estate_audit.operators.options import attach_symbols, check_option_names, pivot_symbols
from estate_audit.operators.rows import ORDER_COLS, ORDER_FILE, ORDER_ROW, drop_order, first_per_key, global_position
from estate_audit.plans.evidence import KEYS, first_dbids
from estate_audit.plans import sql_text

PAIR = ("device_name", "database_name")
DETAIL_COLUMNS = [c for c in schemas.INSTALLED_DATABASES.fieldNames() if c != "product_name"]


def dedupe_installed(installed: DataFrame) -> DataFrame:
    """One row per raw (device_name, database_name), from its first row in table order.

    Keeps the row-order columns of that first row for report ordering.
    """
    first = first_per_key(installed, list(PAIR))
    return first.select(*DETAIL_COLUMNS, *ORDER_COLS)


def database_devices(installed: DataFrame) -> DataFrame:
    """Distinct non-null raw device names hosting an installed database."""
    return installed.where(F.col("device_name").isNotNull()).select("device_name").distinct()


DATABASE_DEVICES_SQL = """
SELECT DISTINCT device_name FROM installed_databases WHERE device_name IS NOT NULL
"""


def installed_keys(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({
        "device_key": normalize_key("device_name"),
        "db_key": normalize_key("database_name"),
    })


def database_option_symbols(installed: DataFrame, facts: DataFrame) -> DataFrame:
    """Long form of the Database Details option columns: (raw pair, option, rank, symbol)."""
    pairs = installed.where(F.col("device_name").isNotNull() & F.col("database_name").isNotNull()) \
        .select(*PAIR).distinct()
    return (
        installed_keys(pairs).join(facts, list(KEYS), "inner")
        .select(*PAIR, F.col("opt_key").alias("option"), "rank", "symbol")
    )


def database_dbid_choice(installed: DataFrame, dbids: DataFrame) -> DataFrame:
    """One id per raw pair: the smallest of its ids in ``dbids`` (``evidence.usable_dbids``), else null."""
    pairs = installed.select(*PAIR).distinct()
    return (
        installed_keys(pairs).join(first_dbids(dbids), list(KEYS), "left")
        .select(*PAIR, "dbid")
    )


def database_option_matrix(facts: DataFrame, options: Sequence[str]) -> DataFrame:
    """Wide symbol matrix per normalized (device, database) found in evidence."""
    check_option_names(options, list(KEYS))
    return pivot_symbols(facts.withColumnRenamed("opt_key", "option"), list(KEYS), options)


def database_details(installed: DataFrame, dbids: DataFrame, facts: DataFrame,
                     options: Sequence[str]) -> DataFrame:
    """Database Details rows with the row-order columns of each pair's first appearance."""
    check_option_names(options, schemas.DATABASE_DETAILS_FIXED.fieldNames())
    base = installed_keys(dedupe_installed(installed))
    with_id = base.join(first_dbids(dbids), list(KEYS), "left")
    with_symbols = attach_symbols(with_id, list(KEYS), facts.withColumnRenamed("opt_key", "option"),
                                  options)
    cols = schemas.DATABASE_DETAILS_FIXED.fieldNames()
    return fill_blanks(select_names(with_symbols, [*cols, *options, *ORDER_COLS]))


def database_details_report(installed: DataFrame, dbids: DataFrame, facts: DataFrame,
                            options: Sequence[str]) -> DataFrame:
    """Database Details report: metadata, chosen id and one symbol column per option."""
    return drop_order(database_details(installed, dbids, facts, options))


def sort_database_details(details: DataFrame) -> DataFrame:
    """Database Details in write order (rows with an id first, then by first appearance),
    as a range-partitioned sort; the row-order columns are dropped afterwards."""
    return drop_order(details.orderBy((F.col("dbid") == "").cast("int"), ORDER_FILE, ORDER_ROW))


def ordered_database_details(details: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """Write order of Database Details: rows with an id first, then by first appearance.

    Positions are computed per block of ``bucket_rows`` source rows and offset by
    the counts of earlier blocks, so no single task numbers the whole report.
    """
    keyed = details.withColumns({
        "_no_id": (F.col("dbid") == "").cast("int"),
        "_block": F.floor(F.col(ORDER_ROW) / F.lit(bucket_rows)),
    })
    numbered = global_position(
        keyed, order=["_no_id", ORDER_FILE, ORDER_ROW], bucket=["_no_id", ORDER_FILE, "_block"])
    return numbered.select("position", "device_name", "database_name", "dbid")


DATABASE_OPTION_SYMBOLS_SQL = f"""
SELECT device_name, database_name, option, rank, {sql_text.symbol('rank')} AS symbol
FROM ({sql_text.DB_SYMBOLS})
"""

DATABASE_DBID_CHOICE_SQL = f"""
WITH p AS (
  SELECT DISTINCT device_name, database_name FROM installed_databases
), c AS (
  SELECT device_key, db_key, min(dbid) AS dbid FROM ({sql_text.KEYED_EVIDENCE})
  WHERE dbid IS NOT NULL AND dbid NOT IN ('', 'nan', '0')
  GROUP BY device_key, db_key
)
SELECT p.device_name, p.database_name, c.dbid
FROM p LEFT JOIN c ON {sql_text.key('p.device_name')} = c.device_key
  AND {sql_text.key('p.database_name')} = c.db_key
"""
