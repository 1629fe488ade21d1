"""Evidence-level plans: the cleaned Evidence report, ranked rows and usage facts.

Evidence is the largest export. Everything here is a projection (no shuffle) or an
aggregate with map-side partial aggregation, so a device holding a large share of
the rows is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from estate_audit import schemas
from estate_audit.functions.keys import has_text, normalize_key, present
from estate_audit.functions.usage import rank_symbol, result_rank
from estate_audit.operators.columns import conform_columns, null_placeholders
from estate_audit.operators.options import max_rank
from estate_audit.operators.rows import ORDER_COLS, drop_order
from estate_audit.plans import sql_text

KEYS = ("device_key", "db_key")
FACT_KEYS = ("device_key", "db_key", "opt_key")
BLANK_DBIDS = ("", "nan", "0")


def clean_evidence(evidence: DataFrame) -> DataFrame:
    """The 24 standard columns (plus row order when present), with exact "nan" nulled."""
    return null_placeholders(conform_columns(evidence, schemas.EVIDENCE, keep=ORDER_COLS))


def evidence_report(evidence: DataFrame) -> DataFrame:
    """Evidence report: every row in the fixed 24-column layout, "nan" nulled."""
    return drop_order(clean_evidence(evidence))


def with_keys(clean: DataFrame) -> DataFrame:
    """Adds normalized device, database and option keys and the usage rank and symbol."""
    return clean.withColumns({
        "device_key": normalize_key("device_name"),
        "db_key": normalize_key("database_name"),
        "opt_key": normalize_key("option_name"),
        "rank": result_rank("result"),
    }).withColumn("symbol", rank_symbol("rank"))


RAW_NAMES = {"device_key": "device_name", "db_key": "database_name", "opt_key": "option_name"}


def keyed_where_present(clean: DataFrame, *keys: str) -> DataFrame:
    """Rows whose listed keys are neither null nor '', with keys, rank and symbol."""
    return with_keys(clean.where(reduce(lambda a, b: a & b, [has_text(RAW_NAMES[k]) for k in keys])))


def evidence_ranked(clean: DataFrame) -> DataFrame:
    """Each evidence row with raw names, normalized keys, rank and symbol."""
    return with_keys(clean).select(
        "device_name", "database_name", "option_name", "result",
        "device_key", "db_key", "opt_key", "rank", "symbol",
    )


def evidence_summary(clean: DataFrame) -> DataFrame:
    """All that the reports need of evidence, from one scan: the strongest usage per
    normalized (device, database, option) and usable database id.

    Keys that a row lacks, and blank ids, are null; a device or database named by white space
    alone has the key ''. Usage facts, database ids and option names derive from this aggregate.
    """
    rows = with_keys(clean.withColumn("dbid", usable_dbid())).withColumn("opt_key", F.when(present("opt_key"), F.col("opt_key")))
    rows = rows.where(F.col("opt_key").isNotNull() | F.col("dbid").isNotNull())
    return rows.groupBy(*FACT_KEYS, "dbid").agg(F.max("rank").cast("int").alias("rank"))


def facts_of_summary(summary: DataFrame) -> DataFrame:
    """The usage facts (see ``usage_facts``) within an evidence summary."""
    named = summary.where(present("device_key") & present("db_key") & F.col("opt_key").isNotNull())
    return max_rank(named, list(KEYS), option="opt_key")


def dbids_of_summary(summary: DataFrame) -> DataFrame:
    """The usable database ids (see ``usable_dbids``) within an evidence summary."""
    named = summary.where("device_key IS NOT NULL AND db_key IS NOT NULL AND dbid IS NOT NULL")
    return named.select(*KEYS, "dbid").distinct()


def usage_facts(clean: DataFrame) -> DataFrame:
    """Strongest usage per normalized (device, database, option) with all keys present."""
    ranked = keyed_where_present(clean, *FACT_KEYS)
    return max_rank(ranked.select(*FACT_KEYS, "rank"), list(KEYS), option="opt_key")


OPTION_USAGE_FACTS_SQL = r"""
WITH e AS (
  SELECT
    lower(regexp_replace(CASE WHEN device_name = 'nan' THEN NULL ELSE device_name END,
          '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS device_key,
    lower(regexp_replace(CASE WHEN database_name = 'nan' THEN NULL ELSE database_name END,
          '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS db_key,
    lower(regexp_replace(CASE WHEN option_name = 'nan' THEN NULL ELSE option_name END,
          '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS opt_key,
    CASE lower(CASE WHEN result = 'nan' THEN NULL ELSE result END)
      WHEN 'used' THEN 4 WHEN 'historical' THEN 3 WHEN 'cloned' THEN 2 WHEN 'verify' THEN 1
      ELSE 0 END AS rank
  FROM option_evidence
)
SELECT device_key, db_key, opt_key, CAST(max(rank) AS INTEGER) AS rank,
  CASE max(rank) WHEN 4 THEN '+' WHEN 3 THEN '~' WHEN 2 THEN '#' WHEN 1 THEN '^' ELSE '' END AS symbol
FROM e
WHERE device_key IS NOT NULL AND device_key <> '' AND db_key IS NOT NULL AND db_key <> ''
  AND opt_key IS NOT NULL AND opt_key <> ''
GROUP BY device_key, db_key, opt_key
"""


def result_vocabulary(clean: DataFrame) -> DataFrame:
    """Each distinct raw result word (null included), its rank and its row count."""
    return (
        clean.groupBy("result").agg(F.count(F.lit(1)).alias("rows"))
        .select("result", result_rank("result").alias("rank"), "rows")
    )


EVIDENCE_RESULT_VOCABULARY_SQL = r"""
SELECT r AS result,
  CAST(CASE lower(r) WHEN 'used' THEN 4 WHEN 'historical' THEN 3 WHEN 'cloned' THEN 2
       WHEN 'verify' THEN 1 ELSE 0 END AS INTEGER) AS rank,
  CAST(count(*) AS BIGINT) AS rows
FROM (SELECT CASE WHEN result = 'nan' THEN NULL ELSE result END AS r FROM option_evidence)
GROUP BY r
"""


def option_names(facts: DataFrame) -> list[str]:
    """Sorted distinct option names (``opt_key``) of facts or of an evidence summary: the
    option columns of every report.

    Only the names reach the driver, because the report schemas depend on them.
    """
    return sorted(r.opt_key for r in facts.where("opt_key IS NOT NULL").select("opt_key").distinct().collect())


def option_catalog(clean: DataFrame) -> DataFrame:
    """Every option in evidence: row volume, database coverage, databases where used, spellings."""
    keyed = keyed_where_present(clean, "opt_key")
    spellings = (
        keyed.groupBy("opt_key", "option_name").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("opt_key").agg(
            F.sum("_n").cast("long").alias("evidence_rows"),
            F.array_sort(F.collect_list("option_name")).alias("spellings"),
        )
    )
    coverage = (
        usage_facts(clean).groupBy("opt_key").agg(
            F.count(F.lit(1)).alias("databases"),
            F.count(F.when(F.col("rank") == 4, F.lit(1))).alias("used_databases"),
        )
    )
    return (
        spellings.join(coverage, "opt_key", "left")
        .select(
            F.col("opt_key").alias("option"), "evidence_rows",
            F.coalesce("databases", F.lit(0)).cast("long").alias("databases"),
            F.coalesce("used_databases", F.lit(0)).cast("long").alias("used_databases"),
            "spellings",
        )
    )


def distinct_dbids(clean: DataFrame) -> DataFrame:
    """Distinct (device_key, db_key, dbid), null keys and null ids included."""
    return with_keys(clean).select("device_key", "db_key", "dbid").distinct()


DISTINCT_DATABASE_DBIDS_SQL = r"""
SELECT DISTINCT
  lower(regexp_replace(CASE WHEN device_name = 'nan' THEN NULL ELSE device_name END,
        '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS device_key,
  lower(regexp_replace(CASE WHEN database_name = 'nan' THEN NULL ELSE database_name END,
        '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS db_key,
  CASE WHEN dbid = 'nan' THEN NULL ELSE dbid END AS dbid
FROM option_evidence
"""


def usable_dbids(clean: DataFrame) -> DataFrame:
    """Distinct non-blank ids per database key; null, '', 'nan' and '0' are blank.

    A key may be '' here, from a name of white space alone; only null names have no ids.
    """
    named = F.col("device_name").isNotNull() & F.col("database_name").isNotNull()
    return with_keys(clean.where(usable_dbid().isNotNull() & named)).select("device_key", "db_key", "dbid").distinct()


def usable_dbid() -> Column:
    """The row's database id, or null where it is blank."""
    return F.when(~F.col("dbid").isin(*BLANK_DBIDS), F.col("dbid"))


def first_dbids(ids: DataFrame) -> DataFrame:
    """The chosen id per database key: the smallest of its usable ids in string order.

    It is picked with a window group limit over the distinct ids, so no sort runs over the
    evidence rows themselves.
    """
    first = Window.partitionBy(*KEYS).orderBy("dbid")
    return ids.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def conflicting_dbids(clean: DataFrame) -> DataFrame:
    """Databases whose evidence carries two or more usable ids, with the chosen one."""
    return (
        usable_dbids(clean).where(present("device_key") & present("db_key")).groupBy(*KEYS)
        .agg(F.array_sort(F.collect_list("dbid")).alias("dbids"))
        .where(F.size("dbids") >= 2)
        .withColumn("chosen", F.element_at("dbids", 1))
    )


def approx_option_device_counts(clean: DataFrame, size_bits: int = 14) -> DataFrame:
    """Estimated distinct devices with any usage, per option (HyperLogLog sketch).

    A sketch of 2^14 registers has a standard error under 1%, and small sets are kept
    nearly exact, so estimates stay inside a 5% error bound. Options without usage give 0.
    """
    options = keyed_where_present(clean, "opt_key").select(F.col("opt_key").alias("option")).distinct()
    used = (
        keyed_where_present(clean, "opt_key", "device_key").where(F.col("rank") >= 1)
        .groupBy(F.col("opt_key").alias("option"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_key", size_bits)).alias("_n"))
    )
    return options.join(used, "option", "left").select(
        "option", F.coalesce("_n", F.lit(0)).cast("double").alias("devices_estimate"))


def evidence_orphans(clean: DataFrame, installed: DataFrame) -> DataFrame:
    """Evidence rows that match no installed database on normalized keys.

    Installed keys are joined as they are, repeats included: an aggregate below the join
    would keep Spark from splitting a database that holds much of the evidence.
    """
    db_keys = (
        installed.select(normalize_key("device_name").alias("device_key"),
                         normalize_key("database_name").alias("db_key"))
        .where(present("device_key") & present("db_key"))
    )
    return (
        with_keys(clean).join(db_keys, list(KEYS), "left_anti")
        .select("device_name", "database_name", "option_name", "result", "dbid", "last_sample_date")
    )


EVIDENCE_ORPHANS_SQL = r"""
WITH e AS (
  SELECT *,
    lower(regexp_replace(dn, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS device_key,
    lower(regexp_replace(bn, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS db_key
  FROM (SELECT
      CASE WHEN device_name = 'nan' THEN NULL ELSE device_name END AS dn,
      CASE WHEN database_name = 'nan' THEN NULL ELSE database_name END AS bn,
      CASE WHEN option_name = 'nan' THEN NULL ELSE option_name END AS option_name,
      CASE WHEN result = 'nan' THEN NULL ELSE result END AS result,
      CASE WHEN dbid = 'nan' THEN NULL ELSE dbid END AS dbid,
      CASE WHEN last_sample_date = 'nan' THEN NULL ELSE last_sample_date END AS last_sample_date
    FROM option_evidence)
), d AS (
  SELECT DISTINCT
    lower(regexp_replace(device_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS device_key,
    lower(regexp_replace(database_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS db_key
  FROM installed_databases
)
SELECT dn AS device_name, bn AS database_name, option_name, result, dbid, last_sample_date
FROM e
WHERE device_key IS NULL OR device_key = '' OR db_key IS NULL OR db_key = ''
  OR NOT EXISTS (SELECT 1 FROM d WHERE d.device_key = e.device_key AND d.db_key = e.db_key)
"""


EVIDENCE_REPORT_SQL = sql_text.CLEAN_EVIDENCE

EVIDENCE_RANKED_SQL = f"""
SELECT device_name, database_name, option_name, result, device_key, db_key, opt_key, rank,
  {sql_text.symbol('rank')} AS symbol
FROM ({sql_text.KEYED_EVIDENCE})
"""

OPTION_CATALOG_SQL = f"""
WITH k AS ({sql_text.KEYED_EVIDENCE}),
f AS ({sql_text.FACTS}),
s AS (
  SELECT opt_key, CAST(sum(n) AS BIGINT) AS evidence_rows, list(option_name ORDER BY option_name) AS spellings
  FROM (SELECT opt_key, option_name, count(*) AS n FROM k WHERE {sql_text.present('opt_key')}
        GROUP BY opt_key, option_name)
  GROUP BY opt_key
),
c AS (
  SELECT opt_key, count(*) AS databases, count(*) FILTER (WHERE rank = 4) AS used_databases
  FROM f GROUP BY opt_key
)
SELECT s.opt_key AS option, s.evidence_rows, CAST(coalesce(c.databases, 0) AS BIGINT) AS databases,
  CAST(coalesce(c.used_databases, 0) AS BIGINT) AS used_databases, s.spellings
FROM s LEFT JOIN c ON s.opt_key = c.opt_key
"""

CONFLICTING_DBIDS_SQL = f"""
WITH u AS (
  SELECT DISTINCT device_key, db_key, dbid FROM ({sql_text.KEYED_EVIDENCE})
  WHERE {sql_text.present('device_key')} AND {sql_text.present('db_key')}
    AND dbid IS NOT NULL AND dbid NOT IN ('', 'nan', '0')
)
SELECT device_key, db_key, list(dbid ORDER BY dbid) AS dbids, min(dbid) AS chosen
FROM u GROUP BY device_key, db_key HAVING count(*) >= 2
"""
