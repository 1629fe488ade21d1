"""Column-level table operations: conforming, placeholders, layout and blanks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def ident(name: str) -> str:
    """SQL identifier for an exact column name, even with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col(ident(name))


def select_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Projects columns by exact name in one call."""
    return df.selectExpr(*[ident(n) for n in names])


def whole_number_sql(expr: str) -> str:
    """SQL text of a number written as text as a long; a fraction is cut off, junk gives null."""
    return f"coalesce(try_cast({expr} AS BIGINT), try_cast(try_cast({expr} AS DECIMAL(38, 9)) AS BIGINT))"


def conform_columns(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Forces a column list: schema order, absent columns as typed nulls, extras dropped.

    Present columns of another type are converted with ``try_cast``, so junk becomes
    null instead of failing the job; numbers written as text may have a decimal point or an
    exponent, and those bound for an integer column lose their fraction ('8.0' and '8.9' give
    8, '1e3' gives 1000). Nested values bound for a string column (a blob exported as an
    object) become their JSON text. Columns named in ``keep`` (such as row-order columns)
    are carried after the schema block when present.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        target = field.dataType.simpleString()
        if field.name not in present:
            exprs.append(f"CAST(NULL AS {target}) AS {ident(field.name)}")
        elif present[field.name] == field.dataType:
            exprs.append(ident(field.name))
        elif isinstance(field.dataType, T.StringType) and isinstance(
                present[field.name], (T.StructType, T.MapType, T.ArrayType)):
            exprs.append(f"to_json({ident(field.name)}) AS {ident(field.name)}")
        elif isinstance(field.dataType, T.LongType) and isinstance(present[field.name], T.StringType):
            exprs.append(f"{whole_number_sql(ident(field.name))} AS {ident(field.name)}")
        else:
            exprs.append(f"try_cast({ident(field.name)} AS {target}) AS {ident(field.name)}")
    exprs += [ident(k) for k in keep if k in present and k not in schema.fieldNames()]
    return df.selectExpr(*exprs)


def null_placeholders(df: DataFrame, placeholder: str = "nan") -> DataFrame:
    """Nulls string cells equal to the placeholder exactly (whole cell, case-sensitive)."""
    lit = "'" + placeholder.replace("'", "''") + "'"
    return df.selectExpr(*[
        f"CASE WHEN {ident(f.name)} = {lit} THEN NULL ELSE {ident(f.name)} END AS {ident(f.name)}"
        if isinstance(f.dataType, T.StringType) else ident(f.name)
        for f in df.schema.fields
    ])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trims and lower-cases column names."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Maps export names to report names, ignoring names the table does not have."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def ensure_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Adds every absent schema column as a typed null; other columns stay."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def prune_columns(df: DataFrame, drop: Iterable[str]) -> DataFrame:
    """Drops listed columns that exist, ignoring absent names."""
    names = [c for c in drop if c in df.columns]
    return df.drop(*names) if names else df


def order_columns(df: DataFrame, fixed: Sequence[str], rest: Sequence[str] | None = None) -> DataFrame:
    """Fixed block first (those present), then the rest in name order or as given."""
    head = [c for c in fixed if c in df.columns]
    tail = list(rest) if rest is not None else sorted(c for c in df.columns if c not in head)
    return select_names(df, head + tail)


def fill_blanks(df: DataFrame) -> DataFrame:
    """Shows missing strings as ''; numbers and booleans stay null."""
    return df.selectExpr(*[
        f"coalesce({ident(f.name)}, '') AS {ident(f.name)}" if isinstance(f.dataType, T.StringType)
        else ident(f.name)
        for f in df.schema.fields
    ])


def empty_report(spark, schema: T.StructType, options: Sequence[str] = ()) -> DataFrame:
    """A zero-row report with its fixed block and one string column per option."""
    fields = list(schema.fields) + [T.StructField(o, T.StringType(), True) for o in options]
    return spark.createDataFrame([], T.StructType(fields))
