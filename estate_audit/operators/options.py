"""Option facts: the long (entity, option, rank) form, roll-ups and the wide matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from estate_audit.functions.usage import rank_symbol, rank_symbol_sql, symbol_rank
from estate_audit.operators.columns import ident, qcol


class OptionNameClash(ValueError):
    """An option's column name equals a fixed report column."""


def check_option_names(options: Sequence[str], fixed: Sequence[str]) -> None:
    clash = sorted(set(options) & set(fixed))
    if clash:
        raise OptionNameClash(f"option names clash with report columns: {clash}")


def max_rank(facts: DataFrame, keys: Sequence[str], option: str = "option") -> DataFrame:
    """Highest rank per key and option, with its symbol. A hash aggregate with
    map-side partial aggregation, so hot keys are combined before the shuffle."""
    return (
        facts.groupBy(*keys, option)
        .agg(F.max("rank").cast("int").alias("rank"))
        .withColumn("symbol", rank_symbol("rank"))
    )


def pivot_symbols(facts: DataFrame, keys: Sequence[str], options: Sequence[str]) -> DataFrame:
    """Long facts to one symbol column per option (given in order), '' where absent."""
    wide = facts.groupBy(*keys).pivot("option", list(options)).agg(F.max("rank"))
    return wide.selectExpr(*[ident(k) for k in keys],
                           *[f"{rank_symbol_sql(ident(o))} AS {ident(o)}" for o in options])


def attach_symbols(entities: DataFrame, key: str | Sequence[str], facts: DataFrame, options: Sequence[str],
                   fact_key: str | Sequence[str] | None = None) -> DataFrame:
    """Adds one symbol column per option to an entity table, '' where it has none.

    Facts are pivoted per distinct key before the join, so the join adds columns
    without multiplying entity rows. Null keys never match.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fkeys = keys if fact_key is None else ([fact_key] if isinstance(fact_key, str) else list(fact_key))
    if not options:
        return entities
    wide = pivot_symbols(facts, fkeys, options)
    wide = wide.selectExpr(*[f"{ident(f)} AS _fk{i}" for i, f in enumerate(fkeys)], *[ident(o) for o in options])
    cond = [qcol(k) == F.col(f"_fk{i}") for i, k in enumerate(keys)]
    joined = entities.join(wide, cond, "left")
    return joined.selectExpr(
        *[ident(c) for c in entities.columns],
        *[f"coalesce({ident(o)}, '') AS {ident(o)}" for o in options],
    )


def option_facts(report: DataFrame, keys: Sequence[str], options: Sequence[str]) -> DataFrame:
    """A wide report's option columns back to long (key..., option, rank, symbol) facts.

    Blank cells are left out, so this undoes ``attach_symbols`` for the cells it filled.
    """
    if not options:
        return report.select(*[qcol(k) for k in keys]).limit(0).withColumns(
            {"option": F.lit(None).cast("string"), "rank": F.lit(None).cast("int"),
             "symbol": F.lit(None).cast("string")})
    long = report.select(*[qcol(k) for k in keys], *[qcol(o) for o in options]).unpivot(
        [qcol(k) for k in keys], [qcol(o) for o in options], "option", "symbol")
    return long.where(F.col("symbol") != "").select(*keys, "option", symbol_rank("symbol").alias("rank"), "symbol")
