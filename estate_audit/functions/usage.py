"""The usage scale: result words, ranks and report symbols.

A result word ranks 4 (used), 3 (historical), 2 (cloned) or 1 (verify) after
lower-casing; padding is not trimmed, so " used" ranks 0 like any other word.
Ranks are compared as numbers; the symbols are only for display, because their
character order does not follow the scale.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Result word (lower-case) -> rank.
RESULT_RANKS = {"used": 4, "historical": 3, "cloned": 2, "verify": 1}
# Rank -> report symbol; rank 0 shows as ''.
RANK_SYMBOLS = {4: "+", 3: "~", 2: "#", 1: "^", 0: ""}
SYMBOL_RANKS = {symbol: rank for rank, symbol in RANK_SYMBOLS.items()}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def result_rank_sql(expr: str) -> str:
    """SQL text of ``result_rank`` over a SQL expression."""
    cases = " ".join(f"WHEN '{w}' THEN {r}" for w, r in RESULT_RANKS.items())
    return f"CAST(CASE lower({expr}) {cases} ELSE 0 END AS INT)"


def rank_symbol_sql(expr: str) -> str:
    """SQL text of ``rank_symbol`` over a SQL expression."""
    cases = " ".join(f"WHEN {r} THEN '{s}'" for r, s in RANK_SYMBOLS.items() if r)
    return f"CASE {expr} {cases} ELSE '' END"


def result_rank(col: Column | str) -> Column:
    """Rank of a raw result word; null and unknown words rank 0."""
    if isinstance(col, str):
        return F.expr(result_rank_sql(_ident(col)))
    word = F.lower(_c(col))
    expr = F.lit(0)
    for w, rank in sorted(RESULT_RANKS.items(), key=lambda kv: kv[1]):
        expr = F.when(word == w, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def rank_symbol(col: Column | str) -> Column:
    """Report symbol of a rank; 0, null and out-of-scale ranks give ''."""
    if isinstance(col, str):
        return F.expr(rank_symbol_sql(_ident(col)))
    r = _c(col)
    expr = F.lit("")
    for rank in (1, 2, 3, 4):
        expr = F.when(r == rank, F.lit(RANK_SYMBOLS[rank])).otherwise(expr)
    return expr


def symbol_rank(col: Column | str) -> Column:
    """Rank of a report symbol; '' and unknown symbols rank 0."""
    s = _c(col)
    expr = F.lit(0)
    for symbol, rank in SYMBOL_RANKS.items():
        if rank:
            expr = F.when(s == symbol, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def result_symbol(col: Column | str) -> Column:
    return rank_symbol(result_rank(col))
