"""Quality rules for texts, with cut-offs that rarely reject good documents.

Each rule rejects documents in which some share, such as that of symbols, is above a
cut-off. Cut-offs are chosen per stratum on documents labelled as good. They are tried from
the mildest to the strictest, as long as an exact binomial test shows that the rule rejects
no more than its part of the allowed share of good documents. The level of the tests is
divided by the number of rules and strata, so that all bounds hold together.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
RULES = ("symbols", "marks", "dup_lines", "repeats")
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)


def removed(text: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, F.lit("")))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The frame with counts of each text's words, characters, symbols and repeats.

    Added are `n_words`, `word_chars` (characters in words), `n_symbols` (``#*$%&|<>``),
    `n_marks` (neither letters, digits nor white space), `n_lines` (lines with a word),
    `n_dup_lines` (those equal to an earlier one) and `n_repeat_words` (words within 8-word
    runs that occur twice or more). A null text has none of them. Columns with these names
    are replaced.
    """
    rows = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
    runs = f"transform(sequence(1, size(_words) - {WINDOW - 1}), i -> xxhash64(slice(_words, i, {WINDOW})))"
    rows = rows.withColumn("_runs", F.when(F.size("_words") > WINDOW, F.expr(runs)))
    # Few texts repeat a run; only for those are runs sorted to find where the repeats are.
    places = "sort_array(transform(_runs, (run, i) -> struct(run, i)))"
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.expr(places)))
    repeated = "filter(_sorted, (x, k) -> x.run = get(_sorted, k - 1).run OR x.run = get(_sorted, k + 1).run)"
    rows = rows.withColumn("_starts", F.expr(f"sort_array(transform({repeated}, x -> x.i))"))
    covered = f"""aggregate(_starts, struct(0 AS until, 0 AS words),
        (at, i) -> struct(i + {WINDOW} AS until, at.words + i + {WINDOW} - greatest(i, at.until) AS words), at -> at.words)"""
    lines = F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("_lines", lines)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": removed("_text", SPACES),
        "n_symbols": removed("_text", r"[^#*$%&|<>]+"),
        "n_marks": removed("_text", r"[\p{L}\p{M}\p{N}\s]+"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.expr(covered), F.lit(0)),
    }
    rows = rows.withColumns({name: count.cast("long") for name, count in counts.items()})
    return rows.drop("_text", "_words", "_runs", "_sorted", "_starts", "_lines")


def shares() -> dict[str, Column]:
    """What each rule compares with its cut-off; null where there is nothing to compare."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "marks": F.try_divide("n_marks", "word_chars"),
        "dup_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeats": F.try_divide("n_repeat_words", "n_words"),
    }


def chance_of_few(trials: str, hits: str, rate: float) -> Column:
    """The chance of at most `hits` in independent trials with the given rate, summed as logarithms."""
    miss, odds = f"{log(1 - rate)}D", f"{log(rate / (1 - rate))}D"
    step = f"at.term + ln(({trials} - j + 1) / j) + {odds}"
    larger, smaller = f"greatest(at.total, {step})", f"least(at.total, {step})"
    return F.expr(
        f"""exp(aggregate(if({hits} = 0, array(), sequence(1, {hits})),
        struct({trials} * {miss} AS term, {trials} * {miss} AS total),
        (at, j) -> struct({step} AS term, {larger} + ln(1 + exp({smaller} - {larger})) AS total), at -> at.total))"""
    )


def fit_cutoffs(good: DataFrame, stratum: str, allowed: float = 0.04, level: float = 0.05) -> dict[str, dict[str, float]]:
    """The strictest safe cut-off of each rule, by stratum, from measured good documents.

    With confidence 1 - `level`, no stratum loses more than the share `allowed` of its good
    documents. A stratum with too few documents to show that gets no cut-offs.
    """
    rate = allowed / len(RULES)
    values = F.array(*[F.struct(F.lit(rule).alias("rule"), share.alias("share")) for rule, share in shares().items()])
    over = [F.count_if(F.col("share") > cutoff).alias(str(i)) for i, cutoff in enumerate(CUTOFFS)]
    counts = good.where(F.col(stratum).isNotNull()).select(F.col(stratum).alias("stratum"), F.inline(values))
    counts = counts.groupBy("stratum", "rule").agg(F.count("*").alias("n"), F.array(*over).alias("hits"))
    tests = counts.select("stratum", "rule", "n", F.posexplode("hits").alias("step", "rejected"))
    # With more hits than the rate leads to expect, the chance is about a half or more.
    chance = F.when(F.col("rejected") <= F.col("n") * rate, chance_of_few("n", "rejected", rate)).otherwise(1.0)
    results = tests.select("stratum", "rule", "step", chance.alias("chance")).collect()
    strata = {row["stratum"] for row in results}
    cutoffs: dict[str, dict[str, float]] = {name: {} for name in strata}
    failed = set()
    for row in sorted(results, key=lambda row: row["step"]):
        test = (row["stratum"], row["rule"])
        if row["chance"] > level / len(RULES) / len(strata):
            failed.add(test)
        if test not in failed:
            cutoffs[row["stratum"]][row["rule"]] = CUTOFFS[row["step"]]
    return cutoffs


def passes(stratum: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """True if no rule with a cut-off for the document's stratum rejects its measures."""
    verdict = F.lit(True)
    for rule, share in shares().items():
        safe = [(F.lit(name), F.lit(found[rule])) for name, found in cutoffs.items() if rule in found]
        if safe:
            cutoff = F.create_map(*(x for pair in safe for x in pair))[stratum]
            verdict &= F.coalesce(share <= cutoff, F.lit(True))
    return verdict
