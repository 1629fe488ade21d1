"""Block and allow rules for URLs, matched by hashes of hosts and paths.

A rule names a host and a path that ends with a slash. It fits a URL if the host is the
rule's or a subdomain of it and the path starts with the rule's. Each URL is expanded into
all pairs of a host suffix and a path prefix that a rule could name. They meet the rules
in an equi-join on the first bytes of a digest, and a match counts if the whole digests
agree. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_audit.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_digest(frame: DataFrame, place: Column) -> DataFrame:
    """The frame with the digest of a host and path, and its first 4 bytes."""
    return frame.withColumn("digest", F.sha2(place, 256)).withColumn("short", F.substring("digest", 1, 8))


def expanded(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host and path with all suffixes of the host and prefixes of the path.

    Suffixes and prefixes with more parts than any rule has are left out; none could fit.
    """
    labels, folders = rules.agg(F.max(F.size(F.split("host", "[.]"))), F.max(F.size(F.split("path", "/")) - 1)).first()
    suffixes = f"transform(sequence(1, least({labels or 1}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"
    prefixes = f"transform(sequence(1, least({folders or 1}, size(split(path, '/')) - 1)), n -> concat(substring_index(path, '/', n), '/'))"
    fitting = places.where("host != '' AND startswith(path, '/')")
    pairs = fitting.select("host", "path", F.explode(F.expr(suffixes)).alias("suffix"), F.expr(prefixes).alias("prefixes"))
    return pairs.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages' columns with `host`, `path`, `rule` and `verdict`, one row per page.

    `rules` has the columns host, path and verdict (block or allow). Rules with a null host
    or path fit nothing; a path without a final slash is an error. Of rules of the same
    length, the one with the longer host decides, and of equal ones the one that blocks. A
    URL that no rule fits has a null rule and the default verdict; one that is null or has
    no ``://`` has an empty host and path. Columns of the pages with one of the four names
    are replaced. Each distinct host and path is judged once.
    """
    host = F.translate("host", UPPER, LOWER)
    path = F.when(F.endswith("path", F.lit("/")), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("the path of a rule must end with a slash: "), "path"))
    )
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(host.alias("host"), path.alias("path"), "verdict")
    # One number holds the precedence, the lengths that rebuild the rule, and the verdict.
    length, blocks = F.length("host").cast("long"), (F.col("verdict") == "block").cast("long")
    order = F.shiftleft(length + F.length("path"), 32) + F.shiftleft(length, 1) + F.coalesce(blocks, F.lit(0))
    ranked = with_digest(rules.withColumn("order", order), F.concat("host", "path")).select("short", "digest", "order")

    own = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*own, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    asked = with_digest(expanded(parsed.select("host", "path").distinct(), rules), F.concat("suffix", "prefix"))
    fits = asked.join(ranked.withColumnRenamed("digest", "whole"), "short").where("digest = whole")
    best = saved(fits.groupBy("host", "path").agg(F.max("order").alias("best_rule_order")), "rules")

    judged = parsed.join(best, ["host", "path"], "left")
    order = best["best_rule_order"]
    length, host_length = F.shiftright(order, 32).cast("int"), F.shiftright(order, 1).bitwiseAND(2**31 - 1).cast("int")
    rule = F.concat(F.right("host", host_length), F.left("path", length - host_length))
    blocked = order.bitwiseAND(1) == 1
    verdict = F.when(order.isNull(), default).when(blocked, "block").otherwise("allow")
    return judged.select(*own, "host", "path", rule.alias("rule"), verdict.alias("verdict"))
