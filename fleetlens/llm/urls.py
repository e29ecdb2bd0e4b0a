"""Verdicts on urls from host and path rules and from a list of blocked urls, with Spark expressions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` and path without closing slashes: scheme, query and fragment don't count."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _rule(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits; of equally long ones, the first."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def _bits(url: Column) -> Column:
    """Four of a word's 64 bits, from a hash of its own."""
    code = F.xxhash64(url, F.lit(1))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def judge_urls(pages: DataFrame, rules: list[UrlRule], listed: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per row of ``pages (page_id, url, ...)``.

    The longest rule that fits decides. Other urls are blocked if ``listed (url)``, a table of canonical urls, has
    them. A blocked Bloom filter of the list, one 64-bit word per block and 65,536 blocks at most, is
    broadcast; what it lets pass meets the list in an exact join that removes false positives. A null url, or
    one without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    block = F.pmod(F.xxhash64("canonical"), F.lit(FILTER_BLOCKS)).cast("int")
    listed = listed.select(F.col("url").alias("canonical")).where("canonical IS NOT NULL AND canonical <> ''").distinct()
    words = listed.groupBy(block.alias("block")).agg(F.bit_or(_bits(F.col("canonical"))).alias("word"))
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    name = lambda rule: rule.host + rule.path
    rows = parts.select(
        "*", _rule(rules, F.col("host"), F.col("path"), name).alias("rule"), _rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict).alias("verdict"),
        canonical_url(F.col("host"), F.col("path")).alias("canonical"),
    ).withColumn("block", block)
    wanted = _bits(F.col("canonical"))
    rows = rows.join(F.broadcast(words), "block", "left").withColumn("possible", F.col("verdict").isNull() & F.coalesce(F.col("word").bitwiseAND(wanted) == wanted, F.lit(False)))
    columns = ["page_id", "host", "path", "rule"]
    decided = rows.where("NOT possible").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    found = listed.withColumn("found", F.lit(True))
    checked = rows.where("possible").join(found, "canonical", "left").select(*columns, F.when(F.col("found"), "block").otherwise("allow").alias("verdict"))
    return decided.unionAll(checked)
