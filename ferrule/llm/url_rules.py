"""Allow and block rules for web addresses.

Running every rule's pattern on every address is slow. So each rule is filed under one
literal word that an address must hold to match: the one that fewest addresses hold. An
address' words fetch the rules to try, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Rule:
    """pattern is a regular expression over host + path. Each of words stands whole, parted by
    other characters than a-z and 0-9, in every address that matches. Of the matching site
    rules the longest name wins; they all come before other rules, among which block wins."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and the paths that begin alike: 'example.org/es/'."""
    host, _, path = site.partition("/")
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(re.findall("[a-z0-9]+", f"{host}/{path.rpartition('/')[0].lower()}")), True)


def host_rule(word: str, *more: str) -> Rule:
    """Block hosts that have a label made of these words, joined by hyphens."""
    label = "-".join((word, *more))
    return Rule(label, "block", rf"^([^/]*\.)?{label}\.", (word, *more))


SITES = (
    site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"), site_rule("block", "com/de/"),
)
#: Hosts that sell or track rather than inform.
UNWANTED = (
    host_rule("casino", "win"), host_rule("free", "bets"), host_rule("cheap", "pills"), host_rule("ads", "track"),
    Rule("gambling", "block", r"^[^/]*\b(casino|poker|betting)[0-9]*\b[^/]*\.[a-z]+/", ()),
)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = SITES + UNWANTED, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every address by the rules; without a matching one it is allowed.

    host is what stands after the first :// up to / ? # or the end, with A-Z in lower
    case; path is what follows up to ? # or the end. Both are empty for a null address
    and for one without ://.

    Returns page_id, host, path, rule (the site rule that decided, else null), verdict
    (allow or block) and pattern (the other rule that decided, else null), one row for
    each input row. Other columns are ignored. Rules without words are tried on every address.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(F.col(id_column).alias("page_id"), F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))

    literals = sorted({w for r in rules for w in r.words})
    counted = parts.select(F.explode(_words(F.concat("host", "path"))).alias("word")).where(F.col("word").isin(literals)).groupBy("word").count()
    common = {r["word"]: r["count"] for r in counted.collect()}  # one row for each literal at most
    ordered = sorted(rules, key=lambda r: (not r.site, -len(r.name) if r.site else 0, r.verdict != "block", r.name))
    filed: dict[str, list[int]] = {"": []}
    for i, rule in enumerate(ordered):
        filed.setdefault(min(rule.words, key=lambda w: (common.get(w, 0), w), default=""), []).append(i)

    index = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)).cast("array<int>") for entry in filed.items() for x in entry))
    fetched = F.flatten(F.transform(_words(F.col("address")), lambda word: F.coalesce(index[word], index[""])))
    column = lambda value: F.array(*(F.lit(value(r)).cast("string") for r in ordered))
    patterns = column(lambda r: r.pattern)
    candidates = F.array_sort(F.array_distinct(F.concat(index[""], fetched)))
    matching = F.filter(candidates, lambda i: F.rlike("address", F.get(patterns, i)))
    found = parts.withColumn("address", F.concat("host", "path")).withColumn("first", F.get(matching, F.lit(0)))
    value = lambda get: F.get(column(get), F.col("first"))
    return found.select(
        "page_id", "host", "path", value(lambda r: r.name if r.site else None).alias("rule"),
        F.coalesce(value(lambda r: r.verdict), F.lit("allow")).alias("verdict"), value(lambda r: None if r.site else r.name).alias("pattern"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of each crawled page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"))
