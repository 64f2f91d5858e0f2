"""Resolve not-modified revisits in web archives.

A crawler that asks for a page it knows gets "304 Not Modified" without a body. The record
is only useful together with the response that it confirms: the latest earlier full one of
the same address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers of a 304 that describe its own empty body, not the stored one; these stay as stored.
BODY_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Address without scheme, www., default port, fragment, tracking parameters and last slash;
    the host in lower case. Null stays null."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?", "")
    bare = F.regexp_replace(bare, r"(?i)(?<=[?&])utm_[a-z]+=[^&]*(&|$)", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    tail = F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"[/?&]+$", "")
    return F.concat(F.regexp_replace(F.lower(host), r":(80|443)$", ""), tail)


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then are equal the last one counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda other: other["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(captures: DataFrame, slot_seconds: int = 86_400) -> DataFrame:
    """Join each not-modified capture with the response that it confirms.

    captures: record_id long, url string, fetched_at timestamp, status int, headers
    map<string, string>, body string. Full responses have status 200 and a body.

    Returns one row for each capture with status 304: record_id, canonical_url, fetched_at,
    outcome, source_id, headers and body. The source is the latest full response of the same
    canonical address with an earlier time (of equal times, the largest record_id).

    outcome is
    - missing: there is no earlier response, or address or time is null; the rest is null;
    - changed: the etag, or without etags the last-modified date, that both sides have
      differs, so the body isn't the confirmed one and stays null;
    - resolved: body is the source's, and headers are the source's updated by the
      revisit's, but for those that describe the body.

    Weak etags (W/) equal strong ones. Repeated record_ids are copies and count once. Other
    columns are ignored. An address with a great many captures is split into time slots: a
    capture looks for a source in its own slot first, then in the last earlier slot that has one.
    """
    rows = captures.select(
        "record_id", "status", "fetched_at", canonical_url(F.col("url")).alias("canonical_url"), F.unix_micros("fetched_at").alias("at"),
        F.col("body").isNotNull().alias("whole"),
    ).dropDuplicates(["record_id"]).withColumn("slot", F.floor(F.col("at") / (slot_seconds * 1_000_000)))
    source = F.when((F.col("status") == 200) & F.col("whole"), F.struct("at", "record_id"))
    earlier = Window.partitionBy("canonical_url", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    marked = rows.where("status IN (200, 304) AND canonical_url IS NOT NULL AND at IS NOT NULL").withColumn("near", F.max(source).over(earlier)).where("status = 304")

    slots = rows.where("canonical_url IS NOT NULL AND at IS NOT NULL").groupBy("canonical_url", "slot").agg(F.max(source).alias("last"))
    before = Window.partitionBy("canonical_url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("far", F.max("last").over(before)).drop("last")
    placed = marked.join(slots, ["canonical_url", "slot"], "left").select("record_id", F.coalesce("near", "far")["record_id"].alias("source_id"))

    revisits = rows.where("status = 304").select("record_id", "canonical_url", "fetched_at").join(placed, "record_id", "left")
    asked = captures.where("status = 304").select("record_id", _lower_keys(F.col("headers")).alias("new")).dropDuplicates(["record_id"])
    revisits = revisits.join(asked, "record_id", "left")
    full = captures.where("status = 200 AND body IS NOT NULL").select(F.col("record_id").alias("source_id"), _lower_keys(F.col("headers")).alias("old"), F.col("body").alias("stored")).dropDuplicates(["source_id"])
    both = revisits.join(full, "source_id", "left")

    tag = lambda side: F.regexp_replace(F.col(side)["etag"], "^W/", "")
    date = lambda side: F.col(side)["last-modified"]
    same = F.coalesce(tag("new") == tag("old"), date("new") == date("old"), F.lit(True))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    update = F.map_filter(F.coalesce("new", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(*BODY_HEADERS))
    stays = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(F.map_keys(update), k))
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "fetched_at", "outcome", "source_id",
        F.when(resolved, F.map_concat(stays, update)).alias("headers"), F.when(resolved, F.col("stored")).alias("body"),
    )
