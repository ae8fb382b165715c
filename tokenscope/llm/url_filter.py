"""Filtering crawled pages by block lists as they stood when each page was fetched.

Dated list entries become validity intervals. Each host of the crawl gets the intervals of its own
name and its parent domains, and every capture is judged by the entries active at its fetch time,
the most specific first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL, without user, port and final dot; empty when there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, blocked, valid_from, valid_to) from dated entries (domain, blocked, listed_at).

    An entry holds from its date until the next entry of its domain; the last one has no end. Of
    entries with the same date a blocking one wins. Rows without a domain, date or verdict are left
    out. Domains are compared in lower case.
    """
    clean = entries.select(F.lower("domain").alias("domain"), "blocked", "listed_at").dropna()
    dated = clean.groupBy("domain", "listed_at").agg(F.max("blocked").alias("blocked"))
    later = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return dated.select("domain", "blocked", F.col("listed_at").alias("valid_from"), later.alias("valid_to"))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, any others) with the verdict of the lists at fetch time.

    Adds ``list_host``, ``list_domain`` (the deciding entry's domain, null for none),
    ``list_since`` and ``list_blocked``. A capture without a host or fetch time matches no entry and
    is not blocked. Every row comes back once, repeated rows as well. Columns of ``captures`` must
    not have these four names.
    """
    placed = captures.withColumn("list_host", host_of(F.col("url")))
    labels = F.split("list_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = placed.select("list_host").where("list_host <> ''").distinct().select("list_host", F.explode(parents).alias("domain"))
    entry = F.struct(F.length("domain").alias("specific"), "domain", "blocked", "valid_from", "valid_to")
    known = hosts.join(validity_intervals(entries), "domain").groupBy("list_host").agg(F.collect_list(entry).alias("_entries"))
    at = F.col("fetched_at")
    active = F.filter("_entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    found = placed.join(known, "list_host", "left").withColumn("_active", F.array_max(active))
    return found.select(
        *[placed[c] for c in captures.columns], "list_host", F.col("_active.domain").alias("list_domain"),
        F.col("_active.valid_from").alias("list_since"), F.coalesce("_active.blocked", F.lit(False)).alias("list_blocked"))
