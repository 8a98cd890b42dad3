"""Judging captured URLs by the block lists that were in force when they were fetched.

A list changes over time: entries are added and removed on given dates. The dated
changes of each entry become validity intervals, and an as-of join finds, for every
capture, the entries active at its fetch time.

A pattern is a host (``example.com``, which covers its subdomains) or a host with a
path (``example.com/a/b``, which covers what lies below). A URL is looked up under the
few names that could match it: its host and parent domains, and its host with each
leading part of its path. So the join is on equal names, not a search of the list per
URL. Spark splits the names that many captures share.

Patterns and URLs are brought to one form before they are compared: scheme, user, port
and fragment do not count, nor do the host's case and empty path parts such as a
slash at the end. An entry keeps its own dates, however else it is also spelled.

Odd rows: entries without a pattern, action or date are ignored; those with a query
string match nothing, since a URL's query is not looked up; changes on the same
date count once, a removal last; captures without a URL or fetch time match nothing
and stay in the result; repeated captures are rows of their own and judged alike; clashing column names are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``valid_from`` and ``valid_to`` (exclusive, null while in
    force) from ``changes`` (list, pattern, action ``add`` or ``remove``, changed_at)."""
    dated = changes.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull() & F.col("action").isin("add", "remove"))
    last = dated.groupBy("list", "pattern", "changed_at").agg(F.max("action").alias("action"))
    entry = Window.partitionBy("list", "pattern").orderBy("changed_at")
    # An addition of what is listed already changes nothing, so intervals never meet or overlap.
    turns = last.withColumn("before", F.lag("action").over(entry)).where(~F.col("action").eqNullSafe(F.col("before")))
    return turns.withColumn("valid_to", F.lead("changed_at").over(entry)).where("action = 'add'").select(
        "list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def _host_and_parts(address: Column) -> tuple[Column, Column]:
    """Lower-case host without user and port, and the path's parts that are not empty."""
    bare = F.regexp_replace(F.trim(address), "^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), "^.*@|:[0-9]*$", ""))
    return host, F.filter(F.slice(F.split(bare, "/"), 2, F.length(bare) + 1), lambda p: p != "")


def entry_name(pattern: Column) -> Column:
    """The name under which URLs look up ``pattern``; null without a host."""
    host, parts = _host_and_parts(pattern)
    return F.when(host != "", F.array_join(F.concat(F.array(host), parts), "/"))


def lookup_names(url: Column) -> Column:
    """The names of all patterns that would cover ``url``: parent domains, and the host
    with each leading part of the path."""
    host, parts = _host_and_parts(F.regexp_replace(url, "[?#].*$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """``key``, ``url``, ``fetched_at``, ``blocked`` and ``lists`` (those with an active entry, sorted)."""
    rows = captures.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{fetched_at}`").alias("at"),
                           F.monotonically_increasing_id().alias("row"))
    names = rows.select("*", F.explode_outer(lookup_names(F.col("url"))).alias("name"))
    active = validity_intervals(changes).withColumn("entry", entry_name(F.col("pattern")))
    found = names.join(active, (F.col("name") == F.col("entry")) & (F.col("at") >= F.col("valid_from"))
                       & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))), "left")
    judged = found.groupBy("row", "key", "url", "at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return judged.select(F.col("key").alias(key), F.col("url").alias(url), F.col("at").alias(fetched_at),
                         (F.size("lists") > 0).alias("blocked"), "lists")
