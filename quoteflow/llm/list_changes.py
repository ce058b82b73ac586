"""What a new version of the URL lists changes: pages newly blocked and newly allowed, by listed host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The same counts by comparing every page with every entry (DuckDB; tables ``pages`` and ``url_lists``).
URL_LIST_CHANGES_SQL = r"""
WITH cut AS (
  SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS authority,
    regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path FROM pages
),
p AS (
  SELECT page_id, lower(regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', '')) AS host,
    CASE WHEN path = '' THEN '/' ELSE path END AS path FROM cut
),
e AS (
  SELECT version, list_name, lower(split_part(trim(entry), '/', 1)) AS host,
    substr(trim(entry), length(split_part(trim(entry), '/', 1)) + 1) AS path FROM url_lists
),
verdicts AS (
  SELECT p.page_id, p.host, v.version,
    EXISTS (SELECT 1 FROM e WHERE e.version = v.version AND list_name = 'block'
      AND (p.host = e.host OR ends_with(p.host, '.' || e.host)) AND starts_with(p.path, e.path))
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.version = v.version AND list_name = 'allow'
      AND (p.host = e.host OR ends_with(p.host, '.' || e.host)) AND starts_with(p.path, e.path)) AS blocked
  FROM p, (VALUES (1), (2)) v(version) WHERE p.host != ''
),
changed AS (
  SELECT page_id, host, bool_or(blocked AND version = 2) AS now FROM verdicts
  GROUP BY ALL HAVING count(*) FILTER (WHERE blocked) = 1
)
SELECT l.host, count(*) FILTER (WHERE now) AS newly_blocked, count(*) FILTER (WHERE NOT now) AS newly_allowed
FROM (SELECT DISTINCT host FROM e) l JOIN changed c ON c.host = l.host OR ends_with(c.host, '.' || l.host)
GROUP BY 1"""


def _parents(host: str) -> Column:
    """A host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def _addresses(pages: DataFrame) -> DataFrame:
    """``host, path, pages``: the distinct addresses without user, port and query; pages without a host are left out."""
    def part(group: int) -> Column:
        return F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group)

    host = F.regexp_replace(F.regexp_replace(part(1), "(?s)^.*@", ""), r":[0-9]*\z", "")
    return (pages.select(F.lower(host).alias("host"), F.when(part(2) == "", "/").otherwise(part(2)).alias("path"))
            .where("host != ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")))


def list_changes(pages: DataFrame, lists: DataFrame, old: int = 1, new: int = 2) -> DataFrame:
    """Per listed host with a changed page at or below it: ``host, newly_blocked, newly_allowed``.

    An entry (``version, list_name, entry``) is a host, or a host and the
    beginning of a path, and covers subdomains.  A version blocks a page that
    one of its ``block`` entries covers and none of its ``allow`` entries.
    Each address is looked up under its own host and the domains above it, so
    both joins are on equal hosts.  Null urls and entries match nothing, repeated
    entries don't matter, every page row counts, and empty tables give no rows.
    """
    entry = F.trim("entry")
    listed = lists.where(F.col("version").isin(old, new) & F.col("entry").isNotNull()).select(
        "version", "list_name", F.lower(F.substring_index(entry, "/", 1)).alias("listed"),
        F.regexp_extract(entry, "(?s)/.*", 0).alias("prefix")).distinct()

    def named(version: int, kind: str) -> Column:
        return F.max((F.col("version") == version) & (F.col("list_name") == kind))

    met = (_addresses(pages).select("*", F.explode(_parents("host")).alias("listed")).join(listed, "listed")
           .where(F.startswith("path", "prefix")))
    changed = met.groupBy("host", "path", "pages").agg(
        (named(old, "block") & ~named(old, "allow")).alias("before"),
        (named(new, "block") & ~named(new, "allow")).alias("now")).where("before != now")
    per_host = changed.groupBy("host").agg(*[
        F.sum(F.when(F.col(side), F.col("pages")).otherwise(0)).alias(name)
        for side, name in (("now", "newly_blocked"), ("before", "newly_allowed"))])
    return (per_host.select(F.explode(_parents("host")).alias("host"), "newly_blocked", "newly_allowed")
            .join(listed.select(F.col("listed").alias("host")).distinct(), "host")
            .groupBy("host").agg(F.sum("newly_blocked").alias("newly_blocked"),
                                 F.sum("newly_allowed").alias("newly_allowed")))
