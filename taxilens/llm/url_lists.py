"""URL filtering against dated lists, as they stood when a page was fetched.

Block and allow lists change: a domain is listed, cleared and listed again. Judging an
old capture by today's list would be wrong. Each dated entry therefore becomes an
interval that ends with the next entry for the same domain in the same list, and every
capture is joined as of its fetch time with the entries of its host and of the domains
above it.

The intervals of a domain are kept together as one row. So a capture meets one row for
each domain above its host, however often the lists changed, and a host with very many
captures is aggregated by fetch time before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxilens.llm.common import fresh_name

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, without a last dot; null if it has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """From when until when each dated entry holds.

    ``entries`` has ``list``, ``domain``, ``listed_at`` and ``verdict``: ``block``, ``allow``,
    or null to take the domain off the list. Returns ``domain``, ``list``, ``verdict``,
    ``valid_from`` and ``valid_to`` (null: still valid). Of entries with the same time,
    ``block`` wins over ``allow``, and both over null. Entries without a list, domain or
    time are ignored; repeated ones don't matter.
    """
    named = entries.select("list", F.lower("domain").alias("domain"), "listed_at", "verdict").dropna(
        subset=["list", "domain", "listed_at"]
    )
    level = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1)
    once = named.groupBy("list", "domain", "listed_at").agg(F.max(level).alias("level"))
    following = F.lead("listed_at").over(Window.partitionBy("list", "domain").orderBy("listed_at"))
    return (
        once.withColumn("valid_to", following)
        .where(F.col("level").isNotNull())
        .select(
            "domain",
            "list",
            F.when(F.col("level") == 2, "block").otherwise("allow").alias("verdict"),
            F.col("listed_at").alias("valid_from"),
            "valid_to",
        )
    )


def judge_captures(
    captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at"
) -> DataFrame:
    """All columns of ``captures`` and what the lists said of each when it was fetched.

    Adds ``host``, ``n_active`` (entries that applied), ``blocked_by`` (lists that blocked it,
    sorted) and ``blocked``; they replace input columns of the same names. In each list the
    entry of the longest domain decides. A capture without a host or a fetch time has no
    entries and isn't blocked. Repeated rows get equal results.
    """
    timelines = validity_intervals(entries).groupBy("domain").agg(
        F.collect_list(F.struct("list", "verdict", "valid_from", "valid_to")).alias("intervals")
    )
    places = captures.select(host_of(F.col(url)).alias("host"), F.col(fetched_at).alias("time")).dropna().distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def holds(x: Column) -> Column:
        return (x["valid_from"] <= F.col("time")) & (x["valid_to"].isNull() | (F.col("time") < x["valid_to"]))

    active = (
        places.select("host", "time", F.explode(above).alias("domain"))
        .join(timelines, "domain")
        .select("host", "time", "domain", F.explode(F.filter("intervals", holds)).alias("entry"))
    )
    per_list = active.groupBy("host", "time", F.col("entry.list").alias("list")).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("entry.verdict", F.length("domain")).alias("verdict")
    )
    verdicts = per_list.groupBy("host", "time").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list(F.when(F.col("verdict") == "block", F.col("list")))).alias("lists")
    )
    names = [fresh_name(captures, x) for x in ("_of_host", "_of_time", "_n", "_lists")]
    verdicts = verdicts.toDF(*names)
    host, time, n, lists = (verdicts[x] for x in names)
    joined = captures.join(verdicts, (host_of(captures[url]) == host) & (captures[fetched_at] == time), "left")
    return joined.withColumns(
        {
            "host": host_of(captures[url]),
            "n_active": F.coalesce(n, F.lit(0)).cast("long"),
            "blocked_by": F.coalesce(lists, F.array().cast("array<string>")),
            "blocked": F.coalesce(F.size(lists) > 0, F.lit(False)),
        }
    ).drop(*names)
