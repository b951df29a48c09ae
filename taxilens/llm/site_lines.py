"""Removal of boilerplate lines by how frequent they are within their own site.

A navigation bar, a cookie notice or a licence footer stands on a large share of
the pages of one site, while a line of real content stands on few. For every site
the operator counts the pages that hold a line, divides by the site's number of
pages, and drops lines above a ratio. A line common on one site is left alone on
others. Pages of a site with the same lines count as one page, so copies of a page
don't turn its content into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import fresh_name, stored

MAX_RATIO = 0.01
MIN_PAGES = 5
# A line on all pages of a smaller site is boilerplate too, from this many pages on. With
# two pages it may as well be the content of a page and its edited copy.
MIN_SITE = 3
# Boilerplate lines are held as 8-byte hashes; up to this many (32 MB) are broadcast.
MAX_BROADCAST_LINES = 4_000_000


def _line_hash(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Lines on more than ``max_ratio`` of a site's pages, and on ``min_pages`` at least.

    On sites with fewer pages, but ``MIN_SITE`` at least, these are the lines on all pages.
    Returns ``site``, ``line_hash`` and ``n_pages``. A line counts once per page, and
    pages of a site with the same lines count as one. Blank lines and null texts hold
    no lines. Pages without a site form one site.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    hashes = F.array_distinct(
        F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_hash)
    )
    different = pages.select(F.col(site).alias("site"), hashes.alias("hashes")).distinct()
    different = stored(different, "different-pages")
    per_line = (
        different.select("site", F.explode("hashes").alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(F.count(F.lit(1)).alias("n_pages"))
        .where(F.col("n_pages") >= min(min_pages, MIN_SITE))
    )
    totals = different.groupBy(F.col("site").alias("of_site")).agg(F.count(F.lit(1)).alias("site_pages"))
    return (
        per_line.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("n_pages") >= F.least(F.lit(min_pages), F.col("site_pages")))
        .where(F.col("n_pages") > F.lit(max_ratio) * F.col("site_pages"))
        .select("site", "line_hash", "n_pages")
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Every page with its boilerplate lines removed from ``text``.

    All columns stay; ``n_lines`` and ``n_dropped`` (lines before, lines removed)
    are added and replace input columns of these names. Lines are compared without
    surrounding blanks, by a 64-bit hash.

    A page is left whole only if nothing but blanks would remain of it, so no page is
    emptied. Null texts stay null with 0 lines; repeated rows get equal results; pages
    with a null site are treated as one site.
    """
    found = stored(boilerplate_lines(pages, site, text, max_ratio, min_pages), "site-lines")
    # A site has at most (lines per page / max_ratio) such lines, whatever its size.
    per_site = found.groupBy(F.col("site").alias("_site")).agg(
        F.collect_list("line_hash").alias("_boilerplate")
    )
    if found.count() <= MAX_BROADCAST_LINES:
        per_site = F.broadcast(per_site)

    of_site, hits, left = (fresh_name(pages, x) for x in ("_site", "_hits", "_left"))
    boilerplate = fresh_name(pages, "_boilerplate")
    per_site = per_site.toDF(of_site, boilerplate)
    lines = F.split(F.col(text), "\n")
    hashes = F.transform(lines, _line_hash)
    repeated = F.col(hits)
    kept = F.array_join(
        F.filter(lines, lambda x: ~F.array_contains(repeated, _line_hash(x))), "\n"
    )
    enough = F.col(left).rlike(r"\S")
    joined = pages.join(per_site, pages[site].eqNullSafe(per_site[of_site]), "left")
    cut = joined.withColumn(
        hits, F.coalesce(F.array_intersect(hashes, F.col(boilerplate)), F.array().cast("array<bigint>"))
    ).withColumn(left, F.when(F.size(hits) > 0, kept))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines))
    n_left = F.when(F.size(hits) > 0, F.size(F.filter(lines, lambda x: ~F.array_contains(repeated, _line_hash(x)))))
    return cut.withColumns(
        {
            "n_lines": n_lines,
            "n_dropped": F.when(enough, n_lines - n_left).otherwise(0),
            text: F.when(enough, F.col(left)).otherwise(F.col(text)),
        }
    ).drop(of_site, boilerplate, hits, left)
