"""Removes lines that a site repeats on many of its pages.

For every site, the pages that contain a line are divided by all pages of the site. Pages count by
their text, so exact copies of a page are one page and don't turn its own lines into boilerplate.
Lines are compared without the white space around them.

A line is boilerplate only if it is on five pages, or on most pages of its site and on two at least. The second case
decides on small sites. There, near-duplicates count as one page, so that a page and its edited copy don't strip each other.

Defined cases: a null text stays null and counts as no page. Pages without a site form one site.
Blank lines stay. A page may become empty. Repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.llm.near_duplicates import text_versions
from roadgaze.session import broadcast_within, reliable_checkpoint

#: Share of a site's pages above which a line is boilerplate.
MAX_RATIO = 0.02
#: Pages that must have the line, or else most pages of the site, so that sites don't lose lines by chance.
MIN_PAGES = 5


def _bare(line: Column) -> Column:
    """The line without the white space around it."""
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _count_versions_once(whole: DataFrame, versions: DataFrame) -> DataFrame:
    """``whole`` with the class of a page in place of its text hash, where ``versions`` has one."""
    known = broadcast_within(reliable_checkpoint(versions.select(F.col("text_hash").alias("page"), "version_of")))
    return whole.join(known, "page", "left").select("site", F.coalesce("version_of", "page").alias("page"), "text")


def _site_pages(whole: DataFrame) -> DataFrame:
    pages = whole.groupBy("site", "page").agg(F.lit(1)).groupBy(F.col("site").alias("_site"))
    return reliable_checkpoint(pages.agg(F.count(F.lit(1)).alias("site_pages")))


def boilerplate_lines(pages: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES, versions: DataFrame | None = None) -> DataFrame:
    """Site, line hash, and the number of the site's pages with that line, for each line over ``max_ratio``.

    ``versions`` (``text_hash``, ``version_of``) names the texts that are versions of each other and count as one page.
    Without it, they are looked for only on sites of fewer than twice ``min_pages`` pages, where they can decide.
    """
    whole = pages.where(F.col(text).isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    if versions is not None:
        whole = _count_versions_once(whole, versions)
    totals = _site_pages(whole)
    if versions is None:
        small = totals.where((F.col("site_pages") > 1) & (F.col("site_pages") < 2 * min_pages))
        if not small.isEmpty():
            on_small = F.col("site").eqNullSafe(F.col("_site"))
            alone = whole.join(broadcast_within(small), on_small, "left_anti")
            few = whole.join(broadcast_within(small), on_small, "left_semi")
            whole = alone.unionByName(_count_versions_once(few, text_versions(few)))
            totals = _site_pages(whole)
    # Summing over pages first spreads a line that is on every page of a large site over many tasks.
    lines = whole.select("site", "page", F.explode(F.array_distinct(F.transform(
        F.filter(_lines(F.col("text")), lambda x: _bare(x) != ""), _line_hash))).alias("line"))
    counts = lines.distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("line_pages")).where(F.col("line_pages") >= min(2, min_pages))
    on_most = 2 * F.col("line_pages") > F.col("site_pages")
    return counts.join(broadcast_within(totals), F.col("site").eqNullSafe(F.col("_site"))).where(
        ((F.col("line_pages") >= min_pages) | on_most) & (F.col("line_pages") > max_ratio * F.col("site_pages"))).select("site", "line", "line_pages", "site_pages")


def drop_boilerplate(pages: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, versions: DataFrame | None = None) -> DataFrame:
    """The pages with boilerplate lines taken out of ``text``; all rows and columns stay.

    With ``versions``, as in ``boilerplate_lines``, edited copies of a page don't turn its own lines into boilerplate.
    """
    found = boilerplate_lines(pages, text, site, max_ratio, min_pages, versions)
    by_site = reliable_checkpoint(found.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_boilerplate")))
    joined = pages.join(broadcast_within(by_site), F.col(site).eqNullSafe(F.col("_site")), "left")
    kept = F.filter(_lines(F.col(text)), lambda x: (_bare(x) == "") | ~F.array_contains("_boilerplate", _line_hash(x)))
    clean = F.when(F.col("_boilerplate").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(text))
    return joined.withColumn(text, clean).select(*pages.columns)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats."""
    return drop_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "source", "text")
