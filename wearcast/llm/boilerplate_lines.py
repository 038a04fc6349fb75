"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.values import compute_once
from wearcast.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from wearcast.operators.joins import lookup_join, salted_join
from wearcast.session import get_max_broadcast_values

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE = " \t\v\f\r"


def remove_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    fewest_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop from ``text`` every line that more than ``ratio`` of the pages of its ``host`` contain.

    A line must also be on ``fewest_pages`` pages, or a small site would lose everything. Lines end at line feeds,
    are compared without the blanks around them, and count once per page. Blank lines always stay, and what stays
    is unchanged and in order. Every row comes back, with ``n_lines`` and ``n_lines_removed`` added.

    A null text stays null and, like an empty one, has no lines but counts as a page. A page with a null host belongs
    to no site and is left alone. Repeated rows count as separate pages. No rows give no rows. Other columns pass
    through unless a result has their name.

    Only hashes of lines are shuffled for counting. However large a site is, it has at most 1 / ``ratio`` times as
    many boilerplate lines as its average page has lines. The lists are broadcast if they are short in all, and
    then no text is shuffled. Otherwise they meet their pages in a join that salts large sites.
    """
    pages = alias_passthrough_columns(
        documents.select("*", F.when(F.col(host).isNotNull(), F.xxhash64(host))), "text"
    )
    pages = pages.withColumnRenamed(pages.columns[-1], "site")
    boilerplate = stored(
        _find_boilerplate_lines(
            pages.filter(F.col("site").isNotNull()), ratio, fewest_pages
        ),
        "boilerplate",
    )
    lists = boilerplate.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )
    if 2 * boilerplate.count() <= get_max_broadcast_values(documents.sparkSession):
        pages = pages.join(F.broadcast(lists), "site", "left")
    else:
        pages = pages.withColumn(
            "page", F.xxhash64(*(F.col(name).cast("string") for name in pages.columns))
        )
        pages = salted_join(pages, lists, ["site"], ["page"], "left")

    kept = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(_line_hash(line), F.col("boilerplate")),
    )
    judged = compute_once(
        pages.withColumn("lines", _lines()),
        kept=F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(kept),
        n_lines=F.when(F.col("text") != "", F.size("lines")).otherwise(0).cast("long"),
    )
    n_removed = F.greatest(F.col("n_lines") - F.array_size("kept"), F.lit(0))
    cleaned = judged.withColumns(
        {"text": F.array_join("kept", "\n"), "n_lines_removed": n_removed}
    )
    return restore_passthrough_columns(
        cleaned, documents, "text", "n_lines", "n_lines_removed"
    )


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, fewest_pages: int
) -> DataFrame:
    """The (site, line) hashes whose share of the site's pages exceeds the ratio."""
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    repeated = (
        pages.select(
            "site",
            F.explode(F.array_distinct(F.transform(_lines(), _line_hash))).alias(
                "line"
            ),
        )
        .filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= fewest_pages)
    )
    shares = lookup_join(repeated, totals, ["site"], ["line"])
    return shares.filter(F.col("line_pages") / F.col("site_pages") > ratio).select(
        "site", "line"
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _sorted_array_contains(value: Column, ascending: Column) -> Column:
    """Binary search, so that a long page and a long list do not multiply their costs."""

    def narrow(found: Column, power: Column) -> Column:
        further = found["place"] + F.pow(2, power).cast("int")
        return F.when(
            F.get(ascending, further) <= found["value"],
            found.withField("place", further),
        ).otherwise(found)

    powers = F.sequence(F.ceil(F.log2(F.size(ascending))), F.lit(0))
    start = F.struct(value.alias("value"), F.lit(0).alias("place"))
    return F.aggregate(
        powers,
        start,
        narrow,
        lambda found: F.get(ascending, found["place"]) == found["value"],
    )
