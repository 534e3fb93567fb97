"""Removal of boilerplate lines, judged by how many pages of a site hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import sized, unused


def line_hashes(text: Column) -> Column:
    """A hash of every line, trimmed, in order."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.06, least_pages: int = 5) -> DataFrame:
    """``host`` and ``boilerplate``: hashes of the lines on over ``ratio`` of its pages, and on ``least_pages`` at least.

    Pages of a host with the same text count as one, or copies of one page would
    turn its lines into boilerplate. Since each such line is on a fixed share of
    pages, a host has at most (lines per page) / ``ratio`` of them.
    """
    pages = (
        docs.where(F.col(host).isNotNull() & F.col(text).isNotNull())
        .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.array_distinct(line_hashes(F.col(text))).alias("lines"))
        .groupBy("host", "page")
        .agg(F.first("lines").alias("lines"))
    )
    # a host's total travels as one more "line", so the pages are read once
    counted = pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    total = counted.where("line is null").select("host", F.col("n").alias("total"))
    often = counted.where((F.col("line") != F.xxhash64(F.lit(""))) & (F.col("n") >= least_pages))
    return often.join(total, "host").where(F.col("n") > ratio * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("boilerplate")).withColumnRenamed("host", host)


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.06, least_pages: int = 5, count: str | None = "lines_dropped") -> DataFrame:
    """The documents with all their columns, and ``text`` without its host's boilerplate lines.

    Blank lines stay. Rows with a null host or text stay as they are; a text all
    of whose lines go becomes empty. The column that ``count`` names, if any,
    counts the lines that went, and replaces one of that name.
    """
    site, often = (unused(name, docs.columns) for name in ("site", "boilerplate"))
    found = boilerplate_lines(docs, host, text, ratio, least_pages).select(F.col(host).alias(site), F.col("boilerplate").alias(often))
    joined = docs.join(sized(found, 8 * F.size(often) + F.length(site)), F.col(host) == F.col(site), "left")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(often, F.xxhash64(F.trim(line))))
    some = F.arrays_overlap(often, line_hashes(F.col(text)))
    cleaned = F.when(some, F.array_join(kept, "\n")).otherwise(F.col(text))
    dropped = F.when(some, F.size(lines) - F.size(kept)).otherwise(F.lit(0))
    columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != count]
    return joined.select(*columns, *([dropped.alias(count)] if count else []))
