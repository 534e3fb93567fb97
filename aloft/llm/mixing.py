"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document's expected number of copies
follows from its source's target and its own preference; its whole part is
certain. For the rest, documents are ranked by random odds divided by inclusion
odds, and the first ones that fill the target each get one more copy. No source
is sorted: a histogram of ranks finds where its target ends, so a source may hold
any share of all rows. DataFrame functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.llm.texts import sized

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096  # of ranks in a source
CLOSING = 3  # documents that may close the gap to a source's target


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def bit_length(size: Column) -> Column:
    """How many binary digits a size has: the preference for fuller texts over stubs."""
    return F.length(F.bin(size)).cast("long")


def fill_rate(total: Column, capacity: str, weight: str, order: str, by: list[str]) -> Column:
    """What a unit of weight gets when ``total`` is shared by weight and nobody gets more than its ``capacity``.

    Members fill up in order of capacity over weight. The rate that holds once
    some are full only grows up to the right number of them and falls after it,
    so the largest is right. ``order`` tells members apart.
    """
    all_of = Window.partitionBy(*by)
    before = all_of.orderBy(F.try_divide(capacity, weight), order).rowsBetween(Window.unboundedPreceding, -1)
    left = total - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    return F.try_divide(left.cast("double"), F.sum(weight).over(all_of) - F.coalesce(F.sum(weight).over(before), F.lit(0)))


def source_targets(docs: DataFrame, weights: list[int], most: int) -> DataFrame:
    """``source``, its ``source_size`` and its ``target``, both in words.

    Sources in order of their name, null last, take the ``weights`` in turn. They
    share the size of all documents by weight; no target exceeds ``most`` times
    its source's size.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    at = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turns = F.element_at(F.array(*map(F.lit, weights)), (at % len(weights) + 1).cast("int")).cast("long")
    ranked = sources.select("*", at.alias("at"), turns.alias("weight"), (most * F.col("source_size")).alias("capacity"))
    rate = fill_rate(F.sum("source_size").over(Window.partitionBy()), "capacity", "weight", "at", [])
    rates = ranked.withColumn("rate", rate).withColumn("rate", F.max("rate").over(Window.partitionBy()))
    return rates.select("source", "source_size", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("rate")).alias("target"))


def copies(docs: DataFrame, key: str = "doc_id", weights: list[int] | None = None, most: int = 3, seed: int = 42) -> DataFrame:
    """The rows with ``source_size`` and ``target`` of their source and the number of ``copies`` that the mix takes.

    ``docs`` has ``key``, ``source``, ``size`` (in words) and ``preference``, a
    whole number from 1 with few distinct values: within a source, copies are
    expected in proportion to it, up to ``most``. The words taken end nearest to
    the target: the last few copies go to the documents that fit the gap best.

    Documents without words get no copy. A null source is a source. Rows equal
    in key and size are taken alike. Further columns are kept, but for those
    named as a new one; an empty table gives an empty one.
    """
    docs = docs.drop("source_size", "target", "copies")
    names = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c not in (key, "source", "size", "preference")}
    rows = docs.withColumnsRenamed({key: "id", **names})
    targets = sized(source_targets(rows, weights or [1, 2, 3], most), F.coalesce(F.length("source"), F.lit(0)) + 24)

    levels = rows.where("size > 0").groupBy("source", "preference").agg(F.sum("size").alias("words"))
    levels = levels.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "preference", "target", (most * F.col("words")).alias("capacity"), (F.col("preference") * F.col("words")).alias("weight")
    )
    rates = levels.withColumn("rate", fill_rate(F.col("target"), "capacity", "weight", "preference", ["source"])).groupBy("source").agg(F.max("rate").alias("rate"))
    plan = targets.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    plan = sized(plan.withColumnRenamed("source", "of"), F.coalesce(F.length("of"), F.lit(0)) + 32)

    expected = F.round(F.least(F.lit(float(most)), F.col("rate") * F.col("preference")), 9)
    chance = F.col("expected") - F.floor("expected")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(2**52)) + 0.5) / 2.0**52
    odds = draw / (1 - draw) * (1 - chance) / chance
    ranked = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("expected", F.when(F.col("size") > 0, F.coalesce(expected, F.lit(0.0))).otherwise(0.0))
        .withColumn("whole", F.floor("expected"))
        .withColumn("rank", F.when(chance > 0, odds / (1 + odds)))  # from 0 to 1, in the order of the odds
        .drop("of", "expected", "rate")
    )

    bucket = F.floor(F.col("rank") * BUCKETS)
    filled = ranked.groupBy("source", bucket.alias("bucket")).agg(
        F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("certain"), F.sum("size").alias("words")
    )
    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("target") - F.sum("certain").over(of_source) - F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.col("words"))).over(earlier), F.lit(0))
    last = filled.withColumn("room", room).where("bucket is not null and room >= 0").groupBy("source").agg(F.max_by("room", "bucket").alias("room"), F.max("bucket").alias("last"))
    last = sized(last.withColumnRenamed("source", "of"), F.coalesce(F.length("of"), F.lit(0)) + 16)

    # the bucket in which the target ends, document by document
    same = F.col("source").eqNullSafe(F.col("of"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    ends = ranked.join(last, same).where(bucket == F.col("last")).withColumn("gap", F.col("room") - running)
    fits = F.col("gap") >= 0
    ends = ends.groupBy("of").agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.max("last") / BUCKETS).alias("end"), F.coalesce(F.min(F.when(fits, F.col("gap"))), F.max("room")).alias("gap")
    )
    ends = ends.withColumn("closing", F.array().cast("array<double>"))
    for _ in range(CLOSING):
        ends = sized(ends, F.coalesce(F.length("of"), F.lit(0)) + 32)
        open_to = (F.col("rank") > F.col("end")) & ~F.array_contains("closing", F.col("rank")) & (F.col("size") < 2 * F.col("gap"))
        left = F.col("gap") - F.col("size")
        best = ranked.join(ends, same).where(open_to).groupBy("source").agg(F.min(F.struct(F.abs(left), "rank", left.alias("left"))).alias("best"))
        ends = ends.join(best, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "of", "end", F.coalesce("best.left", "gap").alias("gap"), F.array_compact(F.array_append("closing", F.col("best.rank"))).alias("closing")
        )
    ends = sized(ends, F.coalesce(F.length("of"), F.lit(0)) + 32)

    more = F.coalesce((F.col("rank") <= F.col("end")) | F.array_contains("closing", F.col("rank")), F.lit(False))
    found = ranked.join(ends, same, "left").withColumn("copies", F.col("whole") + more.cast("long"))
    return found.withColumnsRenamed({"id": key, **{v: k for k, v in names.items()}}).select(*docs.columns, "source_size", "target", "copies")


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: list[int] | None = None, most: int = 3) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    size = n_words(F.col(text))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size"), bit_length(size).alias("preference"))
    taken = copies(rows, "id", weights, most).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
