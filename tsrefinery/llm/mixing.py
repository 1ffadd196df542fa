"""Mixing sources to target weights by weighted fair queueing.

Every source serves its shuffled documents, up to a number of epochs, at a speed in proportion
to its weight.  A document's virtual finish time is the words its source has served by then,
divided by that weight.  In the order of these times all sources advance side by side; the mix
is that order up to the total budget.  A source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsrefinery.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Parts that a running total is computed in, side by side.
SLICES = 1024


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Give sources the weights 1, 2, 3, repeating, by name in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def _level(budget: Column, epochs: int) -> Column:
    """Virtual time at which the sources together have served `budget` words.

    Sources run out in the order of size / weight.  Were all earlier ones used up, the rest would
    reach the budget at some time; the latest of these times is the true one.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    used_up = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    speed = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (budget - epochs * used_up) / speed


def source_targets(sizes: DataFrame, weigh=rotating_weights, epochs: int = 3) -> DataFrame:
    """Per source: source_size, weight and target, the words that the mix should take of it.

    Targets share the size of all documents by weight; none is above `epochs` times its source's
    size, and the excess is shared by weight among the others.  `level` is the virtual time at
    which the budget is served, `latest` one by which it is served in whole documents, too.
    """
    sources = weigh(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("size").alias("longest"))
    )
    everything = Window.partitionBy()
    budget, slack = F.sum("source_size").over(everything), F.sum("longest").over(everything)
    levels = sources.withColumn("budget", budget).withColumns(
        {"level": _level(budget, epochs), "latest": _level(budget + slack, epochs)}
    )
    levels = levels.withColumns({c: F.max(c).over(everything) for c in ("level", "latest")})
    target = F.least(F.col("source_size") * F.lit(float(epochs)), F.col("weight") * F.col("level"))
    return levels.withColumn("target", target)


def running_total(rows: DataFrame, groups: list[str], part: str, order: list[str]) -> DataFrame:
    """Add `total`: the sum of size over the rows of the same group up to this one, in `order`.

    `part` numbers slices of that order, so that no task needs a whole group: totals of earlier
    slices are joined to the sums within each.
    """
    within = Window.partitionBy(*groups, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*groups, part).agg(F.sum("size").alias("slice_size"))
    slices = slices.select(
        *[F.col(c).alias(f"_{c}") for c in (*groups, part)],
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*groups, part)]
    summed = rows.withColumn("within", F.sum("size").over(within)).join(slices, same)
    return summed.withColumn("total", F.col("before") + F.col("within")).select(*rows.columns, "total")


def mix_sources(docs: DataFrame, weigh=rotating_weights, epochs: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, source, text).

    Returns doc_id, source, size (words of the text; NULL has none), source_size, target (of the
    source), copies (0 to `epochs`) and taken (words, repeats counted).  Documents are taken whole,
    so a source comes within a document of its target.  The shuffle depends on doc_id and `seed`
    alone.  Rows that repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id")
    docs.select("doc_id", "source", size.alias("size"), place.alias("place")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")

    source_targets(sizes, weigh, epochs).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources").withColumnRenamed("source", "_source")

    sliced = sizes.withColumn("slice", _slice())
    served = running_total(sliced, ["source"], "slice", ["place", "doc_id", "size"])
    served = served.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "slice")
    served.write.parquet(f"{path}/served")
    served = spark.read.parquet(f"{path}/served")

    finish = [(epoch * F.col("source_size") + F.col("total")) / F.col("weight") for epoch in range(epochs)]
    copies = served.select("doc_id", "size", "budget", "level", "latest", F.explode(F.array(*finish)).alias("finish"))
    copies = copies.where("finish <= latest and size > 0")
    timed = copies.withColumn("tick", F.floor(F.col("finish") / F.col("level") * SLICES))
    in_budget = running_total(timed, [], "tick", ["finish", "doc_id", "size"]).where("total <= budget")
    cut = in_budget.agg(F.coalesce(F.max("finish"), F.lit(0.0)))
    copies = sum((time <= F.col("cut")).cast("int") for time in finish)
    mixed = _fill_gaps(served.withColumn("cut", cut.scalar()).withColumn("copies", copies), epochs)
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def take_mix(docs: DataFrame, weigh=rotating_weights, epochs: int = 3, seed: int = 0) -> DataFrame:
    """The rows of `docs`, with all their columns, as often as the mix takes them.

    Rows that share a doc_id are taken equally often; rows without one are left out.
    """
    mix = mix_sources(docs, weigh, epochs, seed).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("times"))
    times = mix.where("times > 0").select("mixed_id", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("again"))
    return docs.join(times, docs["doc_id"] == times["mixed_id"]).select(*[docs[c] for c in docs.columns])


def _fill_gaps(served: DataFrame, epochs: int) -> DataFrame:
    """Where a long document did not fit before the cut, take shorter ones that come after it."""
    taken = served.groupBy(F.col("source").alias("_source")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("got"), F.min("copies").alias("fewest")
    )
    rows = served.join(taken, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    gap = F.col("target") - F.col("got")
    fits = (F.col("copies") == F.col("fewest")) & (F.col("copies") < epochs) & (F.col("size") <= gap)
    rows = rows.withColumns({"gap": gap, "fits": fits, "words": F.col("size")})
    rows = rows.withColumn("size", F.when(fits, F.col("words")).otherwise(0)).drop("total")
    rows = running_total(rows.withColumn("slice", _slice()), ["source"], "slice", ["place", "doc_id", "words"])
    more = (F.col("fits") & (F.col("total") <= F.col("gap"))).cast("int")
    return rows.withColumns({"size": F.col("words"), "copies": F.col("copies") + more})


def _slice() -> Column:
    """The part of the shuffled order that a row lies in."""
    return F.shiftright("place", 64 - SLICES.bit_length() + 1)
