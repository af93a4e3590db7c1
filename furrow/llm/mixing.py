"""Mixes sources to target weights by thresholds on a hash of each document.

A document's size is its number of words. Each source has a target of words: its share of all words by
weight. A source that is too small for its target repeats its documents, up to a limit, and what it cannot
supply goes to the others. Whole repeats aside, a source takes the documents whose draw (24 bits of a hash
of the row) lies under a threshold. Sums of sizes by draw find that threshold: a histogram of 4,096 buckets
names the bucket at which the budget ends, and only that bucket is counted again in finer buckets. The
document at the threshold does not fit any more. A second pass goes on behind it, with documents that fit
into what is left, and the one document that comes nearest to the rest fills the gap. So nothing is ever
sorted, and documents are filtered where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.batches import stored
from furrow.operators.ordering import global_rank

WEIGHTS = (5, 2, 1)  # of the sources in order, again and again
MOST = 3  # times that a document may be taken
FINE = 1 << 12  # draws in a bucket of the first histogram
DRAWS = FINE * FINE
PASSES = 2


def measures(row: str = "") -> list[Column]:
    """The size in words (a null text has none) and the draw of a row, whose columns have the prefix ``row``."""
    return [F.coalesce(F.regexp_count(f"{row}text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(f"{row}doc_id", f"{row}text"), 40).alias("draw")]


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add the target to ``sources`` (source, source_size); in code-point order, null last, the weights repeat.

    The targets add up to all sizes. None is above ``most`` times its source's size: the excess of such
    sources goes to the others by weight, until none is above.
    """
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    weighed = stored(ranked.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("double").alias("weight")), "weights")
    level, settled, limit = 0.0, -1, most * F.col("source_size")  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= limit
        total, capped, weight, count = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if count == settled or not weight:
            return weighed.select("source", "source_size", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))
        level, settled = (total - (capped or 0)) / weight, count


def boundary(sized: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Narrow each range of draws to the bucket of ``width`` draws in which its budget ends.

    ``ranges`` has owner (a source), low, high, budget and fits: only documents of that size at most count.
    A range whose documents all fit into its budget gives no row.
    """
    inside = sized.join(ranges, F.col("source").eqNullSafe(F.col("owner"))).where("draw >= low AND draw < high AND size <= fits")
    sums = (inside.withColumn("low", F.expr(f"low + (draw - low) div {width} * {width}"))
            .groupBy("owner", "budget", "fits", "low").agg(F.sum("size").alias("size")))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("owner").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (sums.withColumn("before", before).where("before <= budget AND before + size > budget")
            .select("owner", "low", (F.col("low") + width).alias("high"), (F.col("budget") - F.col("before")).alias("budget"), "fits"))


def plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """What the mix takes of each source: source, source_size, target, copies of all its documents, and
    ranges (low, high, fits) of draws of which it takes one copy more."""
    aims = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)), "targets")
    ranges = aims.select(F.col("source").alias("owner"), F.lit(0).cast("long").alias("low"), F.lit(DRAWS).cast("long").alias("high"),
                         (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget")).withColumn("fits", F.col("budget"))
    done = []
    for _ in range(PASSES):
        ends = boundary(sized, boundary(sized, ranges, FINE), 1).select(F.col("owner").alias("source"), F.col("low").alias("end"), F.col("budget").alias("left"))
        done.append(stored(ranges.join(ends, F.col("owner").eqNullSafe(F.col("source")), "left").select("owner", "low", "high", "fits", "end", "left"), "ranges"))
        ranges = done[-1].where("end IS NOT NULL").select("owner", (F.col("end") + 1).alias("low"), "high", F.col("left").alias("budget"), F.col("left").alias("fits"))
    found = done[0]
    for more in done[1:]:
        found = found.unionAll(more)
    found = found.groupBy("owner").agg(F.collect_list(F.struct("low", F.coalesce("end", "high").alias("high"), "fits")).alias("ranges"))
    planned = stored(aims.join(found, F.col("source").eqNullSafe(F.col("owner"))).drop("owner"), "plan")
    taken = take(sized, planned)
    gaps = taken.groupBy(F.col("source").alias("owner")).agg((F.max("target") - F.sum(F.col("size") * F.col("times"))).alias("gap"))
    last = (taken.join(gaps, F.col("source").eqNullSafe(F.col("owner"))).where("times = copies AND size > 0").groupBy("owner", "gap")
            .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "draw", "size")).alias("best")).where("best.off < gap")
            .select("owner", F.expr("array(struct(best.draw AS low, best.draw + 1 AS high, CAST(best.size AS double) AS fits))").alias("last")))
    return stored(planned.join(last, F.col("source").eqNullSafe(F.col("owner")), "left").drop("owner").withColumn(
        "ranges", F.when(F.col("last").isNull(), F.col("ranges")).otherwise(F.concat("ranges", "last"))).drop("last"), "plan")


def take(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Add what is planned for its source, and times, how often the mix takes it, to each row with source, size and draw."""
    once_more = F.expr("size > 0 AND exists(ranges, r -> draw >= r.low AND draw < r.high AND size <= r.fits)").cast("long")
    return (sized.join(planned.withColumnRenamed("source", "owner"), F.col("source").eqNullSafe(F.col("owner")))
            .withColumn("times", F.col("copies") + once_more).drop("owner", "ranges"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source), each as often as the mix takes it: not at all, or up to ``most`` times.

    Equal rows share a draw, so that all or none of them are taken once more. A null source is a source of its
    own. A row without words is taken as often as its source is repeated as a whole. Further columns stay as
    they are, whatever their names. An empty table gives an empty one.
    """
    planned = plan(stored(docs.select("source", *measures()), "sizes"), weights, most)
    sized = docs.select(F.struct("*").alias("row")).select("row", F.col("row.source").alias("source"), *measures("row."))
    return take(sized, planned).where("times > 0").select(F.explode(F.expr("array_repeat(row, CAST(times AS int))")).alias("row")).select("row.*")
