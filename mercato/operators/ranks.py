"""Exact ranks and quantiles over very large columns without gathering a column in one task.

Values are first reduced to distinct ``(group, value, count)`` rows (combinable aggregation), then
sorted globally: Spark range-partitions the sort, so every partition holds a contiguous run of
values. The sorted table is checkpointed to the shared checkpoint folder, which fixes the range
boundaries for both passes that follow (a recomputed sort could choose other boundaries):

1. per (group, partition) totals - a table of ``groups x partitions`` rows - give each partition's
   offset, the number of values sorted before it;
2. a running sum inside each partition (bounded by the partition, not by the group) plus that
   offset gives every distinct value its exact position.

Ties take the average of the positions they occupy, as rank correlation needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir


def value_counts(long: DataFrame, group: str = "group", value: str = "value") -> DataFrame:
    return long.groupBy(group, value).agg(F.count("*").alias("cnt"))


def positioned_counts(counts: DataFrame, group: str = "group", value: str = "value") -> DataFrame:
    """``(group, value, cnt, start)``: ``start`` is the number of the group's values sorted before
    ``value`` (0-based), so the value occupies positions ``start .. start + cnt - 1``."""
    checkpoint_dir(counts.sparkSession)
    srt = counts.orderBy(group, value).withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = srt.groupBy(group, "pid").agg(F.sum("cnt").alias("tot"))
    w_off = Window.partitionBy(group).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("tot").over(w_off), F.lit(0))).drop("tot")
    w_in = Window.partitionBy("pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (srt.withColumn("run", F.sum("cnt").over(w_in))
            .join(F.broadcast(offsets), [group, "pid"])
            .select(group, value, "cnt", (F.col("offset") + F.col("run") - F.col("cnt")).alias("start")))


def average_ranks(long: DataFrame, group: str = "group", value: str = "value") -> DataFrame:
    """``(group, value, rank)`` with 1-based ranks, ties sharing the mean of their positions."""
    pos = positioned_counts(value_counts(long, group, value), group, value)
    return pos.select(group, value, (F.col("start") + (F.col("cnt") + 1) / 2.0).alias("rank"))


def exact_quantiles(long: DataFrame, probs: list[float], group: str = "group",
                    value: str = "value") -> dict:
    """``{(group, p): quantile}`` by linear interpolation between the closest ranks: position
    ``h = (n - 1) p`` (0-based) of the group's sorted values, as most statistics packages define it.

    Only the group sizes and the few values found at the target positions reach the driver.
    """
    spark = long.sparkSession
    pos = positioned_counts(value_counts(long, group, value), group, value)
    sizes = {r[0]: int(r[1]) for r in pos.groupBy(group).agg(F.sum("cnt")).collect()}
    wanted = []
    for g, n in sizes.items():
        for p in probs:
            h = (n - 1) * float(p)
            lo = int(h // 1)
            wanted.append((g, float(p), lo))
            if lo + 1 < n:
                wanted.append((g, float(p), lo + 1))
    if not wanted:
        return {}
    gtype = long.schema[group].dataType.simpleString()
    targets = spark.createDataFrame(wanted, f"{group} {gtype}, p double, position long")
    hits = (pos.join(F.broadcast(targets), group)
            .where((F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("cnt")))
            .select(group, "p", "position", value).collect())
    at = {(r[0], r[1], r[2]): r[3] for r in hits}
    out = {}
    for g, n in sizes.items():
        for p in probs:
            h = (n - 1) * float(p)
            lo = int(h // 1)
            v_lo = at[(g, float(p), lo)]
            frac = h - lo
            if frac == 0 or lo + 1 >= n:
                out[(g, float(p))] = float(v_lo)
            else:
                v_hi = at[(g, float(p), lo + 1)]
                out[(g, float(p))] = float(v_lo) + frac * (float(v_hi) - float(v_lo))
    return out
