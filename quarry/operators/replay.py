"""Draws in proportion to use, each value as often as its share says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Random order is cut into so many stretches, so that no task orders all values.
STRETCH_BITS = 12


def proportional_draws(counts: DataFrame, value: str, n: int, seed: int) -> DataFrame:
    """position (1 to ``n``) and ``value``: draws with replacement from counted values.

    ``counts`` has ``value`` and ``calls``, its positive count; each value comes once. All
    counts are laid end to end in seeded order and every (total / n)-th place is drawn, from
    a seeded start. So a value with c of C calls is drawn n * c / C times, rounded up or
    down, and the draws depend on nothing but counts and seed. No counts, no draws.
    """
    order = F.xxhash64(F.lit(seed), value)
    placed = counts.select(value, F.col("calls").cast("decimal(38,0)").alias("calls"), order.alias("order"),
                           F.shiftright(order, 64 - STRETCH_BITS).alias("stretch"))
    before = F.sum("total").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    stretches = placed.groupBy("stretch").agg(F.sum("calls").alias("total"))
    starts = stretches.select("stretch", F.coalesce(before, F.lit(0)).alias("earlier"),
                              F.sum("total").over(Window.partitionBy()).alias("all_calls"))
    own = Window.partitionBy("stretch").orderBy("order", value).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("earlier") + F.sum("calls").over(own)
    # Place p is drawn if a multiple of all_calls lies in (n * (p - 1), n * p] after the start.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("start")), F.col("all_calls").cast("long"))
    drawn = lambda places: F.call_function("div", places * n + offset, F.col("all_calls"))
    times = placed.join(starts, "stretch").select(
        value, (drawn(upto) - drawn(upto - F.col("calls"))).cast("int").alias("times"))
    draws = times.where("times > 0").select(value, F.explode(F.sequence(F.lit(1), "times")).alias("draw"))
    mixed = Window.orderBy(F.xxhash64(F.lit(seed), F.lit("order"), value, "draw"), value, "draw")
    return draws.select(F.row_number().over(mixed).cast("long").alias("position"), value)
