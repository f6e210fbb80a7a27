"""Items that the same buyers choose together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_affinity(purchases: DataFrame, buyer: str, item: str) -> DataFrame:
    """Per pair item_a < item_b with a common buyer: buyers_a, buyers_b, buyers_both and
    ``lift``, how many times more common buyers there are than if choices were independent.

    Repeated purchases count once; rows without a buyer or item are left out. Baskets are
    joined with themselves by buyer, so adaptive execution can split a buyer of very many
    items, and pairs are counted before they are shuffled.
    """
    baskets = (purchases.select(F.col(buyer).alias("buyer"), F.col(item).alias("item"))
               .where("buyer is not null and item is not null").distinct())
    other = baskets.withColumnsRenamed({"item": "other"})
    pairs = (baskets.join(other, "buyer").where("item < other")
             .groupBy(F.col("item").alias("item_a"), F.col("other").alias("item_b"))
             .agg(F.count("*").alias("buyers_both")))
    sizes = baskets.groupBy("item").agg(F.count("*").alias("buyers"))
    everyone = baskets.select(F.count_distinct("buyer")).scalar()
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return (pairs.join(sizes.toDF("item_a", "buyers_a"), "item_a").join(sizes.toDF("item_b", "buyers_b"), "item_b")
            .select("item_a", "item_b", "buyers_a", "buyers_b", "buyers_both",
                    (F.col("buyers_both").cast("double") * everyone / chance).alias("lift")))
