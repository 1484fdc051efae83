"""Products that customers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir

#: A set is reported from one basket in so many on, and from two baskets at least.
ONE_IN = 1000


def products_bought_together(sales: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of products often bought by the same customer on one day, with their lift over chance.

    Spark ML grows frequent-pattern trees per group of items, so no basket is
    expanded into its subsets. The shares of single products come out of
    the same search.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = (
        sales.where("qty > 0 and customer_id is not null and order_date is not null and product_id is not null")
        .groupBy("customer_id", "order_date")
        .agg(F.collect_set("product_id").alias("items"))
        .where(F.size("items") > 1)
        .select("items")
        .checkpoint()
    )
    n = baskets.count()
    least = max(2, -(-n // one_in))
    # Half a basket below the count wanted, so that rounding can't move the limit.
    search = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)))
    found = search.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets")).checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("n_baskets") / n).alias("share"))
    return (
        found.where(F.size("items") > 1)
        .select("items", "n_baskets", F.explode("items").alias("item"))
        .join(single, "item")
        .groupBy("items", "n_baskets")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join("items", "|").alias("products"),
            F.size("items").alias("n_products"),
            "n_baskets",
            (F.col("n_baskets") / n / F.col("by_chance")).alias("lift"),
        )
    )
