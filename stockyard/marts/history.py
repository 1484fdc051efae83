"""Version history over the staged (all-versions) tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.gold import net_revenue
from stockyard.operators.silver import PRODUCT_COLUMNS, SALES_COLUMNS, latest_order


def _same(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return cond


def product_version_history(staged_products: DataFrame) -> DataFrame:
    """Each distinct version of a product with the load-time interval in which it was current.

    Per load time only the cleaning tie-break winner counts; a version is
    emitted when the product first appears or any of its nine attributes
    (NULL equal to NULL) differs from the previous load's winner.
    """
    values = list(PRODUCT_COLUMNS[1:])
    valid = staged_products.where(F.col("product_id").isNotNull())
    per_load = Window.partitionBy("product_id", "ingestion_timestamp").orderBy(*latest_order(values))
    winners = valid.withColumn("_r", F.row_number().over(per_load)).where(F.col("_r") == 1)
    seq = Window.partitionBy("product_id").orderBy("ingestion_timestamp")
    with_prev = winners.select(
        "product_id",
        "ingestion_timestamp",
        *values,
        F.row_number().over(seq).alias("_n"),
        *[F.lag(c).over(seq).alias(f"_prev_{c}") for c in values],
    )
    emitted = with_prev.where((F.col("_n") == 1) | ~_same(values))
    nxt = Window.partitionBy("product_id").orderBy("ingestion_timestamp")
    out = emitted.select(
        "product_id",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(nxt).alias("valid_to"),
        *values,
    )
    return out.select(
        "product_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "product_name",
        "category",
        "is_active",
        "currency",
        "base_price",
        "base_cost",
        "holding_cost_rate",
    )


def _versions_per_key(staged_sales: DataFrame) -> DataFrame:
    """sales_id and versions: what each delivery held for the key, with the moments it was loaded and replaced.

    A delivered version lives from its load until another delivery replaces its
    logical date. A key has at most one version per delivery.
    """
    values = list(SALES_COLUMNS[1:])
    loads = staged_sales.groupBy("logical_date", "ingestion_timestamp").agg(F.min("batch_id").alias("_by"))
    following = Window.partitionBy("logical_date").orderBy("ingestion_timestamp")
    replaced = loads.select(
        "logical_date",
        "ingestion_timestamp",
        F.lead("ingestion_timestamp").over(following).alias("gone_at"),
        F.lead("_by").over(following).alias("gone_by"),
    )
    load = ["logical_date", "ingestion_timestamp", "batch_id"]
    own = Window.partitionBy("sales_id", *load).orderBy(*latest_order(values))
    return (
        staged_sales.withColumn("_r", F.row_number().over(own))
        .where("_r = 1")
        .join(F.broadcast(replaced), ["logical_date", "ingestion_timestamp"])
        .groupBy("sales_id")
        .agg(
            F.collect_list(
                F.struct(
                    F.struct(F.col("ingestion_timestamp").alias("at"), F.col("batch_id").alias("by")).alias("loaded"),
                    "logical_date",
                    F.struct(F.col("gone_at").alias("at"), F.col("gone_by").alias("by")).alias("gone"),
                    F.struct(*values).alias("row"),
                )
            ).alias("versions")
        )
    )


def delivery_change_summary(staged_sales: DataFrame) -> DataFrame:
    """Per delivery, how many of its keys are new, changed or unchanged against the table it was loaded into.

    ``staged_sales`` holds every delivered version (replaced deliveries
    included) with its ``logical_date``. A rerun still meets the delivery that it
    replaces; later deliveries no longer do.
    """
    delivery = ["batch_id", "logical_date", "ingestion_timestamp"]
    versions = _versions_per_key(staged_sales.where(F.col("sales_id").isNotNull()))

    def current(own: Column) -> Column:
        """The newest version that was in place just before ``own`` was loaded."""
        at = own["loaded"]["at"]
        there = F.filter(
            "versions", lambda v: (v["loaded"]["at"] < at) & (v["gone"]["at"].isNull() | (v["gone"]["at"] >= at))
        )
        return F.array_max(F.transform(there, lambda v: F.struct(v["loaded"]["at"].alias("at"), v["row"].alias("row"))))

    compared = versions.select("versions", F.explode("versions").alias("own")).select(
        F.col("own.loaded.by").alias("batch_id"),
        F.col("own.logical_date").alias("logical_date"),
        F.col("own.loaded.at").alias("ingestion_timestamp"),
        F.col("own.row").alias("row"),
        current(F.col("own")).alias("before"),
    )
    same = F.col("before.row").eqNullSafe(F.col("row"))
    status = F.when(F.col("before").isNull(), "new").when(same, "unchanged").otherwise("changed")
    per_key = compared.select(*delivery, status.alias("status")).groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("status") == "new").alias("n_new"),
        F.count_if(F.col("status") == "changed").alias("n_changed"),
        F.count_if(F.col("status") == "unchanged").alias("n_unchanged"),
    )
    per_delivery = staged_sales.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sales_id").isNull()).alias("null_keys")
    )
    out = per_delivery.join(per_key, delivery, "left")
    zero = F.lit(0)
    return out.select(
        "batch_id",
        "logical_date",
        F.col("ingestion_timestamp").alias("ingested_at"),
        F.col("rows").cast("bigint"),
        F.coalesce("distinct_keys", zero).cast("bigint").alias("distinct_keys"),
        F.coalesce("n_new", zero).cast("bigint").alias("n_new"),
        F.coalesce("n_changed", zero).cast("bigint").alias("n_changed"),
        F.coalesce("n_unchanged", zero).cast("bigint").alias("n_unchanged"),
        F.col("null_keys").cast("bigint"),
    )


def sales_change_feed(staged_sales: DataFrame) -> DataFrame:
    """Rows that each delivery inserts, updates or deletes in the published sales table.

    A key's published row can only change when one of its own versions is
    loaded or replaced, so each key is followed through those moments alone: at each one
    the newest living version wins, as in cleaning, and counts if it has a
    product.
    """
    versions = _versions_per_key(staged_sales)

    def published(moment: Column) -> Column:
        living = F.filter(
            "versions",
            lambda v: (v["loaded"]["at"] <= moment["at"])
            & (v["gone"]["at"].isNull() | (v["gone"]["at"] > moment["at"])),
        )
        newest = F.array_max(F.transform(living, lambda v: F.struct(v["loaded"]["at"].alias("at"), v["row"].alias("row"))))
        return F.transform(F.array(newest), lambda n: F.when(n["row"]["product_id"].isNotNull(), n["row"]))[0]

    moments = F.array_sort(
        F.array_distinct(
            F.concat(
                F.transform("versions", lambda v: v["loaded"]),
                F.filter(F.transform("versions", lambda v: v["gone"]), lambda m: m["at"].isNotNull()),
            )
        )
    )
    states = versions.select(
        "sales_id", F.transform(moments, lambda m: F.struct(m.alias("moment"), published(m).alias("row"))).alias("states")
    )
    steps = states.select("sales_id", "states", F.posexplode("states").alias("at", "state")).select(
        "sales_id",
        "state.moment",
        F.col("state.row").alias("after"),
        F.when(F.col("at") > 0, F.get("states", F.col("at") - 1)["row"]).alias("before"),
    )
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    rows = steps.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.col("moment.by").alias("batch_id"),
        F.col("moment.at").alias("ingested_at"),
        change.alias("change"),
        "sales_id",
        "after.*",
    )
    return rows.withColumn("net_revenue", F.when(F.col("change") != "delete", net_revenue()))
