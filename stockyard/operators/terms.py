"""Published supplier terms, purchase charges and exchange rates, and amounts in euros.

A rate is the number of units of a currency for one euro. It holds from its
date until the currency's next rate, the last one without end. An amount is
converted at the rate that held on the amount's own date; without an amount,
a date, a currency or a rate there is no euro value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.casts import currency_code
from stockyard.operators.silver import latest_per_key

EURO = "EUR"


def dim_supplier(staged: DataFrame) -> DataFrame:
    """The newest version of each supplier that has an id."""
    values = ["supplier_name", "region", "agreed_lead_days"]
    valid = staged.where(F.col("supplier_id").isNotNull())
    return latest_per_key(valid, ["supplier_id"], values).select("supplier_id", *values)


def dim_exchange_rate(staged: DataFrame) -> DataFrame:
    """Each currency's rates with the period in which they hold (``valid_to`` exclusive)."""
    valid = staged.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
    usable = latest_per_key(valid, ["currency", "rate_date"], ["rate"]).where("rate > 0")
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    return usable.select("currency", F.col("rate_date").alias("valid_from"), following.alias("valid_to"), "rate")


def with_euro_rate(df: DataFrame, rates: DataFrame, currency: str, date: str, name: str = "euro_rate") -> DataFrame:
    """``df`` with the units of ``currency`` that made one euro on ``date``; 1 for euros, NULL if unknown.

    Rates are spread over the days on which they hold, so both joins are on
    equality and Spark broadcasts the rates as long as they are small. Days
    after a currency's last rate use the day of that rate.
    """
    newest = rates.where(F.col("valid_to").isNull()).select(
        F.col("currency").alias("_newest_of"), F.col("valid_from").alias("_newest")
    )
    last_day = F.coalesce(F.date_sub("valid_to", 1), "valid_from")
    daily = rates.select(
        F.col("currency").alias("_rate_of"), F.explode(F.sequence("valid_from", last_day)).alias("_day"), "rate"
    ).withColumnRenamed("rate", "_rate")
    code = currency_code(currency)
    day = F.when(F.col(date).isNotNull(), F.least(F.col(date), F.col("_newest")))
    rate = F.when(F.col(date).isNull(), None).when(code == EURO, 1.0).otherwise(F.col("_rate").cast("double"))
    return (
        df.join(newest, code == F.col("_newest_of"), "left")
        .join(daily, (code == F.col("_rate_of")) & (day == F.col("_day")), "left")
        .withColumn(name, rate)
        .drop("_newest_of", "_newest", "_rate_of", "_day", "_rate")
    )


def fact_purchase_charges(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """The newest version of each charge, dropped if that version names no purchase line."""
    values = ["po_line_id", "charge_type", "charge_date", "amount", "charge_currency"]
    latest = latest_per_key(staged.where(F.col("charge_id").isNotNull()), ["charge_id"], values)
    kept = latest.where(F.col("po_line_id").isNotNull()).select("charge_id", *values)
    return with_euro_rate(kept, rates, "charge_currency", "charge_date").select(
        "charge_id", *values, (F.col("amount").cast("double") / F.col("euro_rate")).alias("amount_eur")
    )
