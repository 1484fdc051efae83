"""Suppliers that may have been entered more than once under similar names.

Two names that differ in few places share most of their character pairs. Each
name is filed under its rarest pairs, just so many that two matching names must have one of
them in common, and only names that meet there are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.groups import linked_groups

#: One changed, added or missing character is allowed for so many characters of the longer name.
PER_CHANGE = 10


def compared_name(name: str) -> Column:
    """The name in lower case, without outer white space and with single spaces inside; NULL if nothing is left."""
    single = F.regexp_replace(F.lower(name), r"(?U)\s+", " ")
    return F.nullif(F.trim(single), F.lit(""))


def _pairs() -> Column:
    """The character pairs of ``name``; the second "ab" of a name is another pair than the first."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("name") - 1), lambda i: F.substring("name", i, 2))
    return F.transform(
        pairs, lambda pair, i: F.struct(pair.alias("pair"), F.size(F.filter(F.slice(pairs, 1, i), lambda p: p == pair)).alias("nth"))
    )


def similar_names(names: DataFrame) -> DataFrame:
    """(a, b) for all distinct ``name`` that match another one, a before b."""
    # Names shorter than this must be equal.
    long = names.where(F.length("name") >= PER_CHANGE - 1)
    held = long.select("name", F.explode(_pairs()).alias("pair"))
    ranked = held.join(held.groupBy("pair").agg(F.count("*").alias("uses")), "pair")
    rarest = ranked.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("uses", "pair"))).getField("pair").alias("pairs"))
    # A change spoils two pairs at most. The longer name may have a ninth more characters than this one.
    changes = F.floor(F.length("name") / (PER_CHANGE - 1)).cast("int")
    filed = rarest.select("name", F.explode(F.slice("pairs", F.lit(1), 2 * changes + 1)).alias("pair"))
    a, b = filed.withColumnRenamed("name", "a"), filed.withColumnRenamed("name", "b")
    allowed = F.floor(F.greatest(F.length("a"), F.length("b")) / PER_CHANGE)
    near = F.abs(F.length("a") - F.length("b")) <= allowed
    met = a.join(b, "pair").where("a < b").where(near).select("a", "b").distinct()
    return met.where(F.levenshtein("a", "b") <= allowed)


def supplier_name_matches(suppliers: DataFrame) -> DataFrame:
    """Suppliers whose names match another supplier's, directly or through others, with their group."""
    named = suppliers.select("supplier_id", "supplier_name", compared_name("supplier_name").alias("name"))
    named = named.where(F.col("name").isNotNull())
    groups = linked_groups(similar_names(named.select("name").distinct()))
    grouped = named.join(groups.withColumnRenamed("id", "name"), "name", "left").withColumn(
        "group", F.coalesce("group_id", "name")
    )
    sizes = grouped.groupBy("group").agg(F.min("supplier_id").alias("group_id"), F.count("*").alias("group_size"))
    return grouped.drop("group_id").join(sizes.where("group_size > 1"), "group").select(
        "supplier_id", "supplier_name", "group_id", "group_size"
    )
