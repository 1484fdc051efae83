"""Missing-value tokens of the CSV feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in a CSV feed, matched exactly (case and
# spaces count). These are the defaults of the pandas CSV reader the feeds were
# written for.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def missing_to_null(col: Column | str) -> Column:
    """NULL when the text is NULL or exactly one of ``MISSING_TOKENS``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
