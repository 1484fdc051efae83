"""Labelled texts for training a classifier, bounded in number and length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 31

#: Every fifth document, by a checksum of its id, is never trained on.
FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training; documents without an id are not."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def first_by_hash(rows: DataFrame, n: int, salt: str) -> DataFrame:
    """The ``n`` rows with the lowest hash of doc_id: a random sample, the same on each run.

    Most rows are filtered out by their hash before any are gathered.
    """
    order = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(_RANGE))
    limit = 2 * (n + 100) * _RANGE // max(1, rows.count())
    return rows.where(order < limit).orderBy(order, *rows.columns).limit(n)


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> tuple[list[str], list[int]]:
    """At most ``max_rows`` labelled texts of ``max_bytes`` in all, and their labels, on the driver.

    Rows are taken in the order of a hash of their id, so that the sample is
    random and the same on each run. Longer texts than a hundredth of
    ``max_bytes`` are left out of training; they are still scored whole.
    Conflicting labels of one document are all used; null labels are not.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("_label"))
    # The ids are chosen before any text is read, so only the sample's texts are moved.
    chosen = first_by_hash(known, max_rows, "train")
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, max_bytes // 100))
    rows = texts.join(F.broadcast(chosen), "doc_id").withColumn("_order", F.xxhash64("doc_id"))
    taken, left = ([], []), max_bytes
    for row in rows.orderBy("_order", "_label", "text").toLocalIterator():
        left -= len(row["text"].encode())
        if left < 0:
            break
        taken[0].append(row["text"])
        taken[1].append(int(row["_label"]))
    return taken
