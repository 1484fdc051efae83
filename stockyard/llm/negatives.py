"""Hard negatives for contrastive training, from exact inner products.

For each anchor the nearest rows of its own label are its positives. A hard
negative is a row of another label that scores close to a positive, but not so
close that it is likely to be a positive with a wrong label: its score lies in
a window given as percentages of the positive's score.

Scores are exact whole numbers although the products run in 32-bit floats. Both
matrices are reduced modulo a few primes so small that no sum of products
exceeds the 24 bits that such a float holds exactly, one product is taken per
prime, and the signed score is put together from its remainders. The longest
vector bounds all scores and so tells how many primes are needed.

Rows are laid out in blocks by label. Blocks of anchors meet the blocks that
may hold their label for positives, and all others for negatives. Only the best few
rows of each anchor leave a pair of blocks.

Defined cases: rows without an id or a label take no part, nor do vectors that
are null or hold a null or non-finite component; of rows that repeat an id the
first by label and vector counts; a shorter vector counts as padded with zeros;
equal scores go to the smaller id; an anchor without positives, a positive
whose window is empty (a negative score has none) and an empty table give no
rows. Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.shared import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative's score in percent of the positive's: at least and at most.
WINDOW = (50, 95)
#: Rows in a block of candidates and of anchors.
ROWS = 8_192
ANCHORS = 512
#: Components multiplied at once. With remainders of at most 254 their products sum to less than 2**24.
WIDTH = 256
LARGEST_PRIME = 509

_LEAST = np.iinfo(np.int64).min


def primes_for(most: int) -> list[int]:
    """The largest usable primes whose product tells all whole numbers from -most to most apart."""
    chosen, product = [], 1
    for p in range(LARGEST_PRIME, 2, -2):
        if product > 2 * most:
            break
        if all(p % d for d in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
    return chosen


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """The remainders of whole numbers modulo an odd p, from -(p - 1) / 2 to (p - 1) / 2."""
    half = p // 2
    return x - p * ((x + half) // p)


def inner_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices, by their remainders."""
    width = min(a.shape[1], b.shape[1])
    total, step = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        left, right = (_centred(x[:, :width], p).astype(np.float32) for x in (a, b))
        rest = np.zeros(total.shape, np.int32)
        for at in range(0, width, WIDTH):
            part = left[:, at : at + WIDTH] @ right[:, at : at + WIDTH].T
            rest = _centred(rest + part.astype(np.int32), p)
        # What the primes so far leave open is a multiple of their product.
        digit = _centred(_centred(rest - total, p) * pow(step, -1, p), p)
        total += digit * step
        step *= p
    return total


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k greatest scores of each row, without those at ``_LEAST``; the first of equals wins."""
    every, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        there = scores[every, at] > _LEAST
        if not there.any():
            break
        found.append((every[there], at[there]))
        scores[every, at] = _LEAST
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _blocks(size: int, others: tuple[str, ...] = ()):
    """A function that packs sorted rows into blocks of ``size`` vectors of one width, each ordered by id."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(pc.sort_indices(rows, [("vec_id", "ascending")])).combine_chunks()
        flat = {c: rows.column(c).to_numpy() for c in ("vec_id", "label")}
        flat |= {c: pc.list_flatten(rows.column(c)).to_numpy() for c in ("v", *others)}
        ends = {"first": [flat["label"].min()], "last": [flat["label"].max()], "n": [len(rows)]}
        return pa.record_batch(ends | {c: pa.array([x.astype(np.int64).tobytes()]) for c, x in flat.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, width = None, -1
        for batch in batches:
            widths = pc.list_value_length(batch.column("v")).to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(widths)) + 1), len(widths)]):
                if a == b:
                    continue
                if held is not None and widths[a] != width:
                    yield block(held)
                    held = None
                part, width = pa.Table.from_batches([batch.slice(a, b - a)]), widths[a]
                held = part if held is None else pa.concat_tables([held, part])
                while len(held) > size:
                    yield block(held.slice(0, size))
                    held = held.slice(size)
        if held is not None:
            yield block(held)

    names = ("vec_id", "label", "v", *others)
    return run, "first long, last long, n long, " + ", ".join(f"{c} binary" for c in names)


def _in_blocks(rows: DataFrame, n: int, size: int, others: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` in blocks of neighbours by label, about one block to a partition."""
    order = ["label", F.size("v"), "vec_id"]
    run, schema = _blocks(size, others)
    partitions = -(-n // size) or 1
    # Every partition of anchors meets every one of candidates in a task, so there must not be more of them.
    dealt = rows.repartitionByRange(partitions, *order).coalesce(partitions)
    return dealt.sortWithinPartitions(*order).mapInArrow(run, schema)


def _pairs(batches: Iterator[pa.RecordBatch], primes: list[int]) -> Iterator[tuple[dict, dict, np.ndarray]]:
    """Each pair of blocks as arrays, with the scores of all anchors and candidates."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            sides = []
            for side in ("a_", "c_"):
                n = row[f"{side}n"]
                arrays = {k[2:]: np.frombuffer(x, np.int64) for k, x in row.items() if k[:2] == side and isinstance(x, bytes)}
                arrays |= {k: x.reshape(n, -1) for k, x in arrays.items() if k not in ("vec_id", "label")}
                sides.append(arrays)
            yield *sides, inner_products(sides[0]["v"], sides[1]["v"], primes)


def _named(blocks: DataFrame, prefix: str) -> DataFrame:
    return blocks.select([F.col(c).alias(prefix + c) for c in blocks.columns])


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and v (floor of ``scale`` times each component) of the rows that take part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    there = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("v"))).alias("one")
    return rows.where(there & ~F.coalesce(bad, F.lit(True))).groupBy("vec_id").agg(one).select("vec_id", "one.*")


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, label and embedding. The anchors are a stated part of
    the rows (``is_anchor`` may use vec_id and label); they meet all rows in
    blocks, never as single pairs.
    """
    rows = stored(usable_vectors(rows))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_anchors, most = rows.agg(F.count("*"), F.count_if(is_anchor), F.max(squares)).first()
    primes = primes_for(min(int((most or 0) * (1 + 1e-9)) + 1, 2**62))
    low, high = window

    candidates = stored(_named(_in_blocks(rows, n, ROWS), "c_"))
    anchors = rows.where(is_anchor)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, c, scores in _pairs(batches, primes):
            own = (a["label"][:, None] == c["label"]) & (a["vec_id"][:, None] != c["vec_id"])
            i, j = _best(np.where(own, scores, _LEAST), positives)
            yield pa.record_batch({"vec_id": a["vec_id"][i], "positive_id": c["vec_id"][j], "score": scores[i, j]})

    first = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    may_share = (F.col("a_first") <= F.col("c_last")) & (F.col("a_last") >= F.col("c_first"))
    found = (
        _named(_in_blocks(anchors, n_anchors, ANCHORS), "a_")
        .join(candidates, may_share)
        .mapInArrow(near, "vec_id long, positive_id long, score long")
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= positives)
        .groupBy("vec_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("best"))
    )
    def padded(field: str) -> Column:
        """A field of the positives, one value per place; missing ones get -1, a score whose window is empty."""
        places = F.sequence(F.lit(0), F.lit(positives - 1))
        own = F.col(f"best.{field}")
        return F.transform(places, lambda i: F.coalesce(F.get(own, i), F.lit(-1).cast("bigint"))).alias(field)

    with_positives = stored(anchors.join(found, "vec_id").select("vec_id", "label", "v", padded("positive_id"), padded("score")))

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, c, scores in _pairs(batches, primes):
            scores[a["label"][:, None] == c["label"]] = _LEAST
            for k in range(positives):
                goal = a["score"][:, k]
                least = np.array([-(-low * int(x) // 100) for x in goal])[:, None]
                greatest = np.array([high * int(x) // 100 for x in goal])[:, None]
                i, j = _best(np.where((scores >= least) & (scores <= greatest), scores, _LEAST), negatives)
                yield pa.record_batch(
                    {
                        "anchor_id": a["vec_id"][i],
                        "positive_id": a["positive_id"][i, k],
                        "negative_id": c["vec_id"][j],
                        "positive_score": goal[i],
                        "negative_score": scores[i, j],
                    }
                )

    one_label = (F.col("a_first") == F.col("a_last")) & (F.col("c_first") == F.col("c_last"))
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        stored(_named(_in_blocks(with_positives, n_anchors, ANCHORS, ("positive_id", "score")), "a_"))
        .join(candidates, ~(one_label & (F.col("a_first") == F.col("c_first"))))
        .mapInArrow(
            hard,
            "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        )
        .withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
