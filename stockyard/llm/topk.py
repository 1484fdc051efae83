"""Exact top-k search by inner product.

Vectors are laid out in blocks by descending length. A first look at the
longest vectors gives each query a score that its k best must reach. A block of
queries then meets a block of vectors only if their lengths allow such a score.
Inside a pair of blocks the vectors are taken longest first. Inner products are
summed over the leading directions of the data (from its singular value
decomposition), and the rest is bounded by Cauchy-Schwarz, so that only
pairs whose bound reaches the query's current k-th best are worked out in full.

Scores are inner products of whole numbers and exact as long as they fit 64 bits.

Defined cases: vectors that are null or hold null or non-finite components, and
rows without an id, take no part; shorter vectors count as padded with zeros;
equal scores go to the smaller id; with fewer than k other vectors all are
returned; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.shared import stored

K = 10
#: Vectors and queries in a block, and the longest vectors that give the first bounds.
VECTORS = 16_384
QUERIES = 1_024
HEAD = 4_096
#: Vectors handled at once inside a block.
STEP = 1_024
#: Largest share of the squared length that the leading directions may leave out.
REST = 0.2

_BLOCK = "longest double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, v (floor of ``scale`` times each component) and length of the vectors that take part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return usable.select("vec_id", scaled.alias("v")).withColumn("length", F.sqrt(squares))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    full = np.zeros((len(sizes), width), np.int64)
    full[np.arange(width) < sizes[:, None]] = flat
    return full


def _packed(width: int, rows: int):
    """A function that packs (vec_id, v, length) rows, in their order, into blocks of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, width), np.int64)

        def block(n: int) -> pa.RecordBatch:
            longest = np.sqrt((vectors[:n].astype(float) ** 2).sum(axis=1).max())
            return pa.record_batch(
                {"longest": [longest], "ids": [ids[:n].tobytes()], "vectors": [vectors[:n].tobytes()]}
            )

        for batch in batches:
            ids = np.concatenate((ids, batch.column("vec_id").to_numpy()))
            vectors = np.concatenate((vectors, _matrix(batch.column("v"), width)))
            while len(ids) >= rows:
                yield block(rows)
                ids, vectors = ids[rows:], vectors[rows:]
        if len(ids):
            yield block(len(ids))

    return run


def directions(rows: DataFrame, width: int) -> np.ndarray:
    """The data's singular directions as columns, strongest first, from summed second moments."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = _matrix(batch.column("v"), width).astype(float)
            total += part.T @ part
        yield pa.record_batch({"place": np.arange(width * width), "value": total.ravel()})

    found = rows.select("v").mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros(width * width)
    for place, value in found.collect():
        total[place] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    most = np.sqrt((a.astype(float) ** 2).sum(axis=1).max() * (b.astype(float) ** 2).sum(axis=1).max())
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**52 else a @ b.T


class Search:
    """The best k of a block of queries so far, and how further vectors are taken in."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        turned = queries @ turn
        energy = np.cumsum((turned**2).sum(axis=0))
        self.lead = int(np.searchsorted(energy, (1 - REST) * energy[-1])) + 1
        self.turn, self.turned = turn, turned[:, : self.lead]
        self.rest = np.sqrt((turned[:, self.lead :] ** 2).sum(axis=1))
        self.length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def take(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in vectors of descending length."""
        for at in range(0, len(ids), STEP):
            part, names = vectors[at : at + STEP], ids[at : at + STEP]
            lengths = np.sqrt((part.astype(float) ** 2).sum(axis=1))
            slack = 1e-9 * self.length * lengths.max() + 1e-6
            alive = np.flatnonzero(self.length * lengths.max() + slack >= self.least)
            if not len(alive):
                continue
            turned = part @ self.turn
            rest = np.sqrt((turned[:, self.lead :] ** 2).sum(axis=1))
            bound = self.turned[alive] @ turned[:, : self.lead].T + self.rest[alive, None] * rest
            open_pairs = (bound + slack[alive, None] >= self.least[alive, None]) & (self.ids[alive, None] != names)
            some = open_pairs.any(axis=1)
            columns = np.flatnonzero(open_pairs.any(axis=0))
            if not len(columns):
                continue
            exact = _product(self.queries[alive[some]], part[columns])
            for q, scores, own in zip(alive[some], exact, open_pairs[some][:, columns], strict=True):
                own = own & (scores >= self.least[q])
                score = np.concatenate((self.found[q][0], scores[own]))
                name = np.concatenate((self.found[q][1], names[columns[own]]))
                best = np.lexsort((name, -score))[: self.k]
                self.found[q] = score[best], name[best]
                if len(best) == self.k:
                    self.least[q] = max(self.least[q], score[best[-1]])


def nearest(rows: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors of each query row.

    ``rows`` comes from ``whole_vectors``. The queries are a stated part of the
    rows; they meet all vectors in blocks, never as single pairs.
    """
    rows = stored(rows)
    n, n_queries, width = rows.agg(F.count("*"), F.count_if(is_query), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    turn = directions(rows, width)

    order = [F.desc("length"), F.asc("vec_id")]

    def in_blocks(dealt: DataFrame, size: int) -> DataFrame:
        return dealt.sortWithinPartitions(*order).mapInArrow(_packed(width, size), _BLOCK)

    longest = rows.orderBy(F.desc("length"), "vec_id").limit(HEAD).select("vec_id", "v").collect()
    head_ids = np.array([r["vec_id"] for r in longest], np.int64)
    head = np.zeros((len(longest), width), np.int64)
    for i, row in enumerate(longest):
        head[i, : len(row["v"])] = row["v"]

    def with_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist(), strict=True):
                search = Search(np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, width), turn, k)
                search.take(head_ids, head)
                reach = np.min(search.least / np.maximum(search.length, 1e-9))
                yield pa.record_batch(
                    {"reach": [reach], "query_ids": [ids], "queries": [vectors], "least": [search.least.tobytes()]}
                )

    query_blocks = in_blocks(rows.where(is_query).repartition(-(-n_queries // QUERIES) or 1), QUERIES).mapInArrow(
        with_bounds, "reach double, query_ids binary, queries binary, least binary"
    )
    vector_blocks = in_blocks(rows.repartitionByRange(-(-n // VECTORS) or 1, *order), VECTORS)
    pairs = vector_blocks.join(stored(query_blocks), F.col("longest") * (1 + 1e-9) >= F.col("reach"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids = np.frombuffer(pair["query_ids"], np.int64)
                own = Search(ids, np.frombuffer(pair["queries"], np.int64).reshape(-1, width), turn, k)
                own.least = np.frombuffer(pair["least"], float).copy()
                own.take(np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["vectors"], np.int64).reshape(-1, width))
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(ids, [len(s) for s, _ in own.found]),
                        "vec_id": np.concatenate([name for _, name in own.found]),
                        "score": np.concatenate([score for score, _ in own.found]),
                    }
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
