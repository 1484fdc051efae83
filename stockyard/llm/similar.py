"""Near-duplicate documents: an n-gram Jaccard join with MinHash banding.

Texts are compared as sets of five-word shingles, ASCII case ignored. Texts
with equal sets form one class and are compared once. MinHash signatures are
cut into bands; classes that agree on a band meet in a bucket, and every pair
in a bucket is verified on its full shingle sets. Band and row counts follow
from the similarity threshold and the wanted recall.

Large buckets are split into blocks that meet pairwise, each pair of blocks in
a task of its own. A task returns one row per linked class (its links counted,
and one edge towards the others), never the pairs themselves, so the rows grow
with the documents and not with the square of a group.

Defined cases: null, empty and wordless texts have the empty set, which is
equal to itself only, so they form one group; a text of fewer than five words
has one shingle; repeated rows are copies of each other; rows without an id
take part and get their group's id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.llm.shared import carries_columns, small_side, stored
from stockyard.llm.text_bytes import in_slices, mix, shingle_sets, text_bytes, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 160
#: A block of a bucket holds about this many classes and shingles at most.
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 500_000
#: Classes to verify carry their buckets (some 300 bytes), so fewer of them are broadcast.
BROADCAST_CLASSES = 100_000


def bands_and_rows(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the wanted recall.

    More rows per band mean fewer false candidates but more bands; the most
    rows that ``hashes`` signature values allow are taken.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _signatures(n: int, bands: int, rows: int):
    """A function over record batches (doc_id, text_hash, text): the shingle-set digest and band hashes."""
    draw = np.random.default_rng(5)
    factors = draw.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, bounds = shingle_sets(*word_hashes(*text_bytes(batch.column("text"))), n)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            digests = np.zeros(len(batch), np.uint64)
            keys = np.zeros((len(batch), bands), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                digests[full] = mix(np.add.reduceat(mix(shingles ^ np.uint64(0x5BD1E995)), starts))
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for band in range(bands):
                    key = np.full(len(full), band + 1, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        key = mix(key ^ np.minimum.reduceat(short * factors[k] + shifts[k], starts))
                    keys[full, band] = key
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "digest": digests.view(np.int64),
                    "n_shingles": sizes.astype(np.int64),
                    "bands": pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32),
                        keys[full].ravel().view(np.int64),
                    ),
                }
            )

    return run


def _with_sets(n: int):
    """A function over record batches (node, copies, meets, text): text replaced by its shingle set's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, bounds = shingle_sets(*word_hashes(*text_bytes(batch.column("text"))), n)
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            rest = {c: batch.column(c) for c in ("node", "copies", "meets")}
            yield pa.record_batch(rest | {"shingles": pa.array(sets, pa.binary())})

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections of sorted sets of distinct numbers."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(1, 4_000_000 // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (first, first + step))
        part = np.zeros((n, step), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common


def _links_of_unit(threshold: float):
    """A function over one unit's rows: a row (node, other, links) for each class with a link in it."""

    def run(key: tuple, unit: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        node, at = np.unique(unit.column("node").to_numpy(), return_index=True)
        unit = unit.take(pa.array(at))
        block, copies = unit.column("block").to_numpy(), unit.column("copies").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in unit.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = overlaps(sets)
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        if key[1].as_py() != key[2].as_py():
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        # Classes may meet in several buckets; a link counts in the smallest of them.
        counted = linked.copy()
        earlier: dict[int, list[int]] = {}
        for i, meets in enumerate(unit.column("buckets").to_pylist()):
            for other in meets:
                if other < bucket:
                    earlier.setdefault(other, []).append(i)
        for members in earlier.values():
            if len(members) > 1:
                counted[np.ix_(members, members)] = False
        root = np.arange(len(node))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(node)).min(axis=1, initial=len(node)))
            if (least == root).all():
                break
            root = least
        found = np.flatnonzero(linked.any(axis=1))
        return pa.table(
            {"node": node[found], "other": node[root[found]], "links": (counted @ copies.astype(np.int64))[found]}
        )

    return run


def similar_groups(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id and n_links.

    ``class_id`` is the smallest doc_id among all documents connected by
    links; ``n_links`` counts the other documents whose similarity to this one
    is at least ``threshold``.
    """
    bands, rows = bands_and_rows(threshold, recall)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(
        texts.mapInArrow(
            _signatures(SHINGLE, bands, rows),
            "doc_id long, text_hash long, digest long, n_shingles long, bands array<long>",
        )
    )
    classes = stored(
        signed.groupBy(F.col("digest").alias("node")).agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max("n_shingles").alias("n_shingles"),
            F.max("bands").alias("bands"),
        )
    )

    # Buckets with the same members say the same; one of them is kept.
    in_band = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        in_band.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.sum("n_shingles").alias("shingles"),
        )
        .where("n > 1")
        .groupBy("n", "members", "shingles")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        )
    )
    meets = (
        in_band.select("node", "bucket")
        .join(buckets, "bucket")
        .groupBy("node")
        .agg(F.collect_list(F.struct("bucket", "blocks")).alias("meets"))
    )
    to_verify = stored(
        classes.join(meets, "node").select(
            "node", "copies", "meets", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")
        )
    )

    same = (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    sets = (
        texts.join(small_side(to_verify, BROADCAST_CLASSES), same)
        .select("node", "copies", "meets", "text")
        .mapInArrow(
            _with_sets(SHINGLE),
            "node long, copies long, meets array<struct<bucket:long,blocks:int>>, shingles binary",
        )
    )
    block = F.pmod(F.xxhash64("node"), F.col("meet.blocks")).cast("int")
    units = (
        sets.withColumn("buckets", F.col("meets.bucket"))
        .withColumn("meet", F.explode("meets"))
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("meet.blocks") - 1)))
        .select(
            F.col("meet.bucket").alias("bucket"),
            F.least("block", "with").alias("i"),
            F.greatest("block", "with").alias("j"),
            "node",
            "copies",
            "buckets",
            "block",
            "shingles",
        )
    )
    links = stored(
        units.groupBy("bucket", "i", "j").applyInArrow(
            _links_of_unit(threshold), "node long, other long, links long"
        )
    )

    grouped = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    per_node = links.groupBy("node").agg(F.sum("links").alias("links"))
    member = classes.select("node", "first_id", "copies").join(grouped, "node", "left").join(per_node, "node", "left")
    member = stored(
        member.where("copies > 1 or root is not null").select(
            "node",
            F.coalesce("root", "node").alias("root"),
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    named = member.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = stored(member.join(named, "root").select(F.col("node").alias("digest"), "class_id", "n_links"))
    return signed.join(small_side(named), "digest", "left").select(
        "doc_id",
        "text_hash",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


@carries_columns("doc_id", "text")
def one_of_each_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows repeated with their id are reduced to one. Documents without an id
    stay unless their group has a document with one.
    """
    rows = stored(
        similar_groups(docs, threshold)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.max("class_id").alias("class_id"), F.count("*").alias("n"))
        .select("_id", "_hash", "n", F.expr("class_id is not null and not (_id <=> class_id)").alias("gone"))
        .where("gone or (n > 1 and _id is not null)")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = docs.join(small_side(rows.select("_id", "_hash")), same, "left_anti")
    repeated = rows.where("not gone").select("_id", "_hash")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(small_side(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))
