"""Near duplicates by one-permutation MinHash and star-shaped candidate edges.

A text is the set of its three-word shingles; words stand between white space
and ASCII case is ignored. One hash per shingle gives the whole signature: the
hash range is cut into bins and each bin keeps its smallest hash. An empty bin
takes the value of the first filled bin in a probing order of its own, the same
order for every text (optimal densification), so short texts agree as
often as long ones of the same similarity. The bins are cut into bands, and
texts that agree on a band share a bucket.

Texts with equal sets are compared once. A bucket never makes all its pairs: one
member is its centre and is compared with every other member, which joins
a group of near copies in as many comparisons as it has members. What remains
are buckets whose members lie in different components. There the members outside
the largest component are compared with all members of other components, in a large
bucket by blocks that return one link for two components and never the pairs. So no
link that could join two components is lost, and only those members cost more than a
comparison each. Each comparison counts the shingles that both full sets hold.

Defined cases: null, empty and wordless texts have no shingles and are linked
with nothing; a text of one or two words has one shingle; a repeated row changes
nothing; different texts under one id each keep their row, and what is linked to
one may count for the other; rows without an id are linked with nothing and have no component; an
empty table gives an empty result. Other columns of the input are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.llm.shared import small_side, stored
from stockyard.llm.text_bytes import BETWEEN_SPACES, in_slices, mix, shingle_sets, text_bytes, word_hashes

SHINGLE = 3
#: Two texts are near duplicates from this similarity on, in percent.
PERCENT = 85
RECALL = 0.9998
#: Bins in a band. More of them mean fewer false candidates but more bands for the same recall.
ROWS = 8
#: Members of a bucket that one task compares with a centre.
CHUNK = 2_000
#: A bucket of more members is compared in blocks, of about so many members and shingles at most.
FEW = 16
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 500_000


def bands_for(percent: int = PERCENT, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands that find a pair at the limit with the wanted recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def signatures(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """The densified one-permutation signature of each non-empty set of sorted 64-bit hashes."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    place = owner * bins + ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    # Hashes ascend within a set, so the first one in a bin is the bin's smallest.
    first = np.flatnonzero(np.diff(place, prepend=-1))
    signature, filled = np.zeros(n * bins, np.uint64), np.zeros(n * bins, bool)
    signature[place[first]], filled[place[first]] = shingles[first], True
    probes = np.random.default_rng(12).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
    empty = np.flatnonzero(~filled)
    for turn in range(bins):
        if not len(empty):
            break
        source = empty - empty % bins + probes[empty % bins, turn]
        hit = filled[source]
        signature[empty[hit]] = signature[source[hit]]
        empty = empty[~hit]
    return signature.reshape(n, bins)


def _signed(bands: int, rows: int):
    """A function over record batches (doc_id, text): set size, a digest of the set in two parts, and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, bounds = shingle_sets(*word_hashes(*text_bytes(batch.column("text")), BETWEEN_SPACES), SHINGLE)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            digests, buckets = np.zeros((2, len(batch)), np.uint64), np.zeros((len(full), bands), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                for part, salt in enumerate((0x5BD1E995, 0xC2B2AE3D27D4EB4F)):
                    digests[part, full] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts)
                signature = signatures(shingles, np.append(starts, len(shingles)), bands * rows)
                buckets += np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    buckets = mix(buckets ^ signature[:, k::rows])
            lists = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": sizes.astype(np.int64),
                    "a": digests[0].view(np.int64),
                    "b": digests[1].view(np.int64),
                    "buckets": pa.ListArray.from_arrays(lists, buckets.ravel().view(np.int64)),
                }
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, n, shingles)."""
    for batch in in_slices(batches):
        shingles, bounds = shingle_sets(*word_hashes(*text_bytes(batch.column("text")), BETWEEN_SPACES), SHINGLE)
        yield pa.record_batch(
            {
                "node": batch.column("node"),
                "n": np.diff(bounds).astype(np.int64),
                "shingles": pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64)),
            }
        )


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` (centre a, member b, chunks) whose full sets are similar enough.

    A centre with many members is copied once per chunk of them, so that no task has to take them all.
    """
    member = sets.select(F.col("node").alias("b"), F.col("n").alias("b_n"), F.col("shingles").alias("b_set"))
    chunk = F.pmod(F.xxhash64("b"), "chunks").cast("int")
    members = pairs.join(member, "b").withColumn("chunk", chunk)
    copies = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    centres = pairs.groupBy(F.col("a").alias("node")).agg(F.max("chunks").alias("chunks")).select("node", copies)
    centres = centres.join(sets, "node").select(F.col("node").alias("a"), "chunk", "n", "shingles")
    # With c shingles in common, c / (n + b_n - c) is the similarity.
    common = F.size(F.array_intersect("shingles", "b_set"))
    alike = common * (100 + percent) >= (F.col("n") + F.col("b_n")) * percent
    return members.join(centres, ["a", "chunk"]).where(alike).select("a", "b")


def _joined_roots(percent: int):
    """A function over a unit's rows (rest, root, n, shingles): the pairs of components that a link joins."""

    def run(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        rest, root, n = (unit.column(c).to_numpy() for c in ("rest", "root", "n"))
        owner = np.repeat(np.arange(len(n)), n)
        flat = pc.list_flatten(unit.column("shingles")).to_numpy()
        _, column, held = np.unique(flat, return_inverse=True, return_counts=True)
        owner, column = owner[held[column] > 1], column[held[column] > 1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
        few, many = np.flatnonzero(rest), np.flatnonzero(~rest)
        common, step = np.zeros((len(few), len(many)), np.float32), max(1, 4_000_000 // len(n))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, (first, first + step))
            part = np.zeros((len(n), step), np.float32)
            part[owner[a:b], column[a:b] - first] = 1
            common += part[few] @ part[many].T
        i, j = np.nonzero(common * (100 + percent) >= (n[few, None] + n[many]) * percent)
        ends = np.unique(np.stack((root[few[i]], root[many[j]]), axis=1), axis=0)
        ends = ends[ends[:, 0] != ends[:, 1]]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return run


def links_in_blocks(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components that meet in large buckets, named by the components' roots.

    Members outside a bucket's largest component form the one side of a unit, a
    block of all its members the other.
    """

    def blocks(members: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(members / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    split = split.withColumn("i_blocks", blocks(F.col("members"), F.col("shingles"))).withColumn(
        "j_blocks", blocks(F.col("members") - F.col("largest.members"), F.col("shingles") - F.col("largest.shingles"))
    )

    def side(rows: DataFrame, rest: bool, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("node"), f"{own}_blocks").cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return rows.select("bucket", "node", "root", F.lit(rest).alias("rest"), own_block, every).select(
            "bucket", "i", "j", "node", "root", "rest"
        )

    units = side(split, False, "i", "j").union(side(split.where("rest"), True, "j", "i"))
    units = units.join(sets, "node").select("bucket", "i", "j", "rest", "root", "n", "shingles")
    return stored(units.groupBy("bucket", "i", "j").applyInArrow(_joined_roots(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked id, directly or through others) of each row of ``docs``."""
    bands = bands_for(percent, recall)
    signed = stored(
        docs.select("doc_id", "text").mapInArrow(
            _signed(bands, ROWS), "doc_id long, n_shingles long, a long, b long, buckets array<long>"
        )
    )
    digest = ["a", "b", "n_shingles"]
    # A class of equal sets is known by its smallest id.
    classes = stored(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.max("buckets").alias("buckets"))
    )
    in_bucket = classes.select("node", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    centre = F.min(F.struct("node", "n")).alias("centre")
    shared = in_bucket.groupBy("bucket").agg(F.count("*").alias("members"), centre).where("members > 1")
    members = stored(in_bucket.join(shared.select("bucket"), "bucket"))
    sets = stored(
        docs.select(F.col("doc_id").alias("node"), "text")
        .join(small_side(stored(members.select("node").distinct())), "node")
        .mapInArrow(_sets, "node long, n long, shingles array<long>")
    )

    def compared(found: DataFrame) -> DataFrame:
        """The links among the pairs that buckets propose: a centre, a member (node, n) and the bucket's size."""
        # Sets of too different sizes can't be similar enough.
        near = F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * percent
        pairs = found.where(near).select(F.col("centre.node").alias("a"), F.col("node").alias("b"), "members")
        chunks = F.ceil(F.max("members") / CHUNK).cast("int").alias("chunks")
        return stored(links(pairs.where("a != b").groupBy("a", "b").agg(chunks), sets, percent))

    linked = compared(members.join(shared, "bucket"))
    rooted = members.join(small_side(stored(components(linked))), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    parts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"))
    split = parts.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        F.sum("shingles").alias("shingles"),
        F.count("*").alias("parts"),
        F.max(F.struct("members", "shingles", "root")).alias("largest"),
    )
    split = stored(rooted.join(split.where("parts > 1"), "bucket").withColumn("rest", F.expr("root != largest.root")))

    few = split.where(F.col("members") <= FEW)
    rest = few.where("rest").select("bucket", F.struct("node", "n").alias("centre"), F.col("root").alias("centre_root"))
    few = compared(few.join(rest, "bucket").where("root != centre_root"))
    linked = linked.union(few).union(links_in_blocks(split.where(F.col("members") > FEW), sets, percent))
    roots = stored(components(linked))

    grouped = classes.join(small_side(roots), "node", "left").where("copies > 1 or root is not null")
    grouped = stored(grouped.select(*digest, F.coalesce("root", "node").alias("root")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")
    return signed.join(small_side(grouped), digest, "left").select("doc_id", "n_shingles", component)
