"""Substring deduplication with content-defined chunks.

A gear hash rolls over each text's bytes, and a cut is made wherever it is larger
than at any other place nearby. So a cut depends on the bytes around it alone: after an
insertion the following chunks are the same as before, and two texts that share a
passage cut it alike. Chunks are compared by a 128-bit digest. A chunk
found in several texts stays in one of them, and a chunk repeated inside a text
stays at its first place. A passage seldom begins and ends with a chunk, so each
run of repeated chunks is extended byte by byte against the kept copy, up to
whole words. Only passages of at least ``MIN_SPAN`` bytes are removed, so that
chance repeats of a few words stay.

Chunks joined give the text back exactly; cuts never split a character.

Defined cases: null stays null and empty stays empty; texts shorter than
``MIN_SPAN`` are never cut; rows repeated with their id are cut alike, as one
document; an empty table gives an empty result; input columns named like the
added ones are replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.llm.shared import carries_columns, small_side, stored
from stockyard.llm.text_bytes import in_slices, mix, text_bytes

#: Bytes that the rolling hash sees.
REACH = 16
#: A cut has the largest hash among so many bytes on either side, so chunks have about twice as many.
NEAR = 30
MAX_CHUNK = 1024
MIN_SPAN = 100

_GEAR = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)


def cut_places(flat: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Places at which the content asks for a cut: where the hash of the last REACH bytes is the largest nearby.

    ``offsets`` are the n + 1 offsets of the texts in ``flat``; a text is cut as if it stood alone.
    """
    offsets = np.array([0, len(flat)]) if offsets is None else offsets
    gap = 2 * NEAR
    at = np.arange(len(flat)) + np.repeat(np.arange(1, len(offsets)) * gap, np.diff(offsets))
    spaced = np.zeros(len(flat) + len(offsets) * gap, np.uint8)
    spaced[at] = flat
    rolled = _GEAR[spaced]
    width = 1
    while width < REACH:  # doubling: the hash over 2w bytes from two hashes over w bytes
        rolled[width:] += rolled[:-width] << np.uint64(width)
        width *= 2
    rank = np.zeros(len(spaced), np.uint64)
    # A cut never splits a character, so only places before the start of one take part.
    whole = at[spaced[at + 1] & 0xC0 != 0x80]
    rank[whole] = mix(rolled[whole]) | np.uint64(1)
    # The largest rank among ``width`` places from each one on, by doubling.
    most, width = rank.copy(), 1
    while 2 * width <= NEAR:
        most[:-width] = np.maximum(most[:-width], most[width:])
        width *= 2
    before = np.maximum(most[at - NEAR], most[at - width])
    after = np.maximum(most[at + 1], most[at + 1 + NEAR - width])
    return np.flatnonzero((rank[at] > before) & (rank[at] >= after)) + 1


def chunk_ends(places: np.ndarray, flat: np.ndarray, start: int, end: int) -> list[int]:
    """The ends of the chunks of the text in ``flat[start:end]``."""
    ends, last = [], start
    inside = places[np.searchsorted(places, start, "right") : np.searchsorted(places, end)].tolist()
    for place in [*inside, end]:
        while place - last > MAX_CHUNK:
            forced = last + MAX_CHUNK
            while flat[forced] & 0xC0 == 0x80:
                forced -= 1
            ends.append(forced)
            last = forced
        if place > last:
            ends.append(place)
            last = place
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to a row per chunk: key, start, end, digest as two numbers, and where it first stood in its text, or -1."""
    for batch in in_slices(batches):
        flat, offsets = text_bytes(batch.column("text"))
        data, places = flat.tobytes(), cut_places(flat, offsets)
        keys, starts, stops, digests, first = [], [], [], [], []
        for key, start, end in zip(batch.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            ends = chunk_ends(places, flat, start, end)
            seen: dict[bytes, int] = {}
            last = start
            for stop in ends:
                digest = blake2b(data[last:stop], digest_size=16).digest()
                first.append(seen.get(digest, -1))
                seen.setdefault(digest, last - start)
                digests.append(digest)
                starts.append(last - start)
                stops.append(stop - start)
                last = stop
            keys += [key] * len(ends)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {
                "key": pa.array(keys, pa.int64()),
                "start": pa.array(starts, pa.int32()),
                "end": pa.array(stops, pa.int32()),
                "high": halves[:, 0].copy(),
                "low": halves[:, 1].copy(),
                "first": pa.array(first, pa.int32()),
            }
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, chunks) to two rows per run of neighbouring chunks: where the kept copy's text before and after it is."""
    for batch in batches:
        rows = []
        for key, found in zip(batch.column("key").to_pylist(), batch.column("chunks").to_pylist(), strict=True):
            runs: list[list[dict]] = []
            for chunk in sorted(found, key=lambda c: c["start"]):
                if runs and chunk["start"] <= runs[-1][-1]["end"]:
                    runs[-1].append(chunk)
                else:
                    runs.append([chunk])
            for run in runs:
                head, tail = run[0], run[-1]
                if tail["end"] - head["start"] >= NEAR:
                    span = (key, head["start"], tail["end"])
                    rows.append((*span, False, head["keeper"], head["place"]))
                    rows.append((*span, True, tail["keeper"], tail["place"] + tail["end"] - tail["start"]))
        names = ["key", "start", "end", "after", "keeper", "place"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _flanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(keeper, text, asked) to a row per asked place with the bytes before or after it.

    Beyond a run the texts differ in the next chunk or in the bytes that decide about its
    far end, so two chunks and REACH bytes more hold all that they share.
    """
    for batch in in_slices(batches):
        keepers, places, afters, flanks = [], [], [], []
        flat, offsets = text_bytes(batch.column("text"))
        cuts = cut_places(flat, offsets)
        rows = zip(batch.column("keeper").to_pylist(), batch.column("asked").to_pylist(), offsets, offsets[1:], strict=False)
        for keeper, asked, start, end in rows:
            data = flat[start:end].tobytes()
            ends = [0] + [stop - start for stop in chunk_ends(cuts, flat, int(start), int(end))]
            for ask in asked:
                place = ask["place"]
                at = bisect_left(ends, place)
                keepers.append(keeper)
                places.append(place)
                afters.append(ask["after"])
                if ask["after"]:
                    flanks.append(data[place : ends[min(at + 2, len(ends) - 1)] + REACH])
                else:
                    flanks.append(data[max(0, ends[max(at - 2, 0)] - REACH) : place])
        yield pa.record_batch(
            {
                "keeper": pa.array(keepers, pa.int64()),
                "place": pa.array(places, pa.int32()),
                "after": pa.array(afters, pa.bool_()),
                "flank": pa.array(flanks, pa.binary()),
            }
        )


def _alike(a: bytes, b: bytes) -> int:
    """The number of leading bytes that two strings share."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _inside(data: bytes, place: int) -> bool:
    """Whether a place is inside a character or a word of ASCII letters and digits."""
    if not 0 < place < len(data):
        return False
    return data[place] & 0xC0 == 0x80 or data[place - 1 : place + 1].isalnum()


def extended(data: bytes, span: dict) -> tuple[int, int]:
    """A run's start and end, moved on one side as far as the kept copy's flank agrees, in whole words."""
    start, end = span["start"], span["end"]
    if span["after"]:
        to = end + _alike(data[end : end + len(span["flank"])], span["flank"])
        while to > end and _inside(data, to):
            to -= 1
        return start, to
    to = start - _alike(data[max(0, start - len(span["flank"])) : start][::-1], span["flank"][::-1])
    while to < start and _inside(data, to):
        to += 1
    return to, end


def joined_spans(spans: list[tuple[int, int]], least: int = MIN_SPAN) -> list[tuple[int, int]]:
    """Touching spans joined; shorter ones than ``least`` bytes are left out."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [(a, b) for a, b in joined if b - a >= least]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the extended runs from each text and count the removed bytes."""
    for batch in in_slices(batches):
        texts, removed = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            gone = []
            if spans:
                data, last, kept = text.encode(), 0, []
                for start, end in joined_spans([extended(data, span) for span in spans]):
                    if start and end < len(data) and data[start : start + 1].isspace() and data[end - 1 : end].isspace():
                        end -= 1  # the words on both sides stay apart
                    gone.append(end - start)
                    kept.append(data[last:start])
                    last = end
                text = b"".join([*kept, data[last:]]).decode()
            texts.append(text)
            removed.append(sum(gone))
        columns = {c: batch.column(c) for c in batch.schema.names if c != "_spans"}
        yield pa.record_batch(columns | {"text": pa.array(texts, pa.string()), "removed_bytes": pa.array(removed, pa.int64())})


@carries_columns("doc_id", "text")
def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with passages repeated elsewhere cut from text, and removed_bytes."""
    docs = docs.drop("removed_bytes")
    key = F.xxhash64("doc_id", "text")
    chunks = docs.select(key.alias("key"), "text").mapInArrow(
        _chunks, "key long, start int, end int, high long, low long, first int"
    )
    repeated = (
        chunks.where("first < 0")
        .groupBy("high", "low")
        .agg(F.min("key").alias("keeper"), F.max("key").alias("other"), F.min_by("start", "key").alias("place"))
        .where("keeper != other")
        .drop("other")
    )
    # The chunks are made again rather than stored: they are as large as the texts.
    own = F.col("keeper").isNull() | (F.col("key") == F.col("keeper"))
    found = F.struct(
        "start",
        "end",
        F.when(own, F.col("key")).otherwise(F.col("keeper")).alias("keeper"),
        F.when(own, F.col("first")).otherwise(F.col("place")).alias("place"),
    )
    runs = (
        chunks.join(repeated, ["high", "low"], "left")
        .where("first >= 0 or key != keeper")
        .groupBy("key")
        .agg(F.collect_set(found).alias("chunks"))
        .mapInArrow(_runs, "key long, start int, end int, after boolean, keeper long, place int")
    )
    runs = stored(runs)
    asked = stored(runs.groupBy("keeper").agg(F.collect_set(F.struct("place", "after")).alias("asked")))
    # Only texts that lend a passage, and below those that hold one, are shuffled.
    flanks = (
        docs.select(key.alias("keeper"), "text")
        .join(small_side(asked.select("keeper")), "keeper", "left_semi")
        .join(asked, "keeper")
        .mapInArrow(_flanks, "keeper long, place int, after boolean, flank binary")
    )
    spans = (
        runs.join(flanks, ["keeper", "place", "after"])
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_list(F.struct("start", "end", "after", "flank")).alias("_spans"))
    )
    holders = small_side(stored(runs.select(F.col("key").alias("_key")).distinct()))
    same = key == F.col("_key")
    cut = docs.join(holders, same, "left_semi").join(spans, same, "left").drop("_key")
    cut = cut.mapInArrow(_cut, StructType([*docs.schema.fields]).add("removed_bytes", "long"))
    return cut.union(docs.join(holders, same, "left_anti").withColumn("removed_bytes", F.lit(0).cast("bigint")))
