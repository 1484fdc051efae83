"""Find benchmark passages in training documents, and remove them or the documents.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; a
shorter item is one window. A bit set travels with the plan and holds the
hashes of every window and of each window's longest word. It grows with the
number of windows, so that few others pass it, up to 8 MB. Documents
are scanned once: around words whose bit is set, windows whose bits are set
become candidates, and only those are compared with the benchmark as text.
False alarms of the bit set cost time, never results.

Defined cases: null and wordless texts have no windows; words are compared
without ASCII case; repeated documents are each judged alike; an item listed
twice counts once; an empty benchmark hits nothing; columns of the input that
share a name with an added one are replaced by it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.shared import BETWEEN_WORDS, bind, carries_columns, pieces, small_side, stored

WINDOW = 10
#: The bit set holds this many bits for each window at least, in all a power of two from 2**20 to 2**26.
BITS_PER_WINDOW = 64
LEAST_BITS, MOST_BITS = 20, 26


def _fold(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash(text: Column) -> Column:
    # lower() is faster than folding ASCII alone and maps equal folded texts to equal texts.
    return F.xxhash64(F.lower(text))


def bits_for(windows: int) -> int:
    """The power of two for so many windows."""
    return min(MOST_BITS, max(LEAST_BITS, (windows * BITS_PER_WINDOW - 1).bit_length()))


def _places(h: Column, size: int) -> list[Column]:
    low = (1 << size) - 1
    return [h.bitwiseAND(F.lit(low)), F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(low))]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window: gram (folded words joined by blanks), n (words), items (ids as strings)."""
    cut = bind(
        pieces(_fold(F.col("text")), BETWEEN_WORDS),
        lambda w: F.when(F.size(w) == 0, F.lit(None))
        .when(F.size(w) <= window, F.array(F.array_join(w, " ")))
        .otherwise(
            F.transform(
                F.sequence(F.lit(1), F.size(w) - (window - 1)),
                lambda i: F.array_join(F.slice(w, i, window), " "),
            )
        ),
    )
    grams = benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(cut).alias("gram"))
    return (
        grams.groupBy("gram")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("n", F.size(F.split("gram", " ")))
    )


def _bit_set(grams: DataFrame, size: int) -> Column:
    """The 2**size bits of all windows and of their longest words, as one array literal of 64-bit numbers."""
    longest = F.array_max(F.transform(F.split("gram", " "), lambda w: F.struct(F.length(w), w.alias("word"))))
    hashes = F.array(_hash(F.col("gram")), _hash(longest["word"]))
    rows = (
        grams.select(F.explode(hashes).alias("h"))
        .select(F.explode(F.array(*_places(F.col("h"), size))).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .collect()
    )
    numbers = ["0"] * ((1 << size) // 64)
    for row in rows:
        numbers[row["at"]] = str(row["bits"])
    return F.split(F.lit(",".join(numbers)), ",").cast("array<bigint>")


def _candidates(words: Column, lengths: list[int], bits: Column, size: int) -> Column:
    """Structs (at, n, gram) of the windows whose bits are set; ``at`` counts words from 1."""

    def is_set(place: Column) -> Column:
        number = F.get(bits, F.shiftright(place, 6).cast("int"))
        return F.getbit(number, place.bitwiseAND(F.lit(63)).cast("int")) == 1

    def known(h: Column) -> Column:
        first, second = _places(h, size)
        return is_set(first) & is_set(second)

    def gram(at: Column, n: int) -> Column:
        return F.array_join(F.slice(words, at, n), " ")

    def around(marks: Column, n: int) -> Column:
        starts = F.transform(
            F.when(F.size(words) >= n, marks).otherwise(F.array().cast("array<int>")),
            lambda p: F.sequence(F.greatest(F.lit(1), p - (n - 1)), F.least(p, F.size(words) - (n - 1))),
        )
        found = F.filter(F.array_distinct(F.flatten(starts)), lambda i: bind(_hash(gram(i, n)), known))
        return F.transform(
            found, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"), _fold(gram(i, n)).alias("gram"))
        )

    every = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words)))
    marks = bind(
        F.transform(words, _hash),
        lambda hashes: F.filter(
            F.coalesce(every, F.array().cast("array<int>")), lambda i: known(F.get(hashes, i - 1))
        ),
    )
    return bind(marks, lambda m: F.concat(*[around(m, n) for n in lengths]))


def _covered(spans: Column) -> Column:
    """How many words a sorted array of (at, n) covers, overlaps counted once."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(1).alias("next"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["at"] + span["n"]
        fresh = F.greatest(F.lit(0), end - F.greatest(span["at"], so_far["next"]))
        return F.struct((so_far["sum"] + fresh).alias("sum"), F.greatest(end, so_far["next"]).alias("next"))

    return F.aggregate(spans, start, add, lambda done: done["sum"])


def candidate_windows(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words and found, the windows (at, n, gram) that the bit set lets through."""
    counts = {row["n"]: row["count"] for row in grams.groupBy("n").count().collect()}  # a row per length of window
    size = bits_for(sum(counts.values()))
    none = F.array().cast("array<struct<at:int,n:int,gram:string>>")
    bits = _bit_set(grams, size) if counts else None
    scan = bind(
        pieces("text", BETWEEN_WORDS),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            (_candidates(w, sorted(counts), bits, size) if counts else none).alias("found"),
        ),
    )
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scan.alias("scan"))
    return scanned.select("doc_id", "text_hash", "scan.*")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit, items (sorted ids) and spans.

    ``spans`` are the hit windows as (at, n), counted in words from 1. The
    result is small and stored, so that it can be joined back to the texts.
    """
    grams = stored(benchmark_windows(benchmark, window))
    rows = stored(candidate_windows(docs, grams)).withColumn("_row", F.monotonically_increasing_id())
    hits = (
        rows.select("_row", F.explode("found").alias("hit"))
        .select("_row", "hit.*")
        .join(small_side(grams.select("gram", "items")), "gram")
        .groupBy("_row")
        .agg(
            F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return rows.drop("found").join(hits, "_row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<at:int,n:int>>")).alias("spans"),
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` and the separators before them."""
    words = pieces(text, BETWEEN_WORDS)
    # Around n words stand n + 1 separators, the outer ones possibly empty.
    gaps = F.split(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1)
    gone = F.array_distinct(
        F.flatten(F.transform(spans, lambda s: F.sequence(s["at"] - 1, s["at"] + s["n"] - 2)))
    )
    kept = bind(F.struct(words.alias("w"), gaps.alias("g"), gone.alias("gone")), lambda x: F.concat(
        F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(x["w"]) - 1), x["gone"]),
            lambda i: F.concat(F.get(x["g"], i), F.get(x["w"], i)),
        ), ""),
        F.element_at(x["g"], -1),
    ))
    return kept


@carries_columns("doc_id", "text")
def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW
) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or (``remove="spans"``) without those words."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    hit = stored(
        benchmark_hits(docs, benchmark, window)
        .where("n_hit > 0")
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
        .dropDuplicates(["_id", "_hash"])
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    if remove == "documents":
        return docs.join(small_side(hit.drop("_spans")), same, "left_anti")
    text = F.when(F.col("_id").isNull() & F.col("_hash").isNull(), F.col("text")).otherwise(
        _without(F.col("text"), F.col("_spans"))
    )
    return docs.join(hit, same, "left").withColumn("text", text).select(*docs.columns)
