"""How differently the sources of a corpus use words.

For every language the terms that stand in enough of its documents are counted
per source. Each source's smoothed term shares are compared with those of every
other source of the language and with the language as a whole, by a symmetric
chi-square distance. Shares are whole numbers of a billionth and all
arithmetic is exact, so the result does not depend on the order of the rows.

Crawls repeat texts, so identical texts of a language are collapsed first: each
is split into terms once, and its counts are weighted by how often each source
holds it. Texts that occur once stay where they are; only repeated ones are shuffled.

Terms that a source lacks still have a share, the same one for all. A pair of
sources is therefore evaluated on the terms that both hold, on each source's
counts of equal values, and on the number of terms that neither holds, never on the
whole vocabulary.

Defined cases: a null text, language or source counts as empty, so documents
without them form groups of their own; repeated rows count each time; a
language without frequent terms has distances of 0; an empty table gives an
empty result. Other columns of the input are not read. The result has a row per
pair of sources, so the number of sources is expected to be moderate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.shared import small_side, stored
from stockyard.llm.text_bytes import in_slices, text_bytes, words

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Bytes of text whose terms are counted at once; more of them leave fewer rows to shuffle.
TEXT_BYTES = 24_000_000

#: The bytes of terms: letters, and everything outside ASCII.
_OF_TERMS = np.zeros(256, dtype=bool)
_OF_TERMS[ord("A") : ord("Z") + 1] = True
_OF_TERMS[ord("a") : ord("z") + 1] = True
_OF_TERMS[128:] = True


def collapsed(docs: DataFrame) -> DataFrame:
    """lang, text and sources (how often each source holds it), one row per distinct text of a language."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    key = ["lang", "digest"]
    held = docs.groupBy(*key, "source").agg(F.count("*").alias("n"))
    held = held.groupBy(*key).agg(F.sum("n").alias("copies"), F.collect_list(F.struct("source", "n")).alias("sources"))
    repeated = stored(held.where("copies > 1").select(*key, "sources"))
    once = F.array(F.struct("source", F.lit(1).cast("bigint").alias("n"))).alias("sources")
    single = docs.join(small_side(repeated.select(*key)), key, "left_anti").select("lang", "text", once)
    several = docs.join(small_side(repeated.select(*key)), key, "left_semi").groupBy(*key).agg(F.any_value("text").alias("text"))
    return single.union(several.join(small_side(repeated), key).select("lang", "text", "sources"))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text, sources) to (lang, source, term, docs, n), added up over many texts."""
    for batch in in_slices(batches, size=TEXT_BYTES):
        terms, bounds = words(*text_bytes(batch.column("text")), _OF_TERMS)
        terms = terms.dictionary_encode()
        size = len(terms.dictionary) or 1
        text = np.repeat(np.arange(len(batch)), np.diff(bounds))
        place, count = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        text, term = place // size, place % size

        # One entry for each source that holds the text.
        held = batch.column("sources")
        many = held.value_lengths().to_numpy()
        start = np.cumsum(many) - many
        source = held.flatten().field("source").dictionary_encode()
        lang = batch.column("lang").dictionary_encode()
        times = held.flatten().field("n").to_numpy()
        group = np.repeat(lang.indices.to_numpy().astype(np.int64), many) * len(source.dictionary) + source.indices.to_numpy()
        entry = np.repeat(np.arange(len(text)), many[text])
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(many[text]) - many[text], many[text])
        at = start[text][entry] + nth
        found, where = np.unique(group[at] * size + term[entry], return_inverse=True)
        group = found // size
        yield pa.record_batch(
            {
                "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
                "term": terms.dictionary.take(pa.array(found % size)).cast(pa.string()),
                "docs": np.bincount(where, times[at], len(found)).astype(np.int64),
                "n": np.bincount(where, times[at] * count[entry], len(found)).astype(np.int64),
            }
        )


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` uses among ``total``, in billionths; 1 if no term is frequent."""
    share = f"1 + cast({n} + 2 as decimal(20, 0)) * 1000000000 div cast({total} + 2 * terms as decimal(20, 0))"
    return F.expr(f"case when terms > 0 then {share} else 1 end")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: each source's distance to the others, and the terms it overuses.

    Rows of part ``pair`` hold every other source of the language, the farthest
    first; rows of part ``term`` hold the ``top`` terms that set the source apart from its language.
    """
    counted = collapsed(docs).mapInArrow(_counts, "lang string, source string, term string, docs long, n long")
    of_term = Window.partitionBy("lang", "term")
    # Dealt by term once, for the sums per source and per language alike.
    kept = stored(
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        .select(
            "lang",
            "source",
            "term",
            "n",
            F.sum("docs").over(of_term).alias("docs"),
            F.sum("n").over(of_term).alias("lang_n"),
            (F.col("source") == F.min("source").over(of_term)).alias("first"),
        )
        .where(F.col("docs") >= least_documents)
        .drop("docs")
    )
    held = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("uses"), F.count("*").alias("held"), F.count_if("first").alias("firsts")
    )
    every = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = Window.partitionBy("lang")
    groups = stored(
        every.join(held, ["lang", "source"], "left")
        .na.fill(0, ["uses", "held", "firsts"])
        .withColumn("terms", F.sum("firsts").over(of_lang))
        .withColumn("lang_uses", F.sum("uses").over(of_lang))
        .withColumn("base", _share("0", "uses"))
    )
    shares = kept.join(small_side(groups), ["lang", "source"]).withColumn("p", _share("n", "uses"))

    named = shares.withColumn("q", _share("lang_n", "lang_uses")).where("p > q")
    named = named.select("lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Terms that one source holds, against the share that the other has for every term it lacks.
    names = {"source": "item", "base": "item_base", "held": "item_held"}
    other = small_side(groups.select("lang", *[F.col(c).alias(n) for c, n in names.items()]))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = (
        alike.join(other, "lang")
        .where("source != item")
        .groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"))
        .agg(F.sum(F.expr(f"times * {_distance('p', 'item_base')}")).alias("part"))
    )
    # Terms that both hold replace what the sum above has for them.
    a = shares.select("lang", "term", "source", "p", "base")
    b = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("base").alias("item_base"))
    neither = _distance("base", "item_base")
    both = f"{_distance('p', 'q')} - {_distance('p', 'item_base')} - {_distance('base', 'q')} + {neither}"
    pair = ["lang", "source", "item"]
    shared = a.join(b, ["lang", "term"]).where("source < item").groupBy(*pair).agg(F.sum(F.expr(both)).alias("part"))
    rest = F.expr(f"(terms - held - item_held) * {neither}").alias("part")
    lacking = groups.join(other, "lang").where("source < item").select(*pair, rest)
    pairs = stored(lacking.union(alone).union(shared).groupBy(*pair).agg(F.sum("part").alias("value")))
    pairs = pairs.union(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).select(*columns)
    return pairs.union(named.withColumn("part", F.lit("term")).select(*columns))
