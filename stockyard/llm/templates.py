"""Line deduplication with log templates.

Tokens with digits are variable fields and read as a wildcard. One more field,
of one word in lines of fewer than ``GENERAL_TOKENS`` tokens and of up to
``FIELD_TOKENS`` neighbouring words in longer ones, may vary as well, so that a
name or a title inside a standing sentence does not hide it.

Lines that differ in such a field alone have the same number of tokens and
share their first or their last half. A tree that branches on these finds the
few lines worth a closer look, and only they are read with each place in turn
as the field. A line that fits several templates belongs to the one with the
most distinct lines. A template found in different texts is recurring: its
lines stay in one document and are dropped from the others, so every dropped
line leaves one of its template behind.

Lines of fewer than ``MIN_TOKENS`` tokens have no variable fields and recur by
their exact tokens. So do lines that are mostly fields, such as the rows of a
table of numbers: a template needs ``MIN_WORDS`` constant words, and more words
than other tokens.

Exact copies of a whole text do not make its lines recur; finding those is the
work of a document-level join.

Defined cases: null and empty texts stay as they are; blank lines stay; a text
may lose all its lines and is then empty; rows repeated with their id are cut
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.shared import bind, carries_columns, pieces, small_side, stored

MIN_TOKENS = 5
MIN_WORDS = 3
GENERAL_TOKENS = 12
FIELD_TOKENS = 3

_FIELD = r"(?<!\S)[^\s\d]*+\d\S*"
_LONG = rf"^\s*+(\S++\s++){{{MIN_TOKENS - 1}}}\S"


def _constant(words: Column, tokens: Column) -> Column:
    return (words >= MIN_WORDS) & (words * 2 > tokens)


def _field_size(tokens: Column) -> Column:
    return F.when(F.size(tokens) < GENERAL_TOKENS, 1).otherwise(FIELD_TOKENS)


def parsed(line: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(tokens, words)``: the line's tokens with wildcards, and how many are constant; 0 words if all must match."""

    def with_fields(tokens: Column) -> Column:
        words = F.size(F.filter(tokens, lambda t: t.rlike(r"\p{L}")))
        exact = F.struct(pieces(line, r"\s+").alias("tokens"), F.lit(0).alias("words"))
        return F.when(_constant(words, F.size(tokens)), F.struct(tokens.alias("tokens"), words.alias("words"))).otherwise(exact)

    def without_fields(tokens: Column) -> Column:
        return F.struct(tokens.alias("tokens"), F.size(tokens).alias("words"))

    # The pattern is slow next to a search for any digit, and most lines have none.
    masked = pieces(F.regexp_replace(line, _FIELD, "<*>"), r"\s+")
    fields = line.rlike(r"\d") & line.rlike(_LONG)
    form = F.when(fields, bind(masked, with_fields)).otherwise(bind(pieces(line, r"\s+"), without_fields))
    return bind(form, lambda f: use(f["tokens"], f["words"]))


def line_keys(tokens: Column, words: Column) -> Column:
    """form, a hash of all tokens, and the branches head and tail; these are null if no further field may vary."""
    n, field = F.size(tokens), _field_size(tokens)
    half = F.ceil((n - field) / 2).cast("int")
    varies = (n >= MIN_TOKENS) & _constant(words - field, n)
    return F.struct(
        F.when(n > 0, F.xxhash64(tokens)).alias("form"),
        F.when(varies, F.xxhash64(n, F.lit("head"), F.slice(tokens, 1, half))).alias("head"),
        F.when(varies, F.xxhash64(n, F.lit("tail"), F.slice(tokens, n - half + 1, half))).alias("tail"),
    )


def field_keys(tokens: Column, words: Column) -> Column:
    """form, and keys: for each place, a hash of the tokens outside a field that begins there."""
    n, field = F.size(tokens), _field_size(tokens)

    def keys(placed: Column) -> Column:
        # Taking a token out of the combined hash leaves that of the others.
        total = F.aggregate(placed, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))

        def outside(whole: Column) -> Column:
            def key(i: Column) -> Column:
                return F.xxhash64(n, i, F.aggregate(F.slice(placed, i, field), whole, lambda a, b: a.bitwiseXOR(b)))

            return F.transform(F.sequence(F.lit(1), n - field + 1), key)

        return bind(total, outside)

    placed = F.transform(tokens, lambda token, i: F.xxhash64(i, token))
    return F.struct(F.xxhash64(tokens).alias("form"), bind(placed, keys).alias("keys"))


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def shared_templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """form and template of the lines that differ from others in one field."""
    branches = lines.where("head is not null").select("form", "doc_key", "line", F.explode(F.array("head", "tail")).alias("branch"))
    crowded = branches.groupBy("branch").agg(F.min("form").alias("a"), F.max("form").alias("b")).where("a != b").select("branch")
    places = (
        branches.join(small_side(stored(crowded)), "branch")
        .groupBy("form")
        .agg(F.min(F.struct("doc_key", "line")).alias("place"))
        .groupBy(F.col("place.doc_key").alias("_key"))
        .agg(F.collect_set("place.line").alias("_lines"))
    )
    read = docs.select(_doc_key().alias("_key"), "text").join(small_side(stored(places)), "_key")
    content = read.select(F.explode("_lines").alias("line"), F.split("text", "\n", -1).alias("all")).select(F.expr("all[line]").alias("content"))
    keyed = content.select(parsed(F.col("content"), field_keys).alias("k")).select("k.form", F.explode("k.keys").alias("template"))
    keyed = stored(keyed)
    sizes = (
        keyed.groupBy("template")
        .agg(F.count("*").alias("size"), F.min("form").alias("a"), F.max("form").alias("b"))
        .where("a != b")
        .select("template", "size")
    )
    best = F.max(F.struct("size", "template"))["template"]
    return keyed.join(small_side(stored(sizes)), "template").groupBy("form").agg(best.alias("template"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """doc_key (hash of doc_id and text) and lines: the numbers, from 0, of its lines to drop."""
    lines = docs.select(
        _doc_key().alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n", -1)).alias("line", "content"),
    )
    lines = lines.withColumn("k", parsed(F.col("content"), line_keys)).select("doc_key", "text_hash", "line", "k.*")
    lines = stored(lines.where("form is not null"))
    shared = small_side(stored(shared_templates(docs, lines)))
    keyed = lines.join(shared, "form", "left").select(
        "doc_key", "text_hash", "line", F.coalesce("template", "form").alias("template")
    )
    recurring = (
        keyed.groupBy("template")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("other"),
            F.min("doc_key").alias("keeper"),
        )
        .where("text_hash != other")
        .select("template", "keeper")
    )
    return (
        keyed.drop("text_hash")
        .join(recurring, "template")
        .where("doc_key != keeper")
        .groupBy("doc_key")
        .agg(F.collect_set("line").alias("lines"))
    )


@carries_columns("doc_id", "text")
def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines whose template recurs in another text, but for one document."""
    gone = recurring_lines(docs).select(F.col("doc_key").alias("_key"), F.col("lines").alias("_lines"))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, _doc_key() == F.col("_key"), "left")
    return joined.withColumn("text", text).select(*docs.columns)
