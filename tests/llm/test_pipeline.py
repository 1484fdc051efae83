"""The stages together, and columns of the input that share names with those the operators use."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockyard.llm import chunks, decontaminate, mixing, similar, templates
from stockyard.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_id", "_hash", "_key", "_lines", "_spans", "_source", "_copy", "_carried", "target", "copies", "source_size"]


def near_copies(prose, group: int) -> list[str]:
    """Three versions of a made-up text of ten lines, with a few words changed in two of them."""
    lines = [prose(20, 100 * group + i).split() for i in range(10)]
    texts = ["\n".join(" ".join(words) for words in lines)]
    for version in (1, 2):
        changed, draw = [w.copy() for w in lines], random.Random(10 * group + version)
        for line in draw.sample(range(10), 3):
            changed[line][draw.randrange(20)] = f"changed{version}"
        texts.append("\n".join(" ".join(words) for words in changed))
    return texts


def write_tables(spark, docs, labels, benchmark) -> str:
    folder = new_work_dir(spark, "tables")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_near_copies_leave_one_whole_document(spark, prose):
    docs, passage = [], prose(12, 99_999)
    for group in range(10):
        docs += [(3 * group + i, t, "en", "s", len(t)) for i, t in enumerate(near_copies(prose, group))]
    docs += [(100 + i, f"{prose(30, 5000 + i)} {'awful' if i % 2 else 'nice'}.", "en", "s", 0) for i in range(40)]
    docs += [(200, f"{prose(9, 1)} {passage} {prose(9, 2)}", "en", "s", 0), (201, None, None, None, None), (202, "", "en", "s", 0)]
    labels = [(100 + i, 1, i % 2) for i in range(40)]
    folder = write_tables(spark, docs, labels, [("item", passage)])
    left = spark.read.parquet(f"{folder}/documents.parquet")
    # Forty short texts are too few to learn toxicity from, so its stage only runs below.
    for name, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, left, folder).checkpoint()
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    found = {r.doc_id: r.text for r in left.collect()}
    assert {i for i in found if i < 30} == {3 * g for g in range(10)}
    assert all(found[i] == docs[i][1] for i in range(0, 30, 3))
    assert {100 + i for i in range(40)} <= set(found)
    assert 200 not in found
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in mixed.collect()} <= set(found)


def test_an_empty_table_gives_an_empty_mix(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [], [])).count() == 0


@pytest.mark.parametrize(
    "operator",
    [
        similar.one_of_each_group,
        templates.without_recurring_lines,
        chunks.without_repeats,
        mixing.mix,
        lambda docs: decontaminate.decontaminate(docs, docs.select(F.lit("i").alias("item_id"), F.lit("no hit").alias("text"))),
        lambda docs: decontaminate.decontaminate(docs, docs.select("doc_id", "text").limit(0).toDF("item_id", "text"), "spans"),
    ],
)
def test_clashing_columns_pass_through(spark, prose, operator):
    rows = [(i, prose(30, i % 8), "s", *[f"{c}{i}" for c in CLASHING]) for i in range(12)]
    rows[3] = (3, None, *rows[3][2:])
    names = ["doc_id", "text", "source", *CLASHING]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    result = operator(docs)
    assert result.columns[: len(names)] == names
    found = result.collect()
    assert found
    for r in found:
        assert [r[c] for c in CLASHING] == [f"{c}{r.doc_id}" for c in CLASHING]
