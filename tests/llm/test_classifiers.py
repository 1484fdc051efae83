"""Both classifiers on made-up texts: held-out accuracy, offending sentences, odd rows."""

from __future__ import annotations

import random

from stockyard.llm import quality, toxicity
from stockyard.llm.labelled import held_out


def test_toxicity_finds_documents_and_sentences(spark, prose):
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(400):  # the insults are made up for the test
        parts = [prose(12, 10 * i + k) for k in range(4)]
        toxic = i % 4 == 0
        if toxic:
            parts[draw.randrange(4)] += f" {draw.choice(['grumblehead', 'mudbrain'])} {prose(3, i)}"
        rows.append((i, ". ".join(parts) + ".", 0.5))
        labels.append((i, int(toxic)))
    rows += [(900, None, 0.5), (901, "", 0.5), (902, "...", 0.5), (903, "mudbrain " * 50_000, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    marks = spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.train(docs, marks)).withColumn("out", held_out()).collect()
    for r in found:
        assert 0 <= r.toxicity <= 1
        if r.doc_id < 400 and r.out:
            assert (r.toxicity >= 0.5) == (r.doc_id % 4 == 0)
            for span in r.offending:
                assert any(w in r.text[span.start : span.end] for w in ("grumblehead", "mudbrain"))
    assert {r.doc_id: r.toxicity for r in found if r.doc_id in (900, 901, 902)} == {900: 0.0, 901: 0.0, 902: 0.0}
    assert toxicity.with_toxicity(docs.limit(0), toxicity.train(docs, marks.limit(0))).count() == 0


def test_quality_tells_noise_from_prose(spark, prose):
    rows = [(i, prose(60, i) if i % 3 else prose(60, i).replace(" ", " $%# "), 1) for i in range(500)]
    rows += [(900, None, 1), (901, "", 1), (902, "x" * 300_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    marks = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)], "doc_id long, quality int")
    model = quality.train(docs, marks)
    found = {r.doc_id: r.quality for r in quality.with_quality(docs, model).where(held_out()).collect() if r.doc_id < 500}
    right = sum((score >= 0.5) == (i % 3 > 0) for i, score in found.items())
    assert right >= 0.95 * len(found)
    one = quality.with_quality(docs.repartition(7), model).where(held_out()).where("doc_id < 500").collect()
    assert all(abs(r.quality - found[r.doc_id]) < 1e-4 for r in one)  # a score depends on its text alone
    assert quality.with_quality(docs, model).where("quality between 0 and 1").count() == len(rows)
    assert quality.with_quality(docs.limit(0), quality.train(docs, marks.limit(0))).count() == 0
