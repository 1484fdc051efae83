"""Benchmark passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stockyard.llm import decontaminate


def test_hits_and_removal(spark, prose):
    item = prose(14, 1)
    bench = [(1, item), (2, "Short Item"), (2, "Short Item"), (3, None), (4, " .. ")]
    words = item.split()
    rows = [
        (1, f"{prose(20, 2)}, {item.upper()}! {prose(5, 3)}"),
        (2, f"{prose(20, 4)} {' '.join(words[:9])} {prose(20, 5)}"),
        (3, f"a short-item short item {' '.join(words[2:12])}"),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert found == {
        1: (39, 14, ["1"]), 2: (49, 0, []), 3: (15, 14, ["1", "2"]), 4: (0, 0, []), 5: (0, 0, []), 6: (1, 0, []),
    }
    kept = decontaminate.decontaminate(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    cut = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, benchmark, remove="spans").collect()}
    assert cut[1] == f"{prose(20, 2)}! {prose(5, 3)}" and cut[3] == "a"
    assert {i: cut[i] for i in (2, 4, 5, 6)} == {i: t for i, t in rows if i in (2, 4, 5, 6)}
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.decontaminate(docs.limit(0), benchmark).count() == 0


def test_equals_a_search_at_every_position(spark):
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice(["ab", "AB", "é", "c9", "d"]) + draw.choice([" ", ", ", "_", "\n"]) for _ in range(n))

    def words(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    items = [(f"i{i % 25}", text(draw.choice([0, 2, 3, 4, 6, 9]))) for i in range(30)] + [("null", None)]
    docs = [(i, text(draw.randrange(60))) for i in range(80)] + [(80, None), (81, text(3000)), (5, "ab ab"), (5, "ab ab")]
    expected = []
    for doc_id, doc in docs:
        held, hit, found = words(doc), set(), set()
        for item, passage in items:
            own = words(passage)
            for cut in [own[i : i + 4] for i in range(max(1, len(own) - 3))] if own else []:
                for at in range(len(held) - len(cut) + 1):
                    if held[at : at + len(cut)] == cut:
                        hit |= set(range(at, at + len(cut)))
                        found.add(item)
        expected.append((doc_id, len(held), len(hit), sorted(found)))
    rows = decontaminate.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id string, text string"),
        window=4,
    ).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(expected)
    assert 0 < sum(n > 0 for _, _, n, _ in expected) < len(docs)


def test_large_benchmarks_let_few_other_windows_through(spark):
    def texts(seed, rows, length):
        word = F.concat(F.lit("w"), F.abs(F.xxhash64("id", "i", F.lit(seed))) % 5000)
        numbered = spark.range(rows).select("id", F.explode(F.sequence(F.lit(1), F.lit(length))).alias("i"))
        return numbered.groupBy("id").agg(F.concat_ws(" ", F.collect_list(word)).alias("text"))

    grams = decontaminate.benchmark_windows(texts(1, 1000, 309).withColumnRenamed("id", "item_id")).cache()
    assert grams.count() == 300_000
    found = decontaminate.candidate_windows(texts(2, 100, 1009).withColumnRenamed("id", "doc_id"), grams)
    # 100,000 windows are looked up, none of which the benchmark holds.
    assert found.agg(F.sum(F.size("found"))).first()[0] < 1000
