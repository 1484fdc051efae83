"""The banded join against all pairs compared outright."""

from __future__ import annotations

import random
import re

from stockyard.llm import similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = [(r[0], shingles(r[1])) for r in rows]
    links = {i: set() for i in range(len(sets))}
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a == b or (a and b and len(a & b) >= 0.8 * len(a | b)):
                links[i].add(j)
                links[j].add(i)
    group = {}
    for i in links:
        if i in group:
            continue
        seen, todo = {i}, [i]
        while todo:
            for k in links[todo.pop()] - seen:
                seen.add(k)
                todo.append(k)
        least = min(sets[k][0] for k in seen)
        group |= dict.fromkeys(seen, least)
    return {sets[i][0]: (group[i], len(links[i])) for i in links}


def changed(text: str, n: int, draw: random.Random) -> str:
    words = text.split(" ")
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def documents(prose) -> list[tuple]:
    draw = random.Random(3)
    texts = [prose(draw.choice([3, 8, 40, 120, 400]), i) for i in range(120)]
    texts += [changed(texts[i % 10], i % 6, draw) for i in range(90)]
    hot = prose(150, 999)
    texts += [changed(hot, 1 + i % 4, draw) for i in range(150)] + [hot] * 60
    texts += [None, "", " .. !", "one two", "ONE two.", prose(30_000, 5), prose(30_000, 5) + " end", "é ü ß"]
    return [(i, t, "en", "s", 0) for i, t in enumerate(texts)]


def test_groups_and_links_equal_all_pairs(spark, prose, monkeypatch):
    rows = documents(prose)
    monkeypatch.setattr(similar, "BLOCK_ROWS", 40)  # so that the hot group is split
    found = similar.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    true = all_pairs(rows)
    assert {r.doc_id: r.class_id for r in found} == {i: group for i, (group, _) in true.items()}
    assert len(found) == len(rows)
    # Pairs right at the threshold are found with the recall that the bands were chosen for.
    assert all(r.n_links <= true[r.doc_id][1] for r in found)
    assert sum(r.n_links for r in found) >= 0.998 * sum(n for _, n in true.values())


def test_one_document_of_each_group_stays(spark, prose):
    rows = documents(prose)
    twice = rows + [rows[0], rows[200], (None, "an unnamed text of its own", None, None, None)]
    kept = similar.one_of_each_group(spark.createDataFrame(twice, SCHEMA))
    firsts = {group for group, _ in all_pairs(rows).values()}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(firsts)
    assert kept.where("doc_id is null").count() == 1
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar.similar_groups(empty).count() == 0
    assert similar.one_of_each_group(empty).count() == 0


def test_band_counts_reach_the_wanted_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = similar.bands_and_rows(threshold, 0.999, 160)
        assert bands * rows <= 160
        assert 1 - (1 - threshold**rows) ** bands >= 0.999
