"""Chunks give their text back, move with the content, and repeated passages go."""

from __future__ import annotations

import numpy as np

from stockyard.llm import chunks


def pieces(text: str) -> list[bytes]:
    data = text.encode()
    flat = np.frombuffer(data, np.uint8)
    ends = chunks.chunk_ends(chunks.cut_places(flat), flat, 0, len(flat))
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def test_chunks_round_trip_and_survive_insertions(prose):
    for text in [prose(3000, 1), "中文字" * 3000, "a" * 5000, "x", ""]:
        assert b"".join(pieces(text)).decode() == text
        for piece in pieces(text):
            piece.decode()
    text = prose(3000, 2)
    changed = set(pieces(text[:900] + "inserted" + text[900:])) - set(pieces(text))
    assert len(changed) <= 4


def test_repeated_passages_stay_once(spark, prose):
    shared = prose(70, 50)
    rows = [(i, f"{prose(80, i)}\n{shared}\n{prose(60, 100 + i)}", 5) for i in range(40)]
    rows += [(100 + i, prose(120, 200 + i), 5) for i in range(40)]
    rows += [(200, None, 5), (201, "", 5), (202, "short", 5), (203, "short", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_bytes int").repartition(4)
    found = {r.doc_id: r for r in chunks.without_repeats(df).collect()}
    middle = shared[len(shared) // 3 : 2 * len(shared) // 3]
    assert sum(middle in (found[i].text) for i in range(40)) == 1
    for i, text, _ in rows:
        if i >= 100:
            assert (found[i].text, found[i].removed_bytes) == (text, 0)
        else:  # what stands around the passage stays
            assert found[i].text.startswith(prose(80, i)[:-60]) and found[i].text.endswith(prose(60, 100 + i)[60:])
    assert chunks.without_repeats(df.limit(0)).count() == 0


def test_passage_repeated_inside_a_text(spark, prose):
    text = f"{prose(90, 1)} {prose(90, 2)} {prose(90, 1)}"
    found = chunks.without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.removed_bytes == len(prose(90, 1))
    assert found.text == f"{prose(90, 1)} {prose(90, 2)} "


def test_passages_shared_by_two_texts_go_whole(spark, prose):
    rows = []
    for i in range(60):
        shared = prose(51, 1000 + i)
        rows += [(2 * i + k, f"{prose(40, 2000 + 2 * i + k)}\n{shared}\n{prose(40, 3000 + 2 * i + k)}") for k in (0, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.text for r in chunks.without_repeats(df).collect()}
    for i in range(60):
        shared = prose(51, 1000 + i)
        pair = [2 * i, 2 * i + 1]
        assert sum(shared in found[k] for k in pair) == 1
        for k in pair:
            around = f"{prose(40, 2000 + k)}\n{prose(40, 3000 + k)}"
            assert found[k] in (rows[k][1], around)
