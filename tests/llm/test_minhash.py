"""Near-duplicate components against links worked out from all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

from stockyard.llm import minhash

SCHEMA = "doc_id long, text string, node long, n int, a string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}


def plain(rows):
    """(n_shingles, component) of every id, from all pairs."""
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def found(spark, rows):
    result = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(result) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in result if r.doc_id is not None}


def drifting(prose, first, n, step, seed):
    """Made-up texts of which each changes ``step`` words of the one before, so that the ends of the chain differ."""
    draw, words, rows = random.Random(seed), prose(200, seed).split(), []
    for i in range(n):
        rows.append((first + i, " ".join(words), 1, 1, "x"))
        for at in draw.sample(range(len(words)), step):
            words[at] = f"w{seed}x{i}x{at}"
    return rows


def test_components_equal_those_of_all_pairs(spark, prose):
    rows = [row for k in range(12) for row in drifting(prose, 100 * k, 15, 1 + k % 6, k)]
    rows += [(5000 + i, prose(4 + i % 20, i % 37), 1, 1, "x") for i in range(150)]  # short texts and copies
    rows += [(7000, None, 1, 1, "x"), (7001, "", 1, 1, "x"), (7002, " \t\n", 1, 1, "x"), (7003, "One", 1, 1, "x")]
    rows += [(7004, "one ", 1, 1, "x"), (7005, " ONE ", 1, 1, "x"), (7006, "one two", 1, 1, "x")]
    rows += [(7007, prose(60_000, 9), 1, 1, "x"), (7008, "start " + prose(60_000, 9), 1, 1, "x")]
    assert found(spark, rows) == plain(rows)


@pytest.mark.parametrize("few", [0, 16, 1000])
def test_links_between_members_that_the_centre_does_not_resemble(spark, prose, monkeypatch, few):
    monkeypatch.setattr(minhash, "FEW", few)
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 9)
    monkeypatch.setattr(minhash, "CHUNK", 5)
    # Each text shares most words with a common one, so buckets hold many texts that are not linked.
    draw, base, rows = random.Random(4), prose(120, 4).split(), []
    for i in range(120):
        words = base.copy()
        for at in draw.sample(range(120), draw.randint(1, 7)):
            words[at] = f"n{i}x{at}"
        rows.append((i, " ".join(words), 1, 1, "x"))
    assert found(spark, rows) == plain(rows)


def test_repeated_rows_ids_and_empty_tables(spark, prose):
    rows = [(1, prose(40, 1), 1, 1, "x")] * 3 + [(2, prose(40, 1), 1, 1, "x"), (None, prose(40, 1), 1, 1, "x")]
    assert found(spark, rows) == {1: (38, 1), 2: (38, 1)}
    assert found(spark, [(None, None, None, None, None)]) == {}
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_agree_as_often_as_the_sets_are_similar():
    draw = np.random.default_rng(1)
    for size in (20, 2_000):
        agree = []
        for _ in range(60):
            pool = draw.integers(0, 2**64, size, dtype=np.uint64)
            a, b = np.sort(pool[: size * 9 // 10]), np.sort(pool[size // 10 :])
            signature = minhash.signatures(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]), 216)
            agree.append((signature[0] == signature[1]).mean())
        assert abs(np.mean(agree) - 0.8) < 0.03
