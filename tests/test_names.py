"""Similar supplier names against a comparison of all pairs, on names made up for the test."""

from __future__ import annotations

import random

from stockyard.marts.names import supplier_name_matches


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows):
    names = {i: " ".join(n.lower().split()) for i, n in rows if n and n.split()}
    group = {i: i for i in names}
    for a in sorted(names):
        for b in sorted(names):
            x, y = names[a], names[b]
            if a < b and distance(x, y) <= max(len(x), len(y)) // 10:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    sizes = list(group.values())
    return {(i, dict(rows)[i], g, sizes.count(g)) for i, g in group.items() if sizes.count(g) > 1}


def test_equals_a_comparison_of_all_pairs(spark):
    draw, rows = random.Random(3), []
    bases = ["".join(draw.choices("abcdé ü", k=draw.randint(7, 45))) for _ in range(25)]
    for i in range(160):
        name = list(draw.choice(bases))
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(name))
            name[at : at + 1] = draw.choice([[], ["x"], [name[at], "y"]]) or [" "]
        rows.append((f"S{i:03d}", "".join(name)))
    rows += [("T1", "  Acme  Parts "), ("T2", "ACME PARTS"), ("T3", None), ("T4", " \t"), ("T5", ""), ("T6", "acme part")]
    rows += [("U1", "aaaaaaaaaa"), ("U2", "aaaaaaaaa"), ("U3", "aaaaaaaaaaaaaaaaaaaab"), ("U4", "aaaaaaaaaaaaaaaaaaa")]
    found = supplier_name_matches(spark.createDataFrame(rows, "supplier_id string, supplier_name string")).collect()
    assert {tuple(r) for r in found} == plain(rows)
    assert len(found) == len(set(found))
