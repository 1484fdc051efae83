"""Recurring lines go, with their variable fields, and other lines stay."""

from __future__ import annotations

from stockyard.llm import templates


def test_recurring_templates_stay_in_one_document(spark, prose):
    def notice(i: int) -> str:
        return f"This page was written by {prose(1, i)} and may be copied by anyone who asks first"

    rows = [(i, f"{prose(30, i)}\nSeen {i} times since 20{i:02}-01-05 here\n{prose(8, 100 + i)}\n{notice(i)}", "x") for i in range(20)]
    rows += [(50 + i, prose(30, 999) + "\n" + prose(9, 998), "x") for i in range(5)]  # copies of one text
    rows += [(60, None, "x"), (61, "", "x"), (62, "one line", "x"), (63, "one line", None), (64, "\n\n", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(4)
    found = {r.doc_id: r.text for r in templates.without_recurring_lines(df).collect()}
    for i in range(20):
        assert found[i].split("\n")[0] == prose(30, i) and prose(8, 100 + i) in found[i]
    assert sum("times since" in found[i] for i in range(20)) == 1
    assert sum("may be copied" in found[i] for i in range(20)) == 1
    assert {i: t for i, t, _ in rows if i >= 50} == {i: t for i, t in found.items() if i >= 50}
    assert templates.without_recurring_lines(df.limit(0)).count() == 0


def test_short_lines_recur_by_their_exact_tokens(spark, prose):
    rows = [(i, f"{prose(30, i)}\nAll rights reserved.\nPage {i}\n\n{prose(30, 50 + i)}") for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in templates.without_recurring_lines(df).collect()}
    assert sum("All rights reserved." in text for text in found.values()) == 1
    for i, text in rows:
        assert found[i] in (text, text.replace("All rights reserved.\n", ""))


def test_rows_of_numbers_recur_by_their_exact_tokens(spark, prose):
    def row(i: int) -> str:
        return f"{i} 14 {i + 2} 92 65\n| {i} | 7 | {i + 1} | 5 |\n{i} kg 20{i:02}-01-05 7 cm 8"

    rows = [(i, f"{prose(30, i)}\n{row(i)}\n1 2 3 4 5 6") for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in templates.without_recurring_lines(df).collect()}
    assert all(row(i) in found[i] for i in range(6))
    assert sum("1 2 3 4 5 6" in text for text in found.values()) == 1


def test_one_short_field_varies_and_unique_text_stays(spark, prose):
    def names(i: int) -> str:
        return f"Written by {prose(1, 300 + i)} for the paper\nAll of this was first told by {prose(2, 400 + i)} in a talk for the friends of the house"

    def long(i: int) -> str:  # the same but for 20 words in its middle
        return f"{prose(60, 997)} {prose(20, 500 + i)} {prose(60, 996)}"

    rows = [(i, f"{prose(30, i)}\n{names(i)}\n{long(i)}") for i in range(8)]
    # A line that fits one template with its left neighbour and another with its right one.
    chain = ["red b c d e f g", "red b c d e f blue", "a b c d e f blue", "a b c green e f blue"]
    rows += [(20 + i, f"{prose(30, 20 + i)}\n{line}") for i, line in enumerate(chain)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in templates.without_recurring_lines(df).collect()}
    assert sum("Written by" in text for text in found.values()) == 1
    assert sum("first told by" in text for text in found.values()) == 1
    assert all(long(i) in found[i] for i in range(8))
    left = [line.split() for line in chain if any(line in text.split("\n") for text in found.values())]
    for line in chain:  # each line stays or leaves one behind that differs in a word
        assert any(sum(a != b for a, b in zip(line.split(), other, strict=True)) <= 1 for other in left)
