"""Preference pairs: common prompt, completions and loss spans. The chat turns are made up for the test."""

from __future__ import annotations

from stockyard.llm.preference import preference_examples

SCHEMA = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"


def test_common_turns_become_the_prompt(spark):
    ask, good, bad = ("user", "How far?"), ("assistant", "Two miles."), ("assistant", "<|end|> far")
    rows = [
        (1, [ask, good, ("user", "Thanks"), ("assistant", "Sure")], [ask, bad]),
        (2, [ask, good], [ask, good]),
        (3, [ask, good], [ask]),
        (4, None, [(None, None)]),
        (5, [], []),
    ]
    found = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = found[1]
    assert first.prompt == "<|user|>\nHow far?<|end|>\n"
    assert first.chosen == "<|assistant|>\nTwo miles.<|end|>\n<|user|>\nThanks<|end|>\n<|assistant|>\nSure<|end|>\n"
    assert [first.chosen[s.start : s.end] for s in first.chosen_loss] == ["Two miles.<|end|>", "Sure<|end|>"]
    assert first.rejected == "<|assistant|>\n< |end|> far<|end|>\n"
    assert (found[2].chosen, found[2].rejected, found[2].chosen_loss) == ("", "", [])
    assert found[3].prompt == first.prompt and found[3].rejected == ""
    assert found[4].rejected == "<|unknown|>\n<|end|>\n" and found[4].rejected_loss == []
    assert found[5].prompt == ""
