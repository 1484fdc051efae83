"""Token counts equal the tokenizer's own, whatever the characters."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from stockyard.llm import tokens


def test_counts_equal_the_tokenizer(spark):
    draw = random.Random(1)
    odd = ["\x1c", "\x85", "\xa0", " ", "　", "​", "՘", "꟱", "\U0001f600", "é", "中文", "가", "1½", "'ll", "'S", "<|endoftext|>", "\n\n ", "  ", "\t", "Word", " word", "42", "!?", "\U000323b0", "_"]
    texts = ["".join(draw.choices(odd, k=draw.randint(1, 12))) for _ in range(800)]
    texts += [None, "", "a" * 200_000, "same words " * 30_000, "same", "same"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    found = {r.doc_id: r.n_tokens for r in tokens.with_token_counts(df).collect()}
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    true = own.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == {i: len(e.ids) for i, e in enumerate(true)}


def test_no_documents(spark):
    assert tokens.with_token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
