"""Source distances against a plain evaluation over the whole vocabulary."""

import random
import re
from collections import Counter, defaultdict

from stockyard.llm import divergence

SCHEMA = "lang string, source string, text string, n int, term string"


def plain(rows, least=10, top=10):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {source: n for (of, source), n in uses.items() if of == lang}

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        share = {source: shares(n) for source, n in own.items()}
        whole = shares(sum(own.values(), Counter()))
        for source, p in share.items():
            far = [(-sum(distance(p[t], q[t]) for t in kept), o.encode(), o) for o, q in share.items() if o != source]
            found |= {(lang, source, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(far))}
            over = [t for t in kept if own[source][t] and p[t] > whole[t]]
            over = sorted((-distance(p[t], whole[t]), t.encode(), t) for t in over)[:top]
            found |= {(lang, source, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(over)}
    return found


def compare(spark, rows):
    result = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(result) == len(set(result))
    assert {tuple(r) for r in result} == plain(rows)


def test_equals_an_evaluation_of_the_whole_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TEXT_BYTES", 2_000)
    draw = random.Random(1)
    terms = ["the", "The", "café", "Été", "naïve", "\U0001f600", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "ä", None])
        text = draw.choice([" ", "-", "7"]).join(draw.choices(terms, range(1, len(terms) + 1), k=draw.randint(0, 12)))
        rows.append((lang, source, text, 1, "x"))
    rows += [("en", source, "the same text everywhere", 1, "x") for source in "abcab" * 9]  # copies
    rows += [("en", "empty", None, 1, "x"), ("de", "a", "rare", 1, "x"), ("de", "b", "", 1, "x")]
    compare(spark, [*rows, ("fr", "a", "long " * 50_000, 1, "x")])


def test_no_rows(spark):
    compare(spark, [])
