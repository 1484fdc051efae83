"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

A sentence's probability of being toxic is a logistic function of its words,
and a document is toxic if any of its sentences is (noisy-or):
``p(doc) = 1 - prod(1 - p(sentence))``. Only documents carry labels; the
gradient of the noisy-or hands each document's error to the sentences that
explain it, so the fitted model also points at the offending sentences.

Defined cases: a null, empty or wordless text has no sentences and scores 0;
without labels of both kinds every sentence scores 0; repeated rows score
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stockyard.llm.labelled import training_sample
from stockyard.llm.shared import carries_columns
from stockyard.llm.text_bytes import in_slices

#: The training sample: labelled documents and bytes of text at most.
TRAIN_ROWS = 5_000
TRAIN_BYTES = 12_000_000
#: Words in fewer training documents than this carry no weight.
MIN_DOCS = 3
EPOCHS = 300
RATE = 0.3
DECAY = 1e-4
#: A document at or above this probability counts as toxic.
TOXIC = 0.5
#: A sentence at or above this probability counts as offending.
OFFENDING = 0.5

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """Word weights and the log-odds of a sentence without any weighted word."""

    weights: dict[str, float]
    bias: float

    def sentence(self, text: str) -> float:
        """The log-odds that a sentence is toxic."""
        return self.bias + sum(map(self.weights.get, set(_WORD.findall(text.lower())) & self.weights.keys()))


NEVER = Model({}, -50.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(texts: list[str], labels: list[int]) -> Model:
    """Fit the noisy-or model by gradient descent with Adam on the documents' log-likelihood."""
    if len(set(labels)) < 2:
        return NEVER
    number: dict[str, int] = {}
    doc_of, sentence, word = array("i"), array("i"), array("i")
    for i, text in enumerate(texts):
        for part in _SENTENCE.findall(text.lower()):
            words = {number.setdefault(w, len(number)) for w in _WORD.findall(part)}
            if words:
                sentence.extend([len(doc_of)] * len(words))
                word.extend(words)
                doc_of.append(i)
    if not word:
        return NEVER
    doc, sentence, word = (np.frombuffer(x, np.int32).astype(np.int64) for x in (doc_of, sentence, word))
    in_docs = np.bincount(np.unique(doc[sentence] * len(number) + word) % len(number), minlength=len(number))
    kept = in_docs[word] >= MIN_DOCS
    sentence, word = sentence[kept], word[kept]
    present = np.unique(doc)
    y = np.array(labels, float)
    rate = np.clip(y.mean(), 0.01, 0.99)
    # Start where a document of average length has the share of toxic labels.
    per_doc = max(1.0, len(doc) / len(present))
    bias = float(np.log(rate / per_doc))
    weights = np.zeros(len(number))
    moment, square = np.zeros(len(number) + 1), np.zeros(len(number) + 1)
    for step in range(1, EPOCHS + 1):
        p = _sigmoid(np.bincount(sentence, weights[word], len(doc)) + bias)
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y))
        toxic = np.clip(1 - np.exp(clean), 1e-6, 1 - 1e-9)
        # d log-likelihood / d log-odds of a sentence
        slope = (y / toxic - 1)[doc] * p
        gradient = np.append(np.bincount(word, slope[sentence], len(number)), slope.sum()) / len(y)
        gradient[:-1] -= DECAY * np.sign(weights)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = RATE * (1 - step / EPOCHS) * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights += change[:-1]
        bias += change[-1]
    return Model({w: float(weights[k]) for w, k in number.items() if abs(weights[k]) > 0.01}, bias)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on a bounded random sample of the labelled documents that are not held out."""
    return fit(*training_sample(docs, labels, "toxic", TRAIN_ROWS, TRAIN_BYTES))


def score_text(model: Model, text: str | None) -> tuple[float, list[dict]]:
    """The document's probability, and its offending sentences as start, end and score."""
    clean, offending = 0.0, []
    for match in _SENTENCE.finditer(text or ""):
        odds = model.sentence(match[0]) if _WORD.search(match[0]) else -50.0
        p = 1 / (1 + math.exp(-min(max(odds, -50.0), 30.0)))
        clean += math.log1p(-p)
        if p >= OFFENDING:
            offending.append({"start": match.start(), "end": match.end(), "score": p})
    return -math.expm1(clean), offending


@carries_columns("doc_id", "text")
def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the toxic documents."""
    return with_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and offending: the toxic sentences as character spans with scores.

    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("toxicity", "offending")
    span = StructType().add("start", "integer").add("end", "integer").add("score", "double")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scored = [score_text(model, text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array([s for s, _ in scored], pa.float64()), pa.array([o for _, o in scored], spans)],
                names=[*batch.schema.names, "toxicity", "offending"],
            )

    return docs.mapInArrow(
        run,
        StructType([*docs.schema.fields]).add("toxicity", "double").add("offending", ArrayType(span)),
    )
