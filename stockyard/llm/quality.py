"""Text quality from a small convolutional network over raw bytes.

Learned filters slide over windows of a text's bytes. Their responses are
max-pooled in overlapping chunks that cover the whole text, the chunks are
averaged, and a logistic unit turns the result into one probability. A filter
on one-hot bytes is a lookup table, so a window costs one table row per byte.

Defined cases: a null or empty text is one chunk of padding and gets the score
that the model gives to nothing; without labels of both kinds every text gets
the labels' share of good texts (1 without labels); repeated rows score alike;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockyard.llm.labelled import training_sample
from stockyard.llm.text_bytes import in_slices, text_bytes

#: The training sample: labelled documents and bytes of text at most.
TRAIN_ROWS = 4_000
TRAIN_BYTES = 10_000_000
EPOCHS = 12
BATCH = 64
RATE = 0.01

WIDTH = 8
STRIDE = 4
FILTERS = 16
#: Half a chunk; neighbouring chunks share one half.
BLOCK = 256
#: A document at or above this probability counts as good.
GOOD = 0.3


@dataclass(frozen=True)
class Model:
    """tables: (WIDTH, 256, FILTERS) responses by place and byte; offset, out: per filter; bias: of the output."""

    tables: np.ndarray
    offset: np.ndarray
    out: np.ndarray
    bias: float


def _laid_out(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts padded with zero bytes to whole blocks, and the n + 1 offsets of their blocks.

    Every text gets a full window of padding less one stride, so that the
    last window, which would reach into the next text, can be left out.
    """
    sizes = np.diff(offsets)
    blocks = np.concatenate(([0], np.cumsum(-(-(sizes + WIDTH - STRIDE) // BLOCK))))
    padded = np.zeros(blocks[-1] * BLOCK + WIDTH, np.uint8)
    padded[np.arange(len(flat)) + np.repeat(blocks[:-1] * BLOCK - offsets[:-1], sizes)] = flat
    return padded, blocks


def _responses(model: Model, padded: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Filter responses as (block, place in the block, filter)."""
    n = blocks[-1] * BLOCK // STRIDE
    total = np.zeros((n, FILTERS), np.float32)
    for k in range(WIDTH):
        total += model.tables[k][padded[k : k + n * STRIDE : STRIDE]]
    total = total.reshape(blocks[-1], BLOCK // STRIDE, FILTERS)
    total[blocks[1:] - 1, -1] = -np.inf
    return total


def _chunks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First block, second block and text of each chunk; a text of one block is one chunk."""
    counts = np.diff(blocks)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - 1, 1))
    starts = np.concatenate(([0], np.cumsum(np.maximum(counts - 1, 1))))[:-1]
    first = blocks[:-1][text] + np.arange(len(text)) - starts[text]
    return first, np.minimum(first + 1, blocks[1:][text] - 1), text


def scores(model: Model, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of good quality of each text of a batch."""
    padded, blocks = _laid_out(flat, offsets)
    pooled = _responses(model, padded, blocks).max(axis=1)
    first, second, text = _chunks(blocks)
    hidden = np.maximum(np.maximum(pooled[first], pooled[second]) + model.offset, 0) @ model.out
    mean = np.bincount(text, hidden, len(offsets) - 1) / np.bincount(text, minlength=len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -50, 50)))


def fit(texts: list[str], labels: list[int]) -> Model:
    """Train all layers together with Adam on small batches of whole texts."""
    share = float(np.clip(np.mean(labels), 1e-3, 1 - 1e-3)) if labels else 1 - 1e-3
    draw = np.random.default_rng(11)
    tables = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    out = draw.normal(0, 0.3, FILTERS)
    values = [tables, np.zeros(FILTERS), out, np.array(np.log(share / (1 - share)))]
    if len(set(labels)) < 2:
        values[2] = np.zeros(FILTERS)
        return Model(*values[:3], float(values[3]))
    data, y = [t.encode() for t in texts], np.array(labels, float)
    moments = [(np.zeros(v.shape), np.zeros(v.shape)) for v in values]
    steps = EPOCHS * -(-len(data) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(data))
        for at in range(0, len(order), BATCH):
            step += 1
            rows = order[at : at + BATCH]
            flat = np.frombuffer(b"".join(data[i] for i in rows), np.uint8)
            offsets = np.concatenate(([0], np.cumsum([len(data[i]) for i in rows])))
            gradients = _gradients(Model(*values[:3], float(values[3])), flat, offsets, y[rows])
            for value, gradient, (m, s) in zip(values, gradients, moments, strict=True):
                m += 0.1 * (gradient - m)
                s += 0.01 * (gradient**2 - s)
                rate = RATE * (1 - step / (steps + 1))
                value -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)).astype(value.dtype)
    return Model(*values[:3], float(values[3]))


def _gradients(model: Model, flat: np.ndarray, offsets: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log-loss, in the order of the model's fields."""
    padded, blocks = _laid_out(flat, offsets)
    responses = _responses(model, padded, blocks)
    best = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0]
    first, second, text = _chunks(blocks)
    source = np.where(pooled[first] >= pooled[second], first[:, None], second[:, None])
    column = np.arange(FILTERS)
    hidden = np.maximum(pooled[source, column] + model.offset, 0)
    weight = 1 / np.bincount(text, minlength=len(y))
    odds = np.bincount(text, hidden @ model.out, len(y)) * weight + model.bias
    slope = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - y) / len(y)
    per_chunk = (slope * weight)[text]
    back = per_chunk[:, None] * model.out * (hidden > 0)
    start = source * BLOCK + best[source, column] * STRIDE
    tables = np.zeros(model.tables.shape)
    for k in range(WIDTH):
        place = padded[start + k].astype(np.int64) * FILTERS + column
        tables[k] = np.bincount(place.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return [tables, back.sum(axis=0), per_chunk @ hidden, np.array(slope.sum())]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the network on a bounded random sample of the labelled documents that are not held out."""
    return fit(*training_sample(docs, labels, "quality", TRAIN_ROWS, TRAIN_BYTES))


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with quality, the probability (0 to 1) that the text is good; replaces a column of that name."""
    docs = docs.drop("quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = scores(model, *text_bytes(batch.column("text")))
            yield pa.record_batch([*batch.columns, pa.array(found)], names=[*batch.schema.names, "quality"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("quality", "double"))
