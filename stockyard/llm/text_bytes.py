"""Array views of many texts at once, for operators that read bytes in numpy.

A batch of texts is laid end to end as UTF-8 bytes. Word shingles, rolling
hashes and convolutions then run over the whole batch in a few array passes
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a batch of its own.
BATCH_BYTES = 4_000_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("0") : ord("9") + 1] = True
_LETTERS[ord("A") : ord("Z") + 1] = True
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[128:] = True

#: The bytes of words that only white space parts.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[ord(" "), *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the n + 1 offsets of its texts; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, whatever the texts' lengths."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // size
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)


def _word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first byte of each run of marked bytes; no run goes on into the next text."""
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    return inside & ~before


def words(flat: np.ndarray, offsets: np.ndarray, of_words: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words with ASCII letters in lower case, and the n + 1 offsets of the texts' words.

    A word is a run of the bytes marked in ``of_words``, which holds all or no bytes outside ASCII.
    """
    inside = of_words[flat]
    starts = np.flatnonzero(_word_starts(inside, offsets))
    place = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int64)
    buffers = [None, pa.py_buffer(place), pa.py_buffer(_LOWER[flat[inside]])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, offsets)


def word_hashes(
    flat: np.ndarray, offsets: np.ndarray, of_words: np.ndarray = _LETTERS
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, ASCII case ignored, and the n + 1 offsets of the texts' words.

    A word is a run of the bytes marked in ``of_words``: letters, digits and
    bytes outside ASCII if nothing else is said.
    """
    inside = of_words[flat]
    first = _word_starts(inside, offsets)
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    # A polynomial in an odd base over the word's bytes, from powers counted within the word.
    word_of = np.cumsum(first) - 1
    place = np.arange(len(flat)) - starts[np.maximum(word_of, 0)]
    values = mix(_LOWER[flat].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)))
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), bounds


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every input bit moves every output bit (a standard finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-word shingles of each text, sorted, and their n + 1 offsets.

    A text of fewer than n words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(n):
        part = words[k:] * np.uint64(2 * k + 3) if k else words.copy()
        rolled[: len(part)] += part ^ (part >> np.uint64(29 - k))
    rolled = mix(rolled)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    keep = place <= np.repeat(counts, counts) - n
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        odd = np.arange(1, 2 * counts[i], 2, dtype=np.uint64)
        rolled[bounds[i]] = mix(np.sum(words[bounds[i] : bounds[i + 1]] * odd, keepdims=True))[0]
        keep[bounds[i]] = True
    text = np.repeat(np.arange(len(counts)), counts)[keep]
    rolled = rolled[keep]
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1])
    text, rolled = text[fresh], rolled[fresh]
    return rolled, np.searchsorted(text, np.arange(len(counts) + 1))
