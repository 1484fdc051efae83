"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

Byte-level BPE never merges across pre-tokens, so a text's token count is the
sum of its pre-tokens' counts. The lengths of frequent pre-tokens travel with
the task as one hash table; others are encoded once per worker and cached.
Nothing is shuffled. Which pre-tokens are in the table changes the speed only.

Texts that hold one of the tokenizer's added tokens, or characters on which
Unicode versions disagree, are handed to the tokenizer whole.

Defined cases: null and empty texts have no bytes and no tokens; repeated rows
count alike; an empty table gives an empty result; input columns named like
the added ones are replaced.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stockyard.llm.labelled import first_by_hash
from stockyard.llm.text_bytes import in_slices

#: The table of frequent pre-tokens is counted on at most this many documents, long ones left out.
SAMPLE_ROWS = 2_000
SAMPLE_TEXT_BYTES = 20_000
TABLE_ENTRIES = 65_536
#: A worker's cache starts again from the table beyond this many entries.
CACHE_ENTRIES = 250_000

#: The split pattern of byte-level BPE, with white space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Blocks in which letters and digits have long been settled.
_SETTLED = r"\u0000-\u0530\u0e00-\u0e7f\u2000-\u206f\u2100-\u2bff\u3000-\u9fff\uac00-\ud7a3\uf900-\uffff\U0001f300-\U0001faff"


class PieceCounter:
    """Counts tokens of texts, with a table of known pre-token lengths and a cache for the rest."""

    def __init__(self, definition: str, table: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [regex.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.whole = regex.compile("|".join([*added, f"[^{_SETTLED}]"]))
        self.table = table
        self.known = dict(table)

    def lengths(self, texts: list[str]) -> list[int]:
        """The tokenizer's own counts."""
        # One at a time: an encoding holds far more than its length, and a task has one core.
        return [len(self.tokenizer.encode(text, add_special_tokens=False)) for text in texts]

    def counts(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHE_ENTRIES:
            self.known = dict(self.table)
        pieces = [None if self.whole.search(text) else _PIECE.findall(text) for text in texts]
        missed = list(set().union(*(p for p in pieces if p)) - self.known.keys())
        self.known.update(zip(missed, self.lengths(missed), strict=True))
        length = self.known.__getitem__
        return [
            self.lengths([text])[0] if found is None else sum(map(length, found))
            for text, found in zip(texts, pieces, strict=True)
        ]


@lru_cache(maxsize=1)
def worker_counter(definition: str, table: tuple[tuple[str, int], ...]) -> PieceCounter:
    """The counter that all tasks of a worker process share, with its cache.

    A tokenizer for each task would add to the memory of a worker that runs many.
    """
    return PieceCounter(definition, dict(table))


def frequent_pieces(docs: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the pre-tokens that are frequent in a bounded random sample of texts."""
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    chosen = first_by_hash(docs.select("doc_id"), SAMPLE_ROWS, "pieces").distinct()
    rows = short.join(F.broadcast(chosen), "doc_id").select("text").collect()
    seen = Counter()
    for row in rows:
        seen.update(_PIECE.findall(row["text"]))
    common = [piece for piece, _ in seen.most_common(TABLE_ENTRIES)]
    return dict(zip(common, PieceCounter(definition, {}).lengths(common), strict=True))


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, as the tokenizer of a byte-level BPE file counts them.

    ``tokenizer_file`` is read once, on the Spark driver; it defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.drop("n_tokens")
    table = tuple(frequent_pieces(docs, definition).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(definition, table)
        for batch in in_slices(batches):
            counts = counter.counts(batch.column("text").fill_null("").to_pylist())
            yield pa.record_batch(
                [*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "n_tokens"]
            )

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("n_tokens", "long"))
