"""Record keys and JSON payloads of the raw envelope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def record_key(cols: Sequence[str]) -> Column:
    """One key column as text, or several joined by a pipe.

    A missing part gives a NULL key (``concat`` propagates NULL, where
    ``concat_ws`` would silently skip the part).
    """
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    parts: list[Column] = []
    for i, name in enumerate(cols):
        if i:
            parts.append(F.lit(KEY_SEPARATOR))
        parts.append(F.col(name).cast("string"))
    return F.concat(*parts)


def json_payload(cols: Sequence[str] | Sequence[Column]) -> Column:
    """The whole record as one JSON object, NULL values written as JSON null."""
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
