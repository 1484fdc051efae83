"""Column expressions shared by the operators: null tokens, casts, keys, text."""

from stockyard.functions.casts import (
    is_blank,
    lenient_bigint,
    to_bool,
    to_date,
    to_dec3,
    to_int,
    to_utc_ntz,
)
from stockyard.functions.nulls import MISSING_TOKENS, missing_to_null
from stockyard.functions.records import json_payload, record_key

__all__ = [
    "MISSING_TOKENS",
    "is_blank",
    "json_payload",
    "lenient_bigint",
    "missing_to_null",
    "record_key",
    "to_bool",
    "to_date",
    "to_dec3",
    "to_int",
    "to_utc_ntz",
]
