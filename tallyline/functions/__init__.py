"""Column expressions shared by the ingest jobs and analyses."""

from tallyline.functions.hashing import keyed_keep, keyed_unit_hash
from tallyline.functions.text import (
    ADJACENCY_DELIMITERS,
    TITLE_DELIMITERS,
    char_class,
    field,
    normalise_token,
    split_fields,
    split_on_chars,
    strict_integer,
    strip_trailing_commas,
    trim_controls,
)
from tallyline.functions.time import hour_label, lenient_timestamp, minutes_between

__all__ = [
    "ADJACENCY_DELIMITERS",
    "TITLE_DELIMITERS",
    "char_class",
    "field",
    "hour_label",
    "keyed_keep",
    "keyed_unit_hash",
    "lenient_timestamp",
    "minutes_between",
    "normalise_token",
    "split_fields",
    "split_on_chars",
    "strict_integer",
    "strip_trailing_commas",
    "trim_controls",
]
