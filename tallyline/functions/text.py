"""String column expressions: character-set splitting, control trimming, fields.

Everything here builds Catalyst expressions (regex, array higher-order
functions), so the work runs in the JVM next to the scan and never crosses
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The title delimiter set: space, tab, CR, LF and , ; . ? ! : @ ( ) _ * / -
TITLE_DELIMITERS = " \t\r\n,;.?!:@()_*/-"

# Adjacency lines split on colon and space only; tabs and other characters
# stay inside the page ids.
ADJACENCY_DELIMITERS = ": "

# A base-10 integer as written in the inputs: optional minus, digits only.
# \z is the very end; $ would also match before a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def char_class(chars: str, negate: bool = False) -> str:
    """A Java regex character class matching exactly the given characters.

    Each character is escaped as ``\\x{HEX}`` so that regex metacharacters in
    a delimiter set (``-``, ``]``, ``^``, ``\\``) lose their meaning.
    """
    body = "".join(f"\\x{{{ord(c):X}}}" for c in chars)
    return f"[{'^' if negate else ''}{body}]"


def split_on_chars(col: Column | str, chars: str) -> Column:
    """Maximal runs of characters outside ``chars``, as an array, no empty runs."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, char_class(chars) + "+")
    return F.filter(parts, lambda t: t != F.lit(""))


def trim_controls(col: Column | str) -> Column:
    """Drop every character U+0000-U+0020 at both ends (Spark's ``trim`` drops only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def normalise_token(col: Column | str) -> Column:
    """Trim control characters, then lower-case with the full Unicode mapping.

    Spark's ``lower`` follows the locale-independent Unicode default mapping,
    including the two context rules that matter here: dotted capital I becomes
    ``i`` + U+0307 and a word-final capital sigma becomes final ``ς``.
    """
    return F.lower(trim_controls(col))


def split_fields(col: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` with no quoting; trailing empty fields are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, char_class(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, ``''`` when the line is shorter."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def strict_integer(col: Column, dtype: str = "bigint") -> Column:
    """The value of a strictly written integer (``-?[0-9]+``) fitting ``dtype``, else NULL.

    ``try_cast`` alone would also accept surrounding white space and a plus
    sign, which the inputs do not treat as numbers.
    """
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(dtype))


def strip_trailing_commas(col: Column | str) -> Column:
    """The line without any run of commas at its end."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r",+\z", "")
