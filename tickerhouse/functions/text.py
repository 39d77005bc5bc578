"""Text functions: trimming, the stream publisher's cleaner, the tokenizer, JSON unboxing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware surrounding white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Characters the message publisher keeps: ASCII letters, digits, space and . , ? $ : / ( )
CLEAN_TEXT_DELETE = r"[^a-zA-Z0-9 .,?$:/()]"

# Word tokens: maximal runs of Unicode letters, digits and underscore; an apostrophe
# (straight or curly) or period between two letters, or a period or comma between two
# digits, stays inside the token ("don't", "u.s", "3.5", "1,200").
TOKEN_PATTERN = (
    r"[\p{L}\p{N}_]++(?:(?:(?<=\p{L})['’.](?=\p{L})|(?<=\p{N})[.,](?=\p{N}))[\p{L}\p{N}_]++)*+"
)


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """The publisher's cleaner: delete every character outside the kept set."""
    return F.regexp_replace(_col(c), CLEAN_TEXT_DELETE, "")


def tokens(c: Column | str) -> Column:
    """Lower-case the text and return its word tokens as an array, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def unbox(c: Column | str) -> Column:
    """Unwrap a one-element JSON array of text (``["ABC"]`` -> ``ABC``); else keep as is."""
    col = _col(c)
    arr = F.from_json(col, "array<string>")
    return F.when(F.ltrim(col).startswith("[") & (F.size(arr) == 1), F.get(arr, 0)).otherwise(col)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
