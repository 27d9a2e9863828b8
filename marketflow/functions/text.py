"""Text expressions: control-character trimming, word tokenizing, patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pattern of the search index: runs of letters, combining marks, digits
# and underscore; '.', apostrophe or right single quote join two letters, and
# '.' or ',' join two digits (so "3.2", "32гб" and "kid's" stay whole).
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+"
    r"(?:(?:(?<=\p{L})[.'’](?=\p{L})|(?<=\p{N})[.,](?=\p{N}))[\p{L}\p{M}\p{N}_]+)*"
)

# Plain word pattern: maximal runs of letters and digits.
SIMPLE_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Characters U+0000 to U+0020 at either end of a line.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def trim_control(c: Column) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes only spaces, so tabs and other control characters
    need a regular expression.
    """
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def tokens(c: Column, pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased words of a text column as ``array<string>``; null text gives
    an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(c), F.lit(pattern), 0),
        F.array().cast("array<string>"),
    )


def wildcard_regex(pattern: str) -> str:
    """Anchored Java regex for a whole-word wildcard: '*' any run, '?' one
    character, everything else literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"
