"""Text expressions: skill phrases, skill words and shortened cells.

All of them compile to JVM expressions (regex split, array filter, lower), so
they stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.schema import WHITESPACE_CLASS

_WS = f"[{WHITESPACE_CLASS}]"

# A trailing run of separators: white space and commas holding at least one
# comma.  Trailing white space without a comma is part of the last phrase.
# The match may only start where no white space or comma precedes, so inside
# a long run every other start fails at once (linear, not quadratic, time).
TRAILING_SEPARATORS = rf"(?<![{WHITESPACE_CLASS},]){_WS}*+,[{WHITESPACE_CLASS},]*+\z"

# One separator: a comma with any white space around it.  A separator starts
# where no white space precedes or right where the previous one ended (\G),
# again so that a long run of white space is scanned once.
PHRASE_SEPARATOR = rf"(?:(?<!{_WS})|\G){_WS}*+,{_WS}*+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def skill_phrases(skills: Column | str) -> Column:
    """Comma-separated phrases of a skills cell, as an array of strings.

    Trailing separators are dropped first, so ``a, b,`` gives ``[a, b]``;
    leading and inner empty phrases are kept (``,a`` gives ``['', a]``).  Case
    and white space at the two ends of the cell are kept.  An empty remainder
    gives an empty array; a null cell gives null.
    """
    body = F.regexp_replace(_col(skills), TRAILING_SEPARATORS, "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, PHRASE_SEPARATOR, -1)
    )


def skill_words(skills: Column | str) -> Column:
    """Lower-cased pieces of a skills cell split at single spaces (U+0020).

    Empty pieces are dropped; commas, tabs and other characters stay in the
    word, so ``SQL, Power BI`` gives ``[sql,, power, bi]``.
    """
    pieces = F.split(F.lower(_col(skills)), " ", -1)
    return F.filter(pieces, lambda w: w != "")


def shorten(cell: Column | str, width: int = 10) -> Column:
    """A cell longer than ``width`` code points becomes its first ``width - 3``
    code points followed by ``...``; shorter cells and nulls are unchanged."""
    c = _col(cell)
    return F.when(
        F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
    ).otherwise(c)
