"""Text normalisation as JVM-side column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that raw text fields carry: space, tab, carriage return, line feed.
WHITESPACE_RUN = r"[ \t\r\n]+"
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Combining marks (Unicode general category M), removed after decomposition.
COMBINING_MARKS = r"\p{M}+"


def _accent_table() -> tuple[str, str]:
    """Map every precomposed letter, of any script, to its base letter.

    Built from the Unicode canonical decomposition rule: a character whose
    decomposition is a single base character followed only by combining marks
    maps to that base character. Korean syllables stay whole, since they are made
    of letters and not of marks.
    """
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x30000)):
        if unicodedata.decomposition(ch)[:1] not in ("", "<"):
            base, *marks = unicodedata.normalize("NFD", ch)
            if all(unicodedata.category(m).startswith("M") for m in marks):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def collapse_whitespace(c: Column) -> Column:
    """Runs of space, tab, CR and LF become one space; ends are trimmed; '' becomes NULL."""
    collapsed = F.regexp_replace(F.regexp_replace(c, WHITESPACE_RUN, " "), EDGE_WHITESPACE, "")
    return F.nullif(collapsed, F.lit(""))


def strip_edges(c: Column) -> Column:
    """Trim space, tab, CR and LF from both ends."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def strip_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks dropped.

    Precomposed letters are translated to their base letter, and any combining
    marks left over (text that arrived already decomposed) are removed.
    """
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), COMBINING_MARKS, "")


def normalise_city(c: Column) -> Column:
    """City text: white space collapsed, trimmed, lower case, accents removed, '' -> NULL."""
    return F.nullif(strip_accents(F.lower(collapse_whitespace(c))), F.lit(""))


def normalise_state(c: Column) -> Column:
    """State code: trimmed and upper case."""
    return F.upper(strip_edges(c))


def pad_zip(c: Column, width: int = 5) -> Column:
    """Restore leading zeros lost by spreadsheet exports; longer codes stay whole."""
    code = strip_edges(c)
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def normalise_status(c: Column) -> Column:
    """Order status: white space collapsed, trimmed, lower case."""
    return F.lower(collapse_whitespace(c))
