"""Text cleaning and NINO masking as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A NINO-shaped token: two ASCII letters, six ASCII digits, one ASCII letter.
# No word boundaries, so "xAB123456Cd" masks to "x<NINO>d".
NINO_TOKEN = "[A-Za-z]{2}[0-9]{6}[A-Za-z]"
NINO_MASK = "<NINO>"

# The monitoring NINO that health checks send.
PROBE_NINO = "XX999999X"

# Java's String.trim strips every character up to U+0020 from both ends.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))
# Runs of two or more of space, tab, LF, VT, FF, CR.
_WHITE_RUN = r"[ \t\n\x0B\f\r]{2,}"
# Only texts with a control character, two spaces in a row or a space at an end can change when cleaned.
_MAY_CHANGE = r"[\x00-\x1F]|  |^ | \z"


def clean(col: Column) -> Column:
    """Tabs, LF and CR become spaces, the ends are trimmed, white-space runs collapse to one space."""
    spaced = F.translate(col, "\t\n\r", "   ")
    trimmed = F.btrim(spaced, F.lit(_EDGE_CONTROL))
    return F.when(col.rlike(_MAY_CHANGE), F.regexp_replace(trimmed, _WHITE_RUN, " ")).otherwise(col)


def squeeze(col: Column) -> Column:
    """:func:`clean`, then delete every U+0020 space."""
    return F.replace(clean(col), F.lit(" "), F.lit(""))


def nino_key(col: Column) -> Column:
    """A NINO as a join key: all white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(col, r"\s", ""))


def mask_ninos(col: Column) -> Column:
    """Replace every NINO-shaped token with ``<NINO>``; null stays null."""
    return F.regexp_replace(col, NINO_TOKEN, NINO_MASK)


def count_ninos(col: Column) -> Column:
    """Number of NINO-shaped tokens, 0 for null."""
    return F.coalesce(F.regexp_count(col, F.lit(NINO_TOKEN)), F.lit(0)).cast("int")
