"""Text normalization and tokenization as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
NON_WORD = r"[^\p{L}\p{N}]+"
# Any run of white space, tabs, non-breaking and other Unicode spaces included.
SPACE_RUN = r"[\s\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_spaces(c: Column | str) -> Column:
    """Trim white space at both ends and collapse every inner run to one space."""
    collapsed = F.regexp_replace(_col(c), SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def strip_spaces(c: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), rf"^{SPACE_RUN}|{SPACE_RUN}$", "")


def norm_lower(c: Column | str) -> Column:
    """Trimmed, space-collapsed, Unicode lower-cased text."""
    return F.lower(squash_spaces(c))


def tokens(c: Column | str) -> Column:
    """Lower-case the text and split it at every character that is neither a
    letter nor a digit, dropping empty pieces; order and repeats are kept."""
    parts = F.split(F.lower(_col(c)), NON_WORD)
    return F.filter(parts, lambda t: t != "")


def clean_code(c: Column | str) -> Column:
    """Trimmed and upper-cased, for codes such as SKUs and currencies."""
    return F.upper(strip_spaces(c))


def clean_label(c: Column | str) -> Column:
    """Trimmed and lower-cased, for labels such as statuses and event types."""
    return F.lower(strip_spaces(c))
