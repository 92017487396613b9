"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted span holding at least one character that is not a quote.
_QUOTED_SPAN = '"([^"]+)"'


def unquote_first_span(c: Column) -> Column:
    """The content of the first non-empty double-quoted span, else the value.

    '"A, B"' -> 'A, B'; 'x "y" "z"' -> 'y'; '""a""' -> 'a'.  Values with no
    such span ('', '""', an unclosed quote, NULL) come back unchanged.
    """
    return F.coalesce(F.nullif(F.regexp_extract(c, _QUOTED_SPAN, 1), F.lit("")), c)


def strip_line_breaks(c: Column) -> Column:
    """Remove every CR and LF; spaces, tabs and case stay."""
    return F.regexp_replace(c, "[\r\n]", "")


def normalise_name(c: Column) -> Column:
    """Lower-case, trim and collapse inner white space; '' becomes NULL.

    White space is Unicode white space, so no-break and other wide spaces count.
    """
    collapsed = F.regexp_replace(F.lower(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.nullif(trimmed, F.lit(""))
