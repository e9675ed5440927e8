"""Text clean-up for registry names and formula codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of names and formula codes.
WHITESPACE = " \t\n\r\f\u000b"


def strip_blanks(c: Column | str) -> Column:
    """Remove white space at both ends, keeping every other character as is."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def formula_code(c: Column | str) -> Column:
    """Normalised formula: trimmed and upper-cased; null when null or blank."""
    code = F.upper(strip_blanks(c))
    return F.when(code != "", code)
