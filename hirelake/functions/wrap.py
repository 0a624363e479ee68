"""Display lines: greedy chunks of at most ``width`` characters broken at white space.

The lines are the successive matches of ``.{1,width}(?:\\s+|$)``, each trimmed.
Java regex flags make the rules exact: ``(?d)`` lets '.' match everything but a
line feed, and ``(?U)`` makes ``\\s`` any Unicode white space, no-break space
included. Where no match can start, the scan moves one character on, so a run
longer than ``width`` without a space loses its head.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a display line in characters.
DEFAULT_WIDTH = 134


def line_pattern(width: int = DEFAULT_WIDTH) -> str:
    if width < 1:
        raise ValueError("width must be at least 1")
    return "(?dU).{1," + str(int(width)) + r"}(?:\s+|$)"


def wrapped_lines(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Array of trimmed display lines of ``text``."""
    chunks = F.regexp_extract_all(text, F.lit(line_pattern(width)), F.lit(0))
    return F.transform(chunks, lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
