"""Text predicates for keyword search and term tests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords searched by default: "programmer", "developer" and Python.
DEFAULT_KEYWORDS = "программист+разработчик+Python"


def lower_text(text: Column) -> Column:
    """Lower case by character: a capital sigma gives the same letter wherever it stands in a word."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def normal_name(text: Column) -> Column:
    """``text`` in lower case, with every run of white space (no-break space included) as one space, trimmed."""
    return F.trim(F.regexp_replace(lower_text(text), r"(?U)\s+", " "))


def words_of(text: Column) -> Column:
    """The words of ``text`` in lower case: runs of letters, marks, digits, '+', '#' and '-' that hold a letter."""
    runs = F.regexp_extract_all(lower_text(text), F.lit(r"[\p{L}\p{M}\p{Nd}+#-]+"), F.lit(0))
    return F.filter(runs, lambda word: word.rlike(r"\p{L}"))


def keyword_terms(keywords: str) -> list[str]:
    """Lower-case the whole query and split it on '+', keeping spaces and empty terms."""
    return keywords.replace("Σ", "σ").lower().split("+")


def like_contains_pattern(term: str) -> str:
    """LIKE pattern '%term%' in which only '%' and '_' act as wildcards.

    Spark's LIKE escapes with a backslash, so a literal backslash is doubled.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def any_keyword(columns: Sequence[Column], keywords: str) -> Column:
    """True when lower(column) LIKE '%term%' for some term and some column.

    The columns are elements of an array, so each is lower-cased once, not once a term.
    """
    patterns = [like_contains_pattern(term) for term in keyword_terms(keywords)]
    return F.exists(F.array(*[lower_text(c) for c in columns]),
                    lambda text: reduce(lambda a, b: a | b, [text.like(p) for p in patterns]))


def _entry_holds(text: Column, entry: str) -> Column:
    parts = [F.lit(True) if p == "" else text.contains(p) for p in entry.split("*")]
    return reduce(lambda a, b: a & b, parts)


def contains_terms(text: Column, entries: Sequence[str], mode: str = "all") -> Column:
    """Case-sensitive term test where '*' inside an entry joins parts that must all occur.

    Mode ``all``: every entry holds; true for an empty list or NULL text.
    Mode ``any``: some entry holds; false for an empty list or NULL text.
    """
    if mode not in ("all", "any"):
        raise ValueError("mode must be 'all' or 'any'")
    if mode == "all":
        if not entries:
            return F.lit(True)
        return F.when(text.isNull(), F.lit(True)).otherwise(
            reduce(lambda a, b: a & b, [_entry_holds(text, e) for e in entries]))
    if not entries:
        return F.lit(False)
    return F.when(text.isNull(), F.lit(False)).otherwise(
        reduce(lambda a, b: a | b, [_entry_holds(text, e) for e in entries]))
