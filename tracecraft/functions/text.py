"""String predicates and conversions used by the rules.

All of them build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and push no data through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Whole text is an optional sign and ASCII digits; ``\z`` so a trailing newline fails.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# No character before it but one of those that ``.`` does not match.
_LINE_START = r"(?<![^\n\r\u0085\u2028\u2029])"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_matches(field: ColumnLike, pattern: str, negate: bool = False) -> Column:
    """Unanchored, case-sensitive Java regex search.

    A null field is null under both the plain and the negated test, so it never
    passes a filter either way.
    """
    hit = _col(field).rlike(pattern)
    return ~hit if negate else hit


_COMPARISONS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
}


def field_compare(field: ColumnLike, op: str, value) -> Column:
    """``field <op> value`` for ``=``, ``!=``, ``>=``, ``<=``, ``>``, ``<``; combine results with ``&`` and ``|``.

    A numeric ``value`` compares the field as a number, so text such as a
    port converts first (junk text is null and fails the test). A null field
    fails every comparison, ``!=`` included.
    """
    if op not in _COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    c = _col(field)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        c = text_to_number(c) if isinstance(value, int) else c.try_cast("double")
    return _COMPARISONS[op](c, F.lit(value))


def matches_any(field: ColumnLike, patterns: Sequence[str]) -> Column:
    """True when the text matches at least one pattern; one alternation, one scan.

    An empty list never matches, not even a null field.
    """
    if not patterns:
        return F.lit(False)
    return _col(field).rlike("|".join(f"(?:{p})" for p in patterns))


def matches_all(field: ColumnLike, fragments: Sequence[str]) -> Column:
    """True when some single line of the text contains every fragment, in any order.

    Fragments are literal text. Written as one regex with a lookahead per
    fragment; ``.`` does not cross line breaks, so all lookaheads see one line.
    They are tried at line starts only, so the time grows with a line's length
    and not with its square.
    """
    if not fragments:
        return F.when(_col(field).isNotNull(), F.lit(True))
    look = "".join(f"(?=.*{_quote(f)})" for f in fragments)
    return _col(field).rlike(_LINE_START + look)


def _quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def path_basename(path: ColumnLike) -> Column:
    """Text after the last backslash of a Windows path (all of it if there is none)."""
    return F.substring_index(_col(path), "\\", -1)


def text_to_number(text: ColumnLike) -> Column:
    """Integer held as text to ``bigint``.

    Only an optional sign followed by digits converts; blanks, ``-``, padding and
    values outside the ``bigint`` range give null instead of failing the query.
    """
    c = _col(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def host_prefix(host: ColumnLike) -> Column:
    """Host name up to its first dot: the NetBIOS name of a fully qualified name."""
    return F.substring_index(_col(host), ".", 1)
