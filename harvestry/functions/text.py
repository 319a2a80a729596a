"""Text, number and date helpers.

The feeds treat ``None``, ``''`` and white-space-only values as absent, mix
number formats, and store dates as text. These helpers give those rules one
definition each, as built-in Spark expressions (no Python in the hot path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character: ASCII blanks, every separator (Z*, which
# includes the ideographic space U+3000), vertical tab and NEL. The same text
# is a valid class for Java regexes (Spark) and RE2 (DuckDB).
WS = r"[\s\p{Z}\x{0B}\x{85}]"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A calendar date as text.
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Severity grades used in the advisory tables: critical, high, medium, low.
CRITICAL, HIGH, MEDIUM, LOW = "危急", "高危", "中危", "低危"
# Severity text meaning "unrated": the score is ignored.
UNRATED = "未评级"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs and U+3000)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def urtrim(c: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(col_(c), f"{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when null or only white space; never null."""
    c = col_(c)
    return c.isNull() | c.rlike(f"^{WS}*$")


def non_blank(c: Column | str) -> Column:
    """The value when it holds a non-space character, else null."""
    c = col_(c)
    return F.when(~is_blank(c), c)


def present(c: Column | str) -> Column:
    """The value unless it is null or ``''`` (white space counts as present)."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def text_date(c: Column | str) -> Column:
    """First ten characters as a date when they form a valid yyyy-MM-dd date."""
    head = F.substring(col_(c), 1, 10)
    return F.when(head.rlike(DATE_RE), F.try_to_date(head, "yyyy-MM-dd"))


def decimal_value(c: Column | str) -> Column:
    """The trimmed text read as a finite decimal number, else null."""
    t = utrim(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def severity_of(score: Column) -> Column:
    """Grade a CVSS base score: exactly 10 critical, >= 7 high, >= 4 medium, else low."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score == 10, F.lit(CRITICAL))
            .when(score >= 7, F.lit(HIGH))
            .when(score >= 4, F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def contains_digit(c: Column) -> Column:
    return c.rlike("[0-9]")


def ws_split(c: Column | str) -> Column:
    """Split on runs of Unicode white space."""
    return F.split(col_(c), f"{WS}+")


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Spark inlines a column every time an expression refers to it; binding it
    as the element of a one-item array evaluated by ``transform`` computes
    it once, however often ``body`` uses it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
