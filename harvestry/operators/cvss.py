"""CVSS v2 weights and severity grades.

The CVE feed stores each base metric as a labelled word ("ADJACENT_NETWORK",
" Partial "), the CNVD feed as a vector string ("AV:N/AC:L/Au:N/C:P/I:P/A:C").
Both are put on the same six numeric CVSS v2 weights. The base score is read
from the page, never computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestry.functions.text import UNRATED, decimal_value, is_blank, let, severity_of, utrim

# Output field names of the six weights, in CVSS v2 order.
WEIGHTS = ("access_vector", "access_complexity", "authentication",
           "conf_impact", "integ_impact", "avail_impact")

# CVSS v2 base-metric weights by vector key and code (the published v2 table).
VECTOR_WEIGHTS = {
    "AV": {"L": 0.395, "A": 0.646, "N": 1.0},
    "AC": {"H": 0.35, "M": 0.61, "L": 0.71},
    "AU": {"M": 0.45, "S": 0.56, "N": 0.704},
    "C": {"N": 0.0, "P": 0.275, "C": 0.66},
    "I": {"N": 0.0, "P": 0.275, "C": 0.66},
    "A": {"N": 0.0, "P": 0.275, "C": 0.66},
}
VECTOR_KEYS = dict(zip(WEIGHTS, ("AV", "AC", "AU", "C", "I", "A")))


def _dbl(x: float) -> Column:
    return F.lit(x).cast("double")


def _impact(word: Column) -> Column:
    return (F.when(word.contains("NONE"), _dbl(0.0))
            .when(word.contains("PARTIAL"), _dbl(0.275))
            .when(word.contains("COMPLETE"), _dbl(0.66)))


def word_weights(cvss: Column) -> Column:
    """Six weights from the CVE feed's labelled words (trimmed, upper-cased)."""
    words = F.struct(*[F.upper(utrim(cvss[name])).alias(name) for name in WEIGHTS])

    def weigh(w: Column) -> Column:
        av, ac, au = w["access_vector"], w["access_complexity"], w["authentication"]
        return F.struct(
            (F.when(av.contains("LOCAL"), _dbl(0.395))
             .when(av.isin("ADJACENT NETWORK", "ADJACENT_NETWORK"), _dbl(0.646))
             .when(av == "NETWORK", _dbl(1.0))).alias("access_vector"),
            (F.when(ac == "HIGH", _dbl(0.35)).when(ac == "MEDIUM", _dbl(0.61))
             .when(ac == "LOW", _dbl(0.71))).alias("access_complexity"),
            (F.when(au.contains("MULTIPLE"), _dbl(0.45)).when(au.contains("SINGLE"), _dbl(0.56))
             .when(au == "NONE", _dbl(0.704))).alias("authentication"),
            _impact(w["conf_impact"]).alias("conf_impact"),
            _impact(w["integ_impact"]).alias("integ_impact"),
            _impact(w["avail_impact"]).alias("avail_impact"),
        )
    return let(words, weigh)


def _vector_code(vector: Column, key: str) -> Column:
    """Upper-cased code of the first ``KEY:CODE`` part whose key matches, ignoring case."""
    parts = F.split(vector, "/")
    hits = F.filter(parts, lambda p: (F.upper(utrim(F.substring_index(p, ":", 1))) == key)
                    & (F.instr(p, ":") > 0))
    first = F.try_element_at(hits, F.lit(1))
    return F.upper(utrim(F.regexp_replace(first, "^[^:]*:", "")))


def vector_weights(vector: Column) -> Column:
    """Six weights from a CVSS v2 vector string; a missing key or unknown code gives null."""
    codes = F.struct(*[_vector_code(vector, VECTOR_KEYS[name]).alias(name) for name in WEIGHTS])

    def weigh(c: Column) -> Column:
        fields = []
        for name in WEIGHTS:
            code, expr = c[name], None
            for k, weight in VECTOR_WEIGHTS[VECTOR_KEYS[name]].items():
                expr = (F.when(code == k, _dbl(weight)) if expr is None
                        else expr.when(code == k, _dbl(weight)))
            fields.append(expr.alias(name))
        return F.struct(*fields)
    return let(codes, weigh)


def grade(cvss: Column) -> Column:
    """Typed score and grade: struct(base_score, severity, readable).

    Unrated or scoreless: both null and readable. A non-blank score that is
    not a finite decimal number: both null and not readable. The score is
    parsed once and reused by the grade.
    """
    raw = cvss["base_score"]
    ungraded = F.coalesce((cvss["severity"] == F.lit(UNRATED)) | is_blank(raw), F.lit(False))
    parsed = F.struct(ungraded.alias("ungraded"),
                      F.when(~ungraded, decimal_value(raw)).alias("score"))
    return let(parsed, lambda p: F.struct(
        p["score"].alias("base_score"), severity_of(p["score"]).alias("severity"),
        (p["ungraded"] | p["score"].isNotNull()).alias("readable")))


def bad_score(cvss: Column) -> Column:
    """True when ``cvss`` is present, rated, has a non-blank score and the score is unreadable."""
    return cvss.isNotNull() & ~grade(cvss)["readable"]
