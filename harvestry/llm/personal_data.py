"""Personal data in texts: patterns propose spans, checksums confirm them, and
nearby words raise their score.

Four kinds rest on their form alone: ``email``, ``ip`` (parts up to 255), ``card``
(14 to 19 digits with a valid Luhn digit) and ``phone`` (international form, 10 to
15 digits). Two more are found besides: ``iban`` (valid by mod 97) and
``national_id``, whose form is common, so that a word nearby must name it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

#: Kinds in the order in which spans of one start are listed; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]\.[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The start of an IBAN, and all that may belong to it or follow it in capitals and digits.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}+))")
WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that speak for a kind when they stand within ``CONTEXT`` characters before or after a span.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": re.compile(r"e-?mail|contact|write to|reply", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|pay", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "national_id": re.compile(r"\bssn\b|social security|national id|tax id", re.I),
}
#: Score of a span by its form and checksum, and what a word nearby adds.
FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT_SCORE = 0.3


class Span(NamedTuple):
    """A find: code points ``start`` to ``end`` (exclusive) of the text."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards, so that long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs, whatever words or numbers follow them. Countries without a known length may have any."""
    free = 0
    for m in IBAN.finditer(text):
        if m.start() < free:
            continue
        for end in range(m.end(1), m.start() + 14, -1):
            if WORD_END.match(text, end):
                account = text[m.start():end].replace(" ", "")
                if len(account) == IBAN_LENGTHS.get(account[:2], max(15, len(account))) and mod_97(account):
                    yield m.start(), end
                    free = end
                    break


def small(part: str) -> bool:
    """Whether a run of digits is at most 255, however many zeros lead it."""
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    yield from (("email", *span) for span in emails(text))
    if DOTTED.search(text):
        for m in IP.finditer(text):
            if all(map(small, m[0].split("."))):
                yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", m.start(), m.end()
    yield from (("iban", *span) for span in ibans(text))
    yield from (("national_id", m.start(), m.end()) for m in NATIONAL_ID.finditer(text))


def find_personal_data(text: str, threshold: float = 0.5) -> list[Span]:
    """All spans of one text, by start; those of the later kinds only from ``threshold`` on."""
    spans = []
    for kind, start, end in proposals(text):
        words = CONTEXT_WORDS[kind]
        near = words.search(text, max(0, start - CONTEXT), start) or words.search(text, end, end + CONTEXT)
        score = min(1.0, FORM_SCORE[kind] + CONTEXT_SCORE * bool(near))
        if kind in BASE_KINDS or score >= threshold:
            spans.append(Span(kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def masked(text: str, threshold: float = 0.5) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans take the first's kind."""
    parts, at = [], 0
    for span in find_personal_data(text, threshold):
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


SPAN_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType())
                      .add("end", IntegerType()).add("score", DoubleType()))
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("score", pa.float64())]))


@F.arrow_udf(SPAN_TYPE)
def personal_data(texts: pa.Array) -> pa.Array:
    """Column function: the spans of each text. A null text has none."""
    return pa.array([[s._asdict() for s in find_personal_data(t.as_py() or "")] for t in texts], SPANS)


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array((None if t is None else masked(t) for t in texts.to_pylist()), pa.string())


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the ``text`` column. Rows, order of columns and null texts stay."""
    return docs.withColumn(text, _masked(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
