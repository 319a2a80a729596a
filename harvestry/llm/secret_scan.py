"""Secrets in texts, also below layers of encoding.

A worklist starts with the text itself. Each layer is scanned; then its URL
escapes, Unicode escapes, and base64 runs, also wrapped ones, with whatever they hold
compressed are decoded, and each result is a new layer, until none is new. Finds in a layer are
mapped back to the characters of the original text that carry them.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds in the order in which spans of one start are listed. ``sealed`` marks
#: compressed data that opens to more than ``MOST_BYTES``, which is not unpacked.
KINDS = ("assign", "access", "hex", "private_key", "sealed")
BASE_KINDS = KINDS[:3]
MOST_BYTES = 1 << 26

KEYWORD = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}+")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
ESCAPED = re.compile(r"\\[ux]([0-9A-Fa-f]+)")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
WITHIN_PATH = re.compile(r"[A-Za-z0-9+]{16,}+={0,2}")
#: A line break, also one written as an escape, and the base64 characters of the lines around it.
BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
NEXT_LINE = re.compile(BREAK + r"([A-Za-z0-9+/_-]++={0,2})")
SHORT_LINE = re.compile(rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{1,15}}){BREAK}\Z")
#: Readable stretches of bytes, also in UTF-16. No secret is shorter, and none has characters beyond ASCII.
READABLE = re.compile(rb"(?:[\t\n\r -~]\x00){14,}+[\t\n\r -~]?|(?:\x00[\t\n\r -~]){14,}+|[\t\n\r -~]{14,}+")


class Origin(NamedTuple):
    """Which part of the original text each character of a layer comes from.

    Without tables the layer is the original text. ``whole`` is the part that holds all of it.
    """

    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    whole: tuple[int, int] | None = None

    def __call__(self, start: int, end: int) -> tuple[int, int]:
        if self.whole:
            return self.whole
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def below(self, starts: np.ndarray, ends: np.ndarray) -> Origin:
        """The origin of a layer whose characters come from these parts of this one."""
        if self.whole:
            return self
        return Origin(starts, ends) if self.starts is None else Origin(self.starts[starts], self.ends[ends - 1])


class Layer(NamedTuple):
    """A text to scan, how it was reached, and where its characters come from."""

    text: str
    via: tuple[str, ...]
    origin: Origin


class Secret(NamedTuple):
    """A find: code points ``start`` to ``end`` (exclusive) of the original text."""

    kind: str
    start: int
    end: int
    via: str


def finds(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand openly in one layer."""
    if KEYWORD.search(text):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 16:
                yield "access", m.start(), m.end()
    yield from (("hex", m.start(), m.end()) for m in HEX.finditer(text))
    if "-----BEGIN" in text:
        yield from (("private_key", m.start(), m.end()) for m in PRIVATE_KEY.finditer(text))


def percent_characters(run: str) -> Iterator[tuple[str, int]]:
    """Characters of a run of URL escapes, each with the length of its escapes."""
    data = bytes.fromhex(run.replace("%", ""))
    try:
        yield from ((c, 3 * len(c.encode())) for c in data.decode())
    except UnicodeDecodeError:  # not UTF-8: byte by byte
        yield from ((chr(b), 3) for b in data)


def escaped_characters(run: str) -> Iterator[tuple[str, int]]:
    """Characters of a run of Unicode escapes; two halves of a surrogate pair make one."""
    codes = [(int(m[1], 16), len(m[0])) for m in ESCAPED.finditer(run)]
    i = 0
    while i < len(codes):
        code, length = codes[i]
        i += 1
        if 0xD800 <= code < 0xDC00 and i < len(codes) and 0xDC00 <= codes[i][0] < 0xE000:
            code = 0x10000 + ((code - 0xD800) << 10) + codes[i][0] - 0xDC00
            length += codes[i][1]
            i += 1
        yield chr(code) if not 0xD800 <= code < 0xE000 else "�", length


def unescaped(layer: Layer, via: str, pattern: re.Pattern[str],
              characters: Callable[[str], Iterator[tuple[str, int]]]) -> Layer | None:
    """The layer with all escapes of one sort decoded in place, or None if it has none."""
    parts: list[str] = []
    starts: list[np.ndarray] = []
    widths: list[np.ndarray] = []
    done = 0

    def keep(end: int) -> None:
        parts.append(layer.text[done:end])
        starts.append(np.arange(done, end))
        widths.append(np.ones(end - done, np.int64))

    for run in pattern.finditer(layer.text):
        keep(run.start())
        decoded, sizes = zip(*characters(run[0]), strict=True)
        parts += decoded
        widths.append(np.array(sizes))
        starts.append(run.start() + np.cumsum(widths[-1]) - widths[-1])
        done = run.end()
    if not parts:
        return None
    keep(len(layer.text))
    first = np.concatenate(starts)
    return Layer("".join(parts), (*layer.via, via), layer.origin.below(first, first + np.concatenate(widths)))


def unpacked(data: bytes) -> tuple[bytes | None, tuple[str, ...]]:
    """``data`` without its compression, and the formats met; None if it would grow too large."""
    openers = {"gzip": (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
               "zlib": (b"\x78", zlib.decompressobj),
               "bzip2": (b"BZh", bz2.BZ2Decompressor),
               "xz": (b"\xfd7zXZ", lzma.LZMADecompressor)}
    met: tuple[str, ...] = ()
    seen = {data}
    while name := next((n for n, (magic, _) in openers.items() if data.startswith(magic)), None):
        magic, new_opener = openers[name]
        inner, rest = b"", data
        while rest.startswith(magic):  # a file may have several members
            opener = new_opener()
            try:
                inner += opener.decompress(rest, MOST_BYTES - len(inner))
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                break
            if len(inner) >= MOST_BYTES:
                return None, (*met, name)
            rest = opener.unused_data if opener.eof else b""
        if not inner or inner in seen:
            break
        seen.add(inner)
        data, met = inner, (*met, name)
    return data, met


def wrapped_runs(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 that goes on over several lines, joined, and where it stands.

    All lines but the last are equally long; the first may be shorter or longer, as
    other text may precede it or it may not belong to the others.
    """
    inner = -1  # start of the last line that continues a run from a line of the same length
    for run in BASE64.finditer(text):
        if run.start() <= inner:
            continue
        lines, width, at = [run[0]], len(run[0]), run.end()
        while not lines[-1].endswith("=") and (line := NEXT_LINE.match(text, at)):
            size = len(line[1])
            if size > width and len(lines) > 1:
                break
            if size == len(run[0]):
                inner = line.start(1)
            lines.append(line[1])
            at = line.end()
            if size < width:
                break
            width = size
        if len(lines) > 1:
            yield "".join(lines), run.start(), at
        if before := SHORT_LINE.search(text, max(0, run.start() - 80), run.start()):
            yield "".join([before[1], *lines]), before.start(), at


def readable(data: bytes) -> tuple[str, bool]:
    """``data`` as text, and whether all of it is; if not, its readable stretches with zeros between them."""
    try:
        text = data.decode()
        if text.isprintable() or all(c.isprintable() or c in "\t\r\n" for c in text):
            return text, True
    except UnicodeDecodeError:
        pass
    return "\0".join(m[0].replace(b"\0", b"").decode() for m in READABLE.finditer(data)), False


def base64_bytes(run: str) -> bytes:
    """What a base64 run of either alphabet holds, or nothing if it is malformed."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:len(body) - (len(body) % 4 == 1)]  # a single character left over holds no byte
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def base64_layers(layer: Layer) -> Iterator[Layer | Secret]:
    """What base64 runs of a layer hold, as far as it is readable."""
    def held(run: str, start: int, end: int) -> tuple[Layer | Secret | None, bool]:
        """The layer below a run, and whether the run is surely one."""
        data, met = unpacked(base64_bytes(run))
        span = layer.origin(start, end)
        via = (*layer.via, "base64", *met)
        if data is None:
            return Secret("sealed", *span, "/".join(via)), True
        text, whole = readable(data)
        return Layer(text, via, Origin(whole=span)) if text else None, whole or bool(met)

    for run in BASE64.finditer(layer.text):
        new, sure = held(run[0], *run.span())
        if new:
            yield new
        if not sure and ("/" in run[0] or "-" in run[0] or "_" in run[0]):
            inner = (held(m[0], *m.span())[0] for m in WITHIN_PATH.finditer(layer.text, *run.span()))
            yield from filter(None, inner)
    yield from filter(None, (held(*run)[0] for run in wrapped_runs(layer.text)))


def find_secrets(text: str) -> list[Secret]:
    """All secrets of one text, by start; ``via`` names the layers around one, outermost first."""
    found: dict[tuple[str, int, int], Secret] = {}
    work = [Layer(text, (), Origin())]
    seen = {(text, None)}
    while work:
        layer = work.pop()
        for kind, start, end in finds(layer.text):
            span = layer.origin(start, end)
            found.setdefault((kind, *span), Secret(kind, *span, "/".join(layer.via)))
        inner: list[Layer | Secret | None] = []
        if "%" in layer.text:
            inner.append(unescaped(layer, "url", PERCENT, percent_characters))
        if "\\" in layer.text:
            inner.append(unescaped(layer, "unicode", ESCAPE, escaped_characters))
        for new in [*inner, *base64_layers(layer)]:
            if isinstance(new, Secret):
                found.setdefault(new[:3], new)
            elif new is not None:
                key = new.text, new.origin(0, len(new.text)) if new.text else None
                if key not in seen:
                    seen.add(key)
                    work.append(new)
    return sorted(found.values(), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


SPAN_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType())
                      .add("end", IntegerType()).add("via", StringType()))
SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                              ("via", pa.string())]))


@F.arrow_udf(SPAN_TYPE)
def secrets(texts: pa.Array) -> pa.Array:
    """Column function: the secrets of each text. A null text has none."""
    return pa.array([[s._asdict() for s in find_secrets(t.as_py() or "")] for t in texts], SECRETS)
