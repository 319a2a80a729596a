"""URL parts as Spark expressions.

``parse_url`` raises on addresses with spaces under ANSI mode, and captured
links are often malformed, so the parts are taken with regular expressions
that never fail: an address without ``scheme://`` simply has no host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestry.functions.text import col_

# scheme://[userinfo@]host[:port]...
HOST_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)"
SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
INSTALLER_SUFFIXES = (".iso", ".zip", ".rar", ".exe")


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute URL, or null."""
    h = F.lower(F.regexp_extract(col_(url), HOST_RE, 1))
    return F.when(h != "", h)


def url_scheme(url: Column | str) -> Column:
    """Lower-cased scheme, or null."""
    s = F.lower(F.regexp_extract(col_(url), SCHEME_RE, 1))
    return F.when(s != "", s)


def is_web(url: Column | str) -> Column:
    """True for http and https addresses (scheme compared case-insensitively)."""
    return F.coalesce(url_scheme(url).isin("http", "https"), F.lit(False))


def web_host(url: Column | str) -> Column:
    """Host of an http or https address, else null."""
    return F.when(is_web(url), url_host(url))


def without_fragment(url: Column | str) -> Column:
    return F.regexp_replace(col_(url), "#.*$", "")


def last_segment(url: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(url), "/", -1)


def is_installer(url: Column | str) -> Column:
    """Case-sensitive test on the whole address: ends with .iso, .zip, .rar or .exe."""
    u = col_(url)
    cond = None
    for s in INSTALLER_SUFFIXES:
        c = u.endswith(s)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def starts_with_any(url: Column | str, prefixes) -> Column:
    """True when the address starts with one of ``prefixes``.

    Unlike a regular expression, this reaches the Parquet reader as a
    ``StringStartsWith`` filter, so row groups whose address range cannot
    match are skipped without reading their pages.
    """
    u = col_(url)
    cond = None
    for p in prefixes:
        c = u.startswith(p)
        cond = c if cond is None else cond | c
    return cond


def site_prefixes(host: str) -> tuple[str, str]:
    """The http and https address prefixes of one host."""
    return (f"http://{host}/", f"https://{host}/")
