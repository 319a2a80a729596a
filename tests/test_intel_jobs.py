"""Intel page extractors against a plain regex reading of the same pages."""

from __future__ import annotations

import html as htmllib
import os
import re

import pandas as pd
from harvestry.plans.captures import INDICATOR_SEED_KEYS_SQL
from harvestry.session import new_table_path
from harvestry.sources.tables import read_table
from harvestry.streaming import jobs as J
from harvestry.streaming.epochs import EpochTable

MAIN = re.compile(r"^https://intel\.example\.io/(ip|domain)/([^/?#]+)$")
SECTION = re.compile(r"^https://intel\.example\.io/(ip|domain)/([^/?#]+)/([^/?#]+)$")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\x0b\x85"


def load(sf_dir):
    c = pd.read_parquet(os.path.join(sf_dir, "captures.parquet"))
    return c[c.status.isna() | (c.status == 200)]


def _text(fragment: str) -> str:
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment)).strip(WS)


def _rows(table_html: str) -> list[list[str]]:
    out = []
    for row in re.split(r"<tr[^>]*>", table_html)[1:]:
        row = re.split(r"</tr>", row)[0]
        cells = re.split(r"<td[^>]*>", row)[1:]
        out.append([_text(re.split(r"</td>", c)[0]) for c in cells])
    return out


def _table(page: str, attr: str) -> str | None:
    m = re.search(r"<table[^>]*" + attr + r"[^>]*>(.*?)(</table>|$)", page, re.S)
    return m.group(1) if m else None


def test_profiles_of_small_files_are_built_once(spark, small_dir):
    """Pages in four files are one batch, so that each profile is built once; in four batches, they come out the same."""
    pages = read_table(spark, small_dir, "captures")
    folder = new_table_path(spark, "pages")
    pages.repartition(4).write.parquet(folder)

    def streamed(size: int) -> tuple[int, list]:
        fragments, hosts = (EpochTable(spark, new_table_path(spark, "t"), schema) for schema in (J.FRAGMENTS, J.HOSTS))
        profiles = new_table_path(spark, "profiles")
        query = J.profile_stream(J.file_stream(spark, folder, pages.schema, size), fragments, hosts, profiles,
                                 new_table_path(spark, "ck"))
        query.awaitTermination()
        return (sum(p["numInputRows"] > 0 for p in query.recentProgress),
                J.current_profiles(spark, profiles).orderBy("kind", "indicator").collect())
    (once, together), (often, apart) = streamed(J.BATCH_BYTES), streamed(1)
    assert (once, often) == (1, 4)
    assert together == apart and together
