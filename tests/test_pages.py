"""Cells of list pages in HTML as it occurs in practice. The pages are made up."""

from __future__ import annotations

from html import unescape
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from placeflow.functions.payload import whole_json
from placeflow.functions.text import decode_entities
from placeflow.sinks.store import TableStore
from placeflow.operators.bikes import read_bike_snapshot
from placeflow.sources.html import CITY_TABLE_CLASS, html_table_rows

HEAD = f'<table class="{CITY_TABLE_CLASS}"><tr><th>City</th></tr>'

CASES = {
    "class differs in case": (
        f'<table class="{CITY_TABLE_CLASS.title()}"><tr></tr><tr><td>no</td></tr></table>'
        f"{HEAD}<tr><td>yes</td></tr></table>",
        [[("yes", None)]],
    ),
    "named and padded references": (
        f"{HEAD}<tr><td>Ca&ntilde;on &#00000038; &#x0026; AT&T</td></tr></table>",
        [[("Cañon & & AT&T", None)]],
    ),
    "table in a comment": (
        f"<!-- {HEAD}<tr><td>old</td></tr></table> -->{HEAD}<tr><td>new</td></tr></table>",
        [[("new", None)]],
    ),
    "end tags left out": (
        f"{HEAD}<tr><td>a<td>b<tr><td>c</table><table><tr><td>other</td></tr></table>",
        [[("a", None), ("b", None)], [("c", None)]],
    ),
    "table in a cell": (
        f"{HEAD}<tr><td>a</td><td>x<table><tr><td>y</td></tr></table></td></tr>"
        "<tr><td>b</td></tr></table>",
        [[("a", None), ("xy", None)], [("b", None)]],
    ),
    "greater-than sign in a value": (
        f'{HEAD}<tr><td data-x="a>b"><a href="?q=1>0" title="A > B, Ohio">A</a></td></tr></table>',
        [[("A", "A > B, Ohio")]],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_cells(spark, name):
    html, expected = CASES[name]
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    rows = html_table_rows(pages).orderBy("row_pos").collect()
    assert [[tuple(c) for c in r.cells] for r in rows] == expected


def test_references_as_html_defines_them(spark):
    texts = ["a &#150; b", "&#x92;s", "AT&ampT", "&copy2024", "&notit;", "&#;", "&x;", "&amp;lt;", "&&amp"]
    texts += [f"&{name}{after}" for name in html5 for after in ("", "q")]
    texts += [f"&#{n};" for n in (*range(256), 0xD800, 0xFDD0, 0x1FFFE, 0x10FFFF, 0x110000, 10**12)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")))
    assert {a: b for a, b in found.collect()} == {t: unescape(t) for t in texts}


def test_a_body_is_one_json_value_or_nothing(spark):
    bodies = ['{"A": 1}] xx', '{"A": 1} {"B": 2}', '{"A": 1}, {"B": 2}', '{"A": 1}}', "", None, ' {"A": [1]}\n']
    found = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.to_json(whole_json(F.col("b"))))
    assert [r[0] for r in found.collect()] == [None] * 6 + ['{"A":[1]}']


def test_snapshot_with_text_after_it_gives_no_rows(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(1, '{"A": 1} xx'), (2, '{"B": 1, "B": 2}')]
    snapshots = spark.createDataFrame(rows, "snapshot_id bigint, body string").selectExpr(
        "*", "timestamp'2026-05-01' as written_at"
    )
    found = read_bike_snapshot(snapshots).orderBy("pos").collect()
    assert [(r.snapshot_id, r.label, r.value) for r in found] == [(2, "B", 1), (2, "B", 2)]


def test_absent_seed_is_an_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), {"t": str(tmp_path / "absent")})
    assert store.current_paths("t") == [] and store.read("t", "n int").count() == 0


def test_a_part_counts_once_it_is_complete(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for numbers, part in (([1, 2], None), ([3], "run"), ([4, 5], "run")):
        store.append("t", spark.createDataFrame([(n,) for n in numbers], "n int"), "n int", part)
    assert sorted(r.n for r in store.read("t", "n int").collect()) == [1, 2, 4, 5] and store.has_part("t", "run")
    (tmp_path / "store/t/v000001+run/_SUCCESS").unlink()
    assert sorted(r.n for r in store.read("t", "n int").collect()) == [1, 2] and not store.has_part("t", "run")
