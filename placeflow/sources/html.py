"""Rows of the target table of landed list pages.

The pages are parsed with JVM regular expressions inside the query plan: comments
are removed, the first <table> whose class attribute is exactly the target class is
taken up to its own end tag, and it is cut into rows and cells. A row or cell whose
end tag is left out ends where the next one begins. A table inside a cell is text of
that cell. <th> elements are not cells. This keeps the scan in whole-stage code and
avoids shipping every page through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import ATTRIBUTES, COMMENT, first_link_title, html_text

CITY_TABLE_CLASS = "sortable datatable city-rank"

_ROW = r"(?is)<tr\b" + ATTRIBUTES + r">(.*?)(?=</?tr\b|\z)"
_CELL = r"(?is)<td\b" + ATTRIBUTES + r">(.*?)(?=</?t[dhr]\b|\z)"
_TABLE_EDGE = r"(?i)(?=<table\b|</table\s*>)"
_TABLE_PARTS = r"(?i)</?(?:table|thead|tbody|tfoot|tr|td|th)\b" + ATTRIBUTES + ">"


def _quote(value: str) -> str:
    """Java regex literal quoting of a plain string."""
    return "\\Q" + value.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _table_pattern(css_class: str) -> str:
    """Everything after the start tag of the first table of this class; names ignore
    case, the class does not."""
    q = _quote(css_class)
    other = r"""\s++(?!(?i:class)\s*+=)[^\s=>"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?"""
    own = r"\s++(?i:class)\s*+=\s*+(?:\"" + q + r"\"|'" + q + "')"
    return r"<(?i:table)(?:" + other + ")*+" + own + ATTRIBUTES + r">((?s:.*))"


def target_table(html: Column, css_class: str = CITY_TABLE_CLASS) -> Column:
    """Inner HTML of the first table whose class attribute equals css_class
    exactly; '' when the page has none. Tags of tables inside it are removed."""
    rest = F.regexp_extract(F.regexp_replace(html, COMMENT, ""), _table_pattern(css_class), 1)

    def add(state: Column, piece: Column) -> Column:
        # `depth` counts the tables open around the piece; below 0, ours has ended.
        closing = F.lower(F.substring(piece, 1, 7)) == "</table"
        opening = F.lower(F.substring(piece, 1, 6)) == "<table"
        ended = state["depth"] < 0
        depth = state["depth"] + F.when(ended, 0).when(opening, 1).when(closing, -1).otherwise(0)
        text = (
            F.when(depth < 0, F.lit(""))
            .when(depth > 0, F.regexp_replace(piece, _TABLE_PARTS, ""))
            .otherwise(F.regexp_replace(piece, r"(?i)^</table\s*>", ""))
        )
        return F.struct(depth.alias("depth"), F.concat(state["text"], text).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.split(rest, _TABLE_EDGE), start, add, lambda state: state["text"])


def has_target_table(html: Column, css_class: str = CITY_TABLE_CLASS) -> Column:
    """Whether a page holds a table of this class, outside comments."""
    return F.regexp_replace(html, COMMENT, "").rlike(_table_pattern(css_class))


def cell_struct(cell_html):
    return F.struct(
        html_text(cell_html).alias("text"),
        first_link_title(cell_html).alias("link_title"),
    )


def html_table_rows(pages: DataFrame, css_class: str = CITY_TABLE_CLASS) -> DataFrame:
    """One row per data row of each page's target table.

    Returns (page_id, row_pos, cells): row_pos is 1-based among the table's <tr>
    elements after the header row, and cells is the list of (text, link_title)
    of its <td> elements in order.
    """
    # The cells are built before the rows are spread out, so that later filters on
    # them refer to a finished column instead of repeating the parsing.
    rows = F.transform(
        F.regexp_extract_all(target_table(F.col("html"), css_class), F.lit(_ROW), 1),
        lambda tr: F.transform(F.regexp_extract_all(tr, F.lit(_CELL), 1), cell_struct),
    )
    return (
        pages.select("page_id", F.posexplode(rows).alias("pos", "cells"))
        .where(F.col("pos") >= 1)
        .select("page_id", F.col("pos").cast("int").alias("row_pos"), "cells")
    )
