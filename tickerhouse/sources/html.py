"""Extract tables from stored HTML pages with Spark's regular-expression functions.

Each page is processed inside its own row: the n-th ``<table>`` is cut out, split
into ``<tr>`` rows and ``<td>``/``<th>`` cells and tags are stripped, all with
built-in expressions. Character entities (named and numeric) are decoded by a small
Arrow-batched helper over each row's cells. Nested tables and spanning cells are not
supported; empty cells are kept, so columns stay aligned.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's helper with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TABLE = r"(?is)<table\b.*?</table>"
_ROW = r"(?is)<tr\b.*?</tr>"
_CELL = r"(?is)<t([dh])\b[^>]*>(.*?)</t[dh]>"


def cell_text(raw: Column) -> Column:
    """Visible text of a cell, entities still encoded: line breaks to spaces, tags removed,
    runs of white space collapsed."""
    text = F.regexp_replace(raw, r"(?i)<br\s*/?>", " ")
    text = F.regexp_replace(text, r"(?s)<[^>]*>", "")
    return F.regexp_replace(text, r"\s+", " ")


def decode_cells(cells: pd.Series) -> pd.Series:
    """Decode HTML character entities in every cell of each row's array and trim it."""
    def decode(row):
        if row is None:
            return None
        return [None if c is None else html.unescape(c).replace("\xa0", " ").strip() for c in row]
    return cells.map(decode)


def extract_html_tables(pages: DataFrame, table_index: int = 0, html_col: str = "html",
                        page_id: str = "page_id") -> DataFrame:
    """One row per ``<tr>`` of the n-th table of each page: (page_id, row_num, is_header, cells).

    ``row_num`` counts rows from 0 in page order; ``is_header`` is true for rows made of
    ``<th>`` cells. Pages without that table give no rows.
    """
    tables = F.regexp_extract_all(F.col(html_col), F.lit(_TABLE), 0)
    table = F.get(tables, table_index)
    rows = pages.select(F.col(page_id).alias("page_id"),
                        F.posexplode(F.regexp_extract_all(table, F.lit(_ROW), 0)).alias("row_num", "tr"))
    kinds = F.regexp_extract_all(F.col("tr"), F.lit(_CELL), 1)
    cells = F.regexp_extract_all(F.col("tr"), F.lit(_CELL), 2)
    split = rows.select(
        "page_id", F.col("row_num").cast("int").alias("row_num"),
        F.coalesce(F.array_contains(kinds, "h"), F.lit(False)).alias("is_header"),
        F.transform(cells, cell_text).alias("cells"),
    ).where(F.size("cells") > 0)
    decode = F.pandas_udf(decode_cells, "array<string>")
    return split.withColumn("cells", decode("cells"))


def listing_from_cells(cells: DataFrame) -> DataFrame:
    """Listing rows from extracted data cells in page order, keeping empty columns.

    Cells run: symbol, company, filings, sector, industry, headquarters, date added,
    CIK, founded; (page_id, row_num) keeps the page order. Empty cells become null.
    """
    data = cells.where(~F.col("is_header"))
    names = ["stock_symbol", "security", "filings", "sector", "industry", "headquarters",
             "date_added", "cik", "founded"]
    return data.select(
        "page_id", "row_num",
        *[F.nullif(F.get(F.col("cells"), i), F.lit("")).alias(n) for i, n in enumerate(names)])
