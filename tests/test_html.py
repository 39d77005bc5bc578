"""HTML table extraction on small made-up pages."""

from __future__ import annotations

from tickerhouse.sources.html import extract_html_tables, listing_from_cells


def test_cells_rows_and_entities(spark):
    # Made-up page for the test: a menu table first, then the listing table.
    page = ("<html><table><tr><td>menu</td></tr></table>"
            "<table class='x'><tr><th>Symbol</th><th>Security</th></tr>\n"
            "<tr><td><a href='#'>AT&amp;T</a></td><td>Caf&eacute; &#8211; One&#x2e;<br/>Two</td></tr>"
            "<tr><td>BRK.B</td><td></td></tr></table></html>")
    pages = spark.createDataFrame([(7, page), (8, "<html>no tables</html>")], "page_id long, html string")
    rows = extract_html_tables(pages, table_index=1).orderBy("row_num").collect()
    assert [(r["page_id"], r["row_num"], r["is_header"]) for r in rows] == [(7, 0, True), (7, 1, False), (7, 2, False)]
    assert rows[1]["cells"] == ["AT&T", "Café – One. Two"]
    listing = listing_from_cells(extract_html_tables(pages, table_index=1)).orderBy("row_num").collect()
    assert [(r["stock_symbol"], r["security"]) for r in listing] == [("AT&T", "Café – One. Two"), ("BRK.B", None)]
