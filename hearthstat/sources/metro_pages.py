"""Metro names, scraped from the ranking table of stored web pages.

Each page is taken apart within its own row, so its table rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions import markup
from hearthstat.operators.staging import checkpoint, spread
from hearthstat.storage.workspace import Workspace

RANKING_CSS_CLASS = "wikitable"
LIST_EXPORT = "metro_list"
PROBLEMS_TABLE = "metro_page_problems"

# A row's text is its rank on one line, an empty line, and then "name, state".
_METRO_NAME_PATTERN = r"\A\n[0-9]++\n\n([^,\n]*+),"


def scrape_pages(pages: DataFrame, css_class: str = RANKING_CSS_CLASS) -> DataFrame:
    """One row per page, with the ``texts`` of its data rows and the metro ``names`` in them.

    Both are null for a page that has no table of that class.
    """
    rows = markup.extract_row_texts(markup.extract_first_table("html", css_class))
    names = F.transform(
        "texts", lambda text: F.regexp_extract(text, _METRO_NAME_PATTERN, 1)
    )
    return (
        spread(pages)
        .withColumn("rows", rows)
        .selectExpr("page_id", "fetched_at", "slice(rows, 2, size(rows)) AS texts")
        .withColumn("texts", markup.decode_html_entities("texts"))
        .withColumn("names", F.array_remove(names, ""))
    )


def explode_table_rows(scraped: DataFrame) -> DataFrame:
    """The text of every data row, numbered from 1 within its page."""
    return _explode_with_position(scraped, "texts", "row_no", "row_text").drop(
        "n_items"
    )


def get_first_and_last_names(scraped: DataFrame, n: int = 4) -> DataFrame:
    """The first and the last ``n`` names of each page, with their positions from 1."""
    return (
        _explode_with_position(scraped, "names", "list_position", "metro")
        .selectExpr("*", "explode(array('head', 'tail')) AS side")
        .where(
            f"if(side = 'head', list_position <= {n}, list_position > n_items - {n})"
        )
        .select("page_id", "side", "list_position", "metro")
    )


def _explode_with_position(
    scraped: DataFrame, items: str, position: str, item: str
) -> DataFrame:
    # A plain explode would add a filter on the array and so scrape every page a second time.
    return (
        scraped.selectExpr(
            "page_id", f"size({items}) AS n_items", f"posexplode_outer({items})"
        )
        .where("pos IS NOT NULL")
        .selectExpr("page_id", "n_items", f"pos + 1 AS {position}", f"col AS {item}")
    )


def metro_list(scraped: DataFrame) -> DataFrame:
    """Each distinct name, with the number of pages that list it and the day it was last seen."""
    return (
        scraped.selectExpr("fetched_at", "explode(array_distinct(names)) AS metros")
        .groupBy("metros")
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("to_date(max(fetched_at)) AS last_seen"),
        )
    )


def find_page_problems(scraped: DataFrame) -> DataFrame:
    """The pages that have no ranking table, or rows from which no name could be taken."""
    return scraped.selectExpr(
        "page_id",
        "texts IS NOT NULL AS has_table",
        "if(texts IS NULL, 0, size(texts) - size(names)) AS n_rows_without_name",
    ).where("NOT has_table OR n_rows_without_name > 0")


def save_metro_list(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Scrape the pages once, report their problems, export the names and return the list."""
    scraped = checkpoint(scrape_pages(pages))
    workspace.table(PROBLEMS_TABLE).replace(find_page_problems(scraped))
    metros = checkpoint(metro_list(scraped))
    workspace.export_csv(LIST_EXPORT, metros.select("metros"))
    return metros
