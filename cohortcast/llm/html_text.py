"""Extract plain-text documents from crawled HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.documents import sanitize_text, with_arrow_columns
from cohortcast.llm.html_layout import render
from cohortcast.llm.html_tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Parse each row's full ``html`` and add its ``title``, visible ``text`` and text length ``n_chars``.

    Paragraphs are separated by a blank line, list items are bulleted or numbered, and table cells are aligned.
    Visible boilerplate such as menus and footers is retained and handled by downstream line deduplication.

    Null or empty HTML yields empty text, and a missing title is null. Malformed markup is repaired and never fails
    the job. Rows are rendered independently of their ids, without a shuffle, and empty input yields empty output.
    Existing columns with the same names are overwritten.
    """
    extracted = with_arrow_columns(
        pages, sanitize_text("html"), "title string, text string", _extract
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract(pages: pa.Array) -> tuple[list[str | None], list[str]]:
    titles, texts = [], []
    for root in map(parse, pages.to_pylist()):
        title = next(root.descendants("title"), None)
        titles.append(title and " ".join("".join(title.children).split()))
        texts.append(render(root))
    return titles, texts
