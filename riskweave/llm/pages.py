"""Visible text and declared language of web pages."""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# what is not closed reaches to the end of the page
HIDDEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)"""
                    r"""|<[/!?a-z](?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+(?:>|\Z)""", re.I | re.S)


def visible_text(page: str | None) -> str | None:
    """The text of a page without markup, scripts, styles and comments."""
    return None if page is None else html.unescape(HIDDEN.sub(" ", page))


def read_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, which is visible, and ``lang``, the language that the html element declares, without its region."""
    @F.pandas_udf("string")
    def text(found):
        return found.map(visible_text, na_action="ignore")

    declared = F.regexp_extract(html_col, r"""(?i)<html\b[^>]*?[\s:"']lang\s*=\s*["']?\s*([a-z]+)""", 1)
    return pages.withColumn("text", text(html_col)).withColumn("lang", F.nullif(F.lower(declared), F.lit("")))
