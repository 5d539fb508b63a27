"""Column expressions for extracting the rows of a non-nested table from stored HTML."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
# Matches the rest of a tag after its name. Quoted attribute values may contain ">".
_TAG_END = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_TAG = rf"</?[A-Za-z]{_TAG_END}"
_ROW = rf"(?is)<tr(?=[\s>]){_TAG_END}(.*?)(?=</?tr[\s>]|\z)"
_CLASS_ATTRIBUTE_PREFIX = r"(?i:class)\s*+=\s*+"
_OTHER_ATTRIBUTE = rf"""(?!{_CLASS_ATTRIBUTE_PREFIX})[^\s=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+\s*+"""


def _table_pattern(css_class: str) -> str:
    escaped_class = re.escape(css_class)
    quoted_patterns = [
        rf"{q}(?:[^{q}]*\s)?{escaped_class}(?:\s[^{q}]*+)?{q}" for q in "\"'"
    ]
    class_pattern = "|".join([*quoted_patterns, rf"{escaped_class}(?=[\s>])"])
    opening_tag = rf"(?i:<table)\s++(?:{_OTHER_ATTRIBUTE})*+{_CLASS_ATTRIBUTE_PREFIX}(?:{class_pattern}){_TAG_END}"
    return rf"(?s){opening_tag}.*?(?=(?i:</table)[\s>]|\z)"


def extract_first_table(page: Column | str, css_class: str) -> Column:
    """Extract the HTML of the first table with ``css_class``, ignoring comments; null if absent."""
    return F.regexp_substr(
        F.regexp_replace(page, _COMMENT, ""), F.lit(_table_pattern(css_class))
    )


def extract_row_texts(table: Column | str) -> Column:
    """Extract the text of each table row, stripping tags and leaving HTML entities undecoded."""
    rows = F.regexp_extract_all(table, F.lit(_ROW))
    return F.transform(rows, lambda row: F.regexp_replace(row, _TAG, ""))


def decode_html_entities(texts: str) -> Column:
    """Decode HTML entities in a string array column. Only strings with "&" are sent to the UDF."""

    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(
            lambda items: [t and html.unescape(t) for t in items], na_action="ignore"
        )

    escaped = F.transform(texts, lambda text: F.when(text.contains("&"), text))
    udf_input = F.when(F.exists(texts, lambda text: text.contains("&")), escaped)
    decoded = F.pandas_udf(decode, ArrayType(StringType()))(udf_input)
    return F.zip_with(
        F.coalesce(decoded, F.array()), texts, lambda new, old: F.coalesce(new, old)
    )
