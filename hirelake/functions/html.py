"""Visible text of HTML snippets.

Runs as an Arrow-batched pandas UDF around the standard library's HTML parser,
because decoding every HTML5 character reference (including the legacy names
that may omit their semicolon) has no counterpart among Spark's built-in
functions. Tags are dropped without a separator, comments, scripts and styles
disappear with their content, and white space is kept as it is. A tag or comment
that the end of the text cuts off is dropped too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is not visible text.
_HIDDEN = {"script", "style"}

_CUT_OFF = re.compile(r"<(?:!--(?:(?!-->).)*|[a-zA-Z/!?][^>]*)\Z", re.S)


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN:
            self.hidden += 1

    def handle_endtag(self, tag):
        if tag in _HIDDEN and self.hidden:
            self.hidden -= 1

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def visible_text(markup: str | None) -> str | None:
    if markup is None:
        return None
    parser = _TextCollector()
    parser.feed(_CUT_OFF.sub("", markup))
    parser.close()
    return "".join(parser.parts)


@F.pandas_udf(T.StringType())
def _strip_html_udf(markup: pd.Series) -> pd.Series:
    return markup.map(visible_text, na_action="ignore")


def strip_html(markup: Column) -> Column:
    return _strip_html_udf(markup)
