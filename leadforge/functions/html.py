"""HTML work without a parser package: visible text, anchors, start-page facts.

Markup is removed with built-in regex expressions.  Comments and ``script`` /
``style`` elements are matched by one left-to-right alternation, so whichever
starts first wins (a comment inside a script is script text; a script inside a
comment is comment text), as an HTML tokenizer sees them.  Only entity decoding
runs in Python (``html.unescape`` inside an Arrow-batched pandas UDF), since
HTML names more than two thousand entities.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions._shipping import ship_by_value

ship_by_value(__name__)

# Comments and the elements whose content is not link or text material.
_HIDDEN_NO_STYLE = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)"
# A tag starts with a letter, '/', '!' or '?' after '<'; quoted values may hold '>'.
_TAG = r"""(?s)<[A-Za-z/!?](?>=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+>"""

# An anchor start tag read attribute by attribute up to its first quoted href;
# group 1 is the quoted value.
_ANCHOR_HREF = (
    r"""(?is)<a(?=[\s/])(?>=\s*+(?:"[^"]*+"|'[^']*+')|[^>=h]++|[=h])*?"""
    r"""(?<=[\s/"'])href\s*=\s*("[^"]*"|'[^']*')"""
)

# Unicode white space (includes the no-break space).
_WS = r"(?U)\s+"


def strip_hidden(html: Column) -> Column:
    """Drop comments and script elements (the markup where anchors are not links)."""
    return F.regexp_replace(html, _HIDDEN_NO_STYLE, " ")


def anchor_hrefs(html: Column) -> Column:
    """href values of anchor tags in text order, exactly as written (quotes removed)."""
    quoted = F.regexp_extract_all(strip_hidden(html), F.lit(_ANCHOR_HREF), F.lit(1))
    return F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))


@F.pandas_udf(T.StringType())
def unescape_entities(texts: pd.Series) -> pd.Series:
    """Decode HTML named and numeric character entities."""
    return texts.map(lambda t: _html.unescape(t) if isinstance(t, str) and "&" in t else t)


def markup_free(html: Column) -> Column:
    """Text with comments, script and style content and all tags replaced by blanks."""
    return F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _TAG, " ")


# Stands for a tag while entities are decoded; no decoded entity gives it.
_CUT = "\x01"


def passages(html: Column) -> Column:
    """Pieces of visible text between tags, in page order: entities decoded, trimmed, white space runs as one blank."""
    shown = F.regexp_replace(F.regexp_replace(F.translate(html, _CUT, " "), _HIDDEN, " "), _TAG, _CUT)
    pieces = F.split(F.regexp_replace(unescape_entities(shown), _WS, " "), _CUT)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def visible_text(html: Column) -> Column:
    """Text without markup, entities decoded, white space as it is."""
    return unescape_entities(markup_free(html))


def visible_words(html: Column) -> Column:
    """Words of the visible text: markup removed, entities decoded, split on white space."""
    decoded = visible_text(html)
    return F.filter(F.split(F.trim(F.regexp_replace(decoded, _WS, " ")), " "), lambda w: w != "")


def first_words(words: Column, n: int) -> Column:
    return F.array_join(F.slice(words, 1, n), " ")


def truncate_chars(text: Column, n: int, marker: str = "...") -> Column:
    """``text`` when it has at most ``n`` characters, else its first ``n`` plus ``marker``."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit(marker))).otherwise(text)


# First integer followed by blanks and a room word.
_ROOMS = r"(?i)(\d+)\s+(?:zimmer|rooms)"


def rooms_mentioned(html: Column) -> Column:
    """First integer written before 'Zimmer' or 'rooms' (any case), as bigint."""
    found = F.regexp_extract(html, _ROOMS, 1)
    return F.when(found != "", found.try_cast("bigint"))
