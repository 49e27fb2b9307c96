"""List-literal columns: the e-mail lists stored as text in lead files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bare None element of a Python list literal, between '[' or ',' and ',' or ']'.
_NONE_ELEMENT = r"([\[,]\s*)None(\s*[,\]])"

# A whole list literal of strings, numbers and None, with or without a last comma.
_ITEM = (
    r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|None|null|-?\d+(?:\.\d+)?)"""
)
_LIST = rf"(?s)^\[\s*(?:{_ITEM}\s*(?:,\s*{_ITEM}\s*)*+,?\s*)?\]$"


def parse_list_literal(text: Column) -> Column:
    """Parse list text as the lead files write it.

    Null or blank gives an empty list.  A JSON or Python list literal (either quote)
    gives its elements in order, None/null dropped and repeats kept.  A quoted string
    literal gives its content; any other text gives one item, the trimmed text, so a
    bare comma list stays one item.
    """
    t = F.trim(text)
    fixed = F.regexp_replace(F.regexp_replace(t, _NONE_ELEMENT, "$1null$2"), _NONE_ELEMENT, "$1null$2")
    parsed = F.when(t.rlike(_LIST), F.from_json(F.regexp_replace(fixed, r",\s*\]$", "]"), "array<string>"))
    single = F.regexp_extract(t, r"""^'([^'\\]*)'$|^"([^"\\]*)"$""", 0)
    quoted_inner = F.substring(single, F.lit(2), F.length(single) - 2)
    empty = F.array().cast("array<string>")
    return (
        F.when(t.isNull() | (t == ""), empty)
        .when(parsed.isNotNull(), F.filter(parsed, lambda x: x.isNotNull()))
        .when(single != "", F.array(quoted_inner))
        .otherwise(F.array(t))
    )


def join_or_na(items: Column, sep: str = ", ", empty: str = "N/A") -> Column:
    """Items joined by ``sep``; ``empty`` when the list is empty or null."""
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0, F.array_join(items, sep)).otherwise(F.lit(empty))


def explode_items(df: DataFrame, keep: list[str], array: Column, name: str, pos: str | None = None) -> DataFrame:
    """``keep`` columns of ``df`` once per item of ``array`` (as ``name``); no row for an empty or null array.

    An inner ``explode`` makes the optimizer add a ``size(array) > 0`` filter and
    push it below the projection that computes the array, so an array read from
    page text would be computed twice per row.  The outer form plus a filter on
    the item keeps it to once.  Items must not be null.  With ``pos`` the
    0-based item position is added under that name.
    """
    if pos is None:
        out = df.select(*keep, F.explode_outer(array).alias(name))
    else:
        out = df.select(*keep, F.posexplode_outer(array).alias(pos, name))
    return out.filter(F.col(name).isNotNull())
