"""URL column functions: base URL, authority, link resolution against a site root.

Links resolve against the site root (scheme and authority of the page), not the
page itself, because that is how the site walks read them.  Dot segments of a
relative path are folded with a higher-order ``aggregate`` over the path
segments, so resolution stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AUTH = r"^([^:/?#\s]+)://([^/?#]*)"
_ABSOLUTE_HTTP = r"(?i)^https?://"
_OTHER_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def with_scheme(website: Column) -> Column:
    """Trimmed website text with 'https://' put before it when it has no '://'."""
    t = F.trim(website)
    return F.when(F.instr(t, "://") > 0, t).otherwise(F.concat(F.lit("https://"), t))


def base_url(website: Column) -> Column:
    """scheme://authority of a website value as written; null when there is no host."""
    t = with_scheme(website)
    scheme = F.regexp_extract(t, _SCHEME_AUTH, 1)
    auth = F.regexp_extract(t, _SCHEME_AUTH, 2)
    ok = website.isNotNull() & (F.trim(website) != "") & (auth != "")
    return F.when(ok, F.concat(scheme, F.lit("://"), auth))


def website_host(website: Column) -> Column:
    """Lower-case authority of a website value (null when none)."""
    return F.lower(authority(base_url(website)))


def authority(url: Column) -> Column:
    """Authority (host with user and port) of an absolute URL as written; null if none."""
    a = F.regexp_extract(url, _SCHEME_AUTH, 2)
    return F.when(url.rlike(_SCHEME_AUTH) & (a != ""), a)


def url_root(url: Column) -> Column:
    """scheme://authority of an absolute URL; null if it has none."""
    scheme = F.regexp_extract(url, _SCHEME_AUTH, 1)
    a = authority(url)
    return F.when(a.isNotNull(), F.concat(scheme, F.lit("://"), a))


def _fold_dot_segments(path: Column) -> Column:
    """Fold '.' and '..' segments of a relative path, never climbing above the root."""
    segments = F.split(path, "/")
    empty = F.array().cast("array<string>")
    folded = F.aggregate(
        segments,
        empty,
        lambda acc, s: F.when(s == "..", F.slice(F.concat(acc, F.array(F.lit(""))), 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segments, -1)
    folded = F.when(last.isin(".", ".."), F.concat(folded, F.array(F.lit("")))).otherwise(folded)
    return F.array_join(folded, "/")


def resolve_link(root: Column, href: Column) -> Column:
    """Resolve ``href`` against a site ``root`` (scheme://authority).

    Absolute http(s) links stay; '//h/p' takes the root's scheme; '/p' is appended
    to the root; '#...' and '?...' attach to root + '/'; any other relative link is
    appended after '/' with dot segments folded.  Other schemes give null.
    """
    scheme = F.regexp_extract(root, _SCHEME_AUTH, 1)
    path_part = F.regexp_extract(href, r"^([^?#]*)", 1)
    rest = F.substring(href, F.length(path_part) + 1, F.length(href))
    return (
        F.when(href.isNull() | root.isNull(), F.lit(None).cast("string"))
        .when(href.rlike(_ABSOLUTE_HTTP), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.rlike(_OTHER_SCHEME), F.lit(None).cast("string"))
        .when(href.startswith("/"), F.concat(root, href))
        .when(href.startswith("#") | href.startswith("?"), F.concat(root, F.lit("/"), href))
        .otherwise(F.concat(root, F.lit("/"), _fold_dot_segments(path_part), rest))
    )


_ROOT_SLASH = r"^([^:/?#]+://[^/?#]*)/$"


def page_key(url: Column) -> Column:
    """Walk identity of a url: a site root with and without its trailing '/' is one page."""
    return F.regexp_replace(url, _ROOT_SLASH, "$1")


def without_fragment(url: Column) -> Column:
    """``url`` cut at '#', with an empty path written as '/'."""
    return F.regexp_replace(F.substring_index(url, "#", 1), r"^([^:/?#\s]+://[^/?#]*)(?=\?|$)", "$1/")


def page_identity(url: Column) -> Column:
    """What names a page: http and https are one, and so are spellings of the host; null without a host."""
    scheme = F.lower(F.regexp_extract(url, _SCHEME_AUTH, 1))
    rest = F.regexp_replace(url, _SCHEME_AUTH, "")
    return F.concat(F.when(scheme == "https", F.lit("http")).otherwise(scheme), F.lit("://"), F.lower(authority(url)), rest)


def path_words(url: Column) -> Column:
    """Lower-case runs of letters in a url's path, percent escapes decoded."""
    path = F.regexp_extract(url, _SCHEME_AUTH + r"([^?#]*)", 3)
    # A '%' that begins no escape stands for itself.
    decoded = F.try_url_decode(F.regexp_replace(path, r"%(?![0-9A-Fa-f]{2})", "%25"))
    return F.split(F.lower(decoded), r"[^\p{L}]+")
