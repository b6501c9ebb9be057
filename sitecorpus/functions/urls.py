"""URL canonicalisation and URL parts as Spark Column expressions.

The canonical form is the join key for everything keyed by URL: the scheme
and authority are lower-cased, only http and https survive, the fragment and
the ``;params`` of the last path segment are dropped, an empty path becomes
``/`` and any other path loses its trailing slashes.  Query, port, ``www.``
and path case are kept.  Canonicalising a canonical URL returns it unchanged.

Relative references are resolved where a page's links are parsed (see
``operators.html_facts``), so the functions here take absolute URLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ':' and an optional '//authority', which is all up to the next '/', '?' or '#'
_HEAD_RE = "^([A-Za-z][A-Za-z0-9+.\\-]*:(?://[^/?#]*)?)"
# the path after the head
_PATH_RE = "^[A-Za-z][A-Za-z0-9+.\\-]*:(?://[^/?#]*)?([^?#]*)"
# '?query' when the query is not empty
_QUERY_RE = "^[^?#]*(\\?[^#]+)"


def canonical_url(col: Column) -> Column:
    """Canonical form of an absolute URL, NULL for schemes other than http and https.

    Nothing is trimmed.  The expression is kept small on purpose: the input
    appears once per URL part, so canonical keys of derived URLs stay inside
    whole-stage code generation.
    """
    head = F.lower(F.regexp_extract(col, _HEAD_RE, 1))
    head = F.regexp_replace(head, "^(https?:)\\z", "$1//")
    # trailing slashes and ';params' go, however they follow each other; an empty path becomes '/'
    path = F.regexp_replace(F.regexp_extract(col, _PATH_RE, 1), "(?:/|;[^/;]*+)++\\z", "")
    path = F.when(path == "", F.lit("/")).when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    query = F.regexp_extract(col, _QUERY_RE, 1)
    return F.when(col.rlike("^(?i)https?:"), F.concat(head, path, query))


def ensure_scheme(col: Column) -> Column:
    """Prefix ``https://`` unless the value starts with ``http://`` or ``https://`` (exact case)."""
    return F.when(col.startswith("http://") | col.startswith("https://"), col).otherwise(
        F.concat(F.lit("https://"), col)
    )


def authority(col: Column) -> Column:
    """The ``//authority`` part of an absolute URL as written, '' when absent."""
    return F.regexp_extract(col, "^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)", 1)


def host_of(col: Column) -> Column:
    """Lower-cased authority without port (user info kept, as a plain split on ':')."""
    return F.lower(F.substring_index(authority(col), ":", 1))


def origin_of(col: Column) -> Column:
    """``scheme://authority`` of a canonical URL."""
    return F.regexp_extract(col, "^([a-z][a-z0-9+.\\-]*://[^/?#]*)", 1)


def path_and_query(col: Column) -> Column:
    """Path plus ``?query`` of a canonical URL."""
    return F.regexp_extract(col, "^[a-z][a-z0-9+.\\-]*://[^/?#]*([^#]*)", 1)


def last_path_segment(col: Column, with_query: bool) -> Column:
    """Last '/' segment of the URL path, with or without its query."""
    after = F.regexp_replace(F.regexp_replace(col, "#[\\s\\S]*$", ""), "^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?]*", "")
    path = F.regexp_extract(after, "^([^?]*)", 1)
    seg = F.regexp_extract(path, "([^/]*)$", 1)
    if not with_query:
        return seg
    q = F.regexp_extract(after, "(\\?[\\s\\S]*)$", 1)
    return F.concat(seg, q)
