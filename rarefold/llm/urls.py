"""Column expressions for parsing URLs and extracting canonical links and redirects from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefold.llm.expressions import let

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM = r"(?i)\A(utm_\w+|gclid|fbclid)(=|\z)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)


def extract_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z. Empty if absent."""
    return F.translate(
        _extract_group(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`). Empty if null or missing `://`."""
    return _extract_group(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Strip a URL's scheme, `www.`, port 80 or 443, tracking parameters and fragment.

    Returns null if the URL has no host.
    """
    params = F.split(_extract_group(url, r"://[^?#]*+\??([^#]*)"), "&")
    query = F.concat_ws(
        "&",
        F.filter(params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)),
    )
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"\Awww\.|:(80|443)\z", ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(host, path, F.lit("?"), query)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative `reference` against the `base` URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    origin = _extract_group(base, r"(?s)\A(.*?://[^/?#]*)")
    base_dir = F.regexp_replace(extract_path(base), r"/[^/]*+\z", "")
    relative_path = F.regexp_replace(
        _extract_group(reference, r"\A([^?#]*)"), r"(\A|/)(\.\.?)\z", "$1$2/"
    )
    segments = F.split(F.concat(base_dir, F.lit("/"), relative_path), "/")
    path = F.concat_ws(
        "/", F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(_extract_group(base, r"\A([^/]*)"), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(reference.startswith("#"), base)
        .otherwise(F.concat(origin, path, _extract_group(reference, r"(?s)([?#].*)")))
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = _extract_group(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)"""
        )
        raw_url = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(raw_url), F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAG), 1)
    alias_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    return F.filter(
        F.transform(alias_tags, extract_target), lambda reference: reference != ""
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = _extract_group(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)"""
    )
    return let(
        raw_value, lambda value: F.regexp_replace(value, r"""\A["']|["']\z""", "")
    )


def _extract_group(text: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)
