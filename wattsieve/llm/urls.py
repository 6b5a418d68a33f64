"""Column expressions for URL parsing and canonicalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from wattsieve.functions.frames import alias_columns

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Parts that don't identify the page: credentials, www/mobile prefixes, trailing dot, default ports.
HOST_NOISE_PATTERN = (
    r"(?s)^(?:.*@)?(?:(?:www\d*|m)\.(?=.*\.[^:]))?|\.?(?::(?:80|443))?\z"
)
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"
# Hex codes of unreserved characters (letters, digits, "-._~"), which are safe to decode (RFC 3986).
UNRESERVED_HEX_PATTERN = "[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased.

    A null URL, or one without ``://``, has an empty host and path.
    """
    host = coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def _resolve_parent_segments(segments: Column) -> Column:
    """Join path segments from right to left, dropping one preceding segment for each ``..``."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        skips = acc["skips"]
        is_parent_ref = segment == ".."
        retained_segment = when(~is_parent_ref & (skips == 0), segment)
        skips = when(is_parent_ref, skips + 1).otherwise(greatest(skips - 1, lit(0)))
        return struct(
            *alias_columns(
                skips=skips, path=concat_ws("/", retained_segment, acc["path"])
            )
        )

    initial = struct(*alias_columns(skips=lit(0), path=lit("")))
    return rtrim(aggregate(reverse(segments), initial, merge_segment)["path"], lit("/"))


def _normalise_path(path: Column) -> Column:
    """Resolve dot segments and strip empty segments, outer slashes and a trailing index page."""
    segments = split(regexp_replace(path, r"/index\.(?:html?|php)\z", "/"), "/")
    segments = array_remove(array_remove(segments, ""), ".")
    joined_path = array_join(segments, "/")
    return when(path.contains("/.."), _resolve_parent_segments(segments)).otherwise(
        joined_path
    )


def _normalise_percent_escapes(url: Column) -> Column:
    """Decode unreserved characters to prevent blocklist evasion, and uppercase other escapes."""

    def normalise_escape(chunk: Column) -> Column:
        hex_code = upper(substring(chunk, 2, 2))
        suffix = substr(chunk, lit(4))
        return (
            when(~chunk.rlike("^%[0-9A-Fa-f]{2}"), chunk)
            .when(
                hex_code.rlike(UNRESERVED_HEX_PATTERN),
                concat(unhex(hex_code).cast("string"), suffix),
            )
            .otherwise(concat(lit("%"), hex_code, suffix))
        )

    normalised = array_join(transform(split(url, "(?=%)"), normalise_escape), "")
    return when(url.contains("%"), normalised).otherwise(url)


def canonical_url(url: Column) -> Column:
    """Strip the scheme, fragment, redundant host parts and tracking parameters, and sort the query.

    Returns null for a URL without a host. Path case and required percent escapes are preserved.
    """
    url = _normalise_percent_escapes(url)
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    host = nullif(regexp_replace(extract_host(url), HOST_NOISE_PATTERN, ""), lit(""))
    return concat(host, lit("/"), _normalise_path(extract_path(url)), query)
