"""Column expressions for parsing referrers, query strings and campaign tags."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.columns import ColumnLike, as_column

NO_TAG = "(none)"
DIRECT_HOST = "(direct)"
INVALID_HOST = "(invalid)"

_HOST_AFTER_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"
_INVALID_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def referrer_host(referrer: ColumnLike) -> Column:
    """Return the lowercase referrer host without ``www.``, or a placeholder for direct visits and malformed URLs."""
    referrer = as_column(referrer)
    host = F.regexp_replace(
        F.lower(F.regexp_extract(referrer, _HOST_AFTER_SCHEME, 1)), r"\Awww\.", ""
    )
    return F.when(referrer.isNull() | (referrer == ""), DIRECT_HOST).otherwise(
        _or_placeholder(host, INVALID_HOST)
    )


def query_parameter(query: ColumnLike, name: str) -> Column:
    """Extract the first value of a query string parameter without decoding it, or null if it is missing or empty."""
    value = F.regexp_extract(
        as_column(query), rf"(?:\A\??|&){re.escape(name)}=([^&]*)", 1
    )
    return F.nullif(value, F.lit(""))


def form_decode(value: ColumnLike) -> Column:
    """Decode ``+`` and ``%XX`` once. Values with a malformed escape or invalid UTF-8 are returned unchanged.

    Spark's decoder replaces invalid bytes with U+FFFD. To distinguish these from U+FFFD characters in the input,
    a copy of the value with the existing ones masked is decoded first.
    """
    value = as_column(value)
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = value.rlike(_INVALID_ESCAPE) | F.try_url_decode(masked).contains(
        _REPLACEMENT_CHARACTER
    )
    return F.when(value.contains("%") & is_malformed, value).otherwise(
        F.try_url_decode(value)
    )


def normalize_tag(tag: ColumnLike) -> Column:
    """Trim and lowercase a campaign tag."""
    return F.lower(F.trim(as_column(tag)))


def campaign_tag(tag: ColumnLike) -> Column:
    """Return the normalized campaign tag, or a placeholder if it is null or empty."""
    return _or_placeholder(normalize_tag(tag), NO_TAG)


def marketing_channel(utm_medium: ColumnLike) -> Column:
    """Return the lowercase UTM medium as the session's channel, or a placeholder if it is null."""
    return F.coalesce(F.lower(as_column(utm_medium)), F.lit(NO_TAG))


def _or_placeholder(text: Column, placeholder: str) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))
