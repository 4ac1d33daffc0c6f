"""Classify crawled URLs by endpoint and instrument, and build URLs from templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every endpoint of the feed lives under this prefix.
API_PREFIX = "https://refdata.exchange.invalid/api/"
# The global index document, which holds the seven venue dictionaries.
INDEX_URL = API_PREFIX + "index.xml"
# Placeholder for an instrument code in an endpoint template.
SECID_PLACEHOLDER = "{secid}"

_SECURITY = r"^securities/([^/]+)\.xml$"
_SECURITY_INDICES = r"^securities/([^/]+)/indices\.xml$"


def url_path(url: Column) -> Column:
    """The part after the API prefix and before any ``?``; null for URLs outside the API."""
    rest = F.substring(url, len(API_PREFIX) + 1, 1 << 30)
    return F.when(url.startswith(API_PREFIX), F.substring_index(rest, "?", 1))


def url_query(url: Column) -> Column:
    """The text after the first ``?``, null when there is none."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, url.substr(pos + 1, F.lit(1 << 30)))


def endpoint(url: Column) -> Column:
    """index, security, security_indices or other."""
    path = url_path(url)
    return (
        F.when(path == "index.xml", "index")
        .when(path.rlike(_SECURITY_INDICES), "security_indices")
        .when(path.rlike(_SECURITY), "security")
        .otherwise("other")
    )


def percent_decode(text: Column) -> Column:
    """RFC 3986 percent-decoding; ``+`` stays a plus sign. Invalid escapes give null."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def secid(url: Column) -> Column:
    """The instrument code of a security or security_indices URL, percent-decoded."""
    path = url_path(url)
    raw = (
        F.when(path.rlike(_SECURITY_INDICES), F.regexp_extract(path, _SECURITY_INDICES, 1))
        .when(path.rlike(_SECURITY), F.regexp_extract(path, _SECURITY, 1))
    )
    return percent_decode(raw)


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes outside A-Z a-z 0-9 - . _ ~ as upper-case %XX.

    ``url_encode`` follows form encoding; the three replacements turn it into RFC 3986
    unreserved-set encoding (space as %20, ``*`` encoded, ``~`` kept).
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def is_ok_status(status: Column) -> Column:
    return status.between(200, 299)
