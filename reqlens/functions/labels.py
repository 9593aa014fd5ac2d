"""Display rules: status phrases and classes, success tiers, caller labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason phrases the dashboard shows per HTTP status; any other code is 'Unknown'.
STATUS_PHRASES = {
    200: "OK",
    201: "Created",
    204: "No Content",
    301: "Moved Permanently",
    302: "Found",
    304: "Not Modified",
    400: "Bad Request",
    401: "Unauthorized",
    403: "Forbidden",
    404: "Not Found",
    429: "Rate Limited",
    500: "Internal Server Error",
    502: "Bad Gateway",
    503: "Service Unavailable",
}

# Success-rate thresholds, in percent, of the 'good' and 'warn' tiers.
GOOD_AT = 95.0
WARN_AT = 80.0


def status_label(status: Column) -> Column:
    """Reason phrase of a status code; unknown codes and NULL give 'Unknown'."""
    pairs = []
    for code, phrase in STATUS_PHRASES.items():
        pairs += [F.lit(code), F.lit(phrase)]
    phrases = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(phrases, status), F.lit("Unknown"))


def status_class(status: Column) -> Column:
    """'2xx', '3xx', '4xx', else 'other' (5xx, below 200 and NULL)."""
    return (
        F.when(status.between(200, 299), "2xx")
        .when(status.between(300, 399), "3xx")
        .when(status.between(400, 499), "4xx")
        .otherwise("other")
    )


def outcome(status: Column) -> Column:
    """'success' for 2xx, 'error' at 400 and above, else 'other'."""
    return (
        F.when(status.between(200, 299), "success")
        .when(status >= 400, "error")
        .otherwise("other")
    )


def success_tier(rate: Column) -> Column:
    """'good' at >= 95, 'warn' at >= 80, else 'bad'; judged on the rounded rate."""
    return (
        F.when(rate >= F.lit(GOOD_AT), "good")
        .when(rate >= F.lit(WARN_AT), "warn")
        .otherwise("bad")
    )


def blank_to_null(c: Column) -> Column:
    """Empty string as NULL; white space is kept as a value."""
    return F.nullif(c, F.lit(""))


def owner_display_name(organization: Column, name: Column) -> Column:
    """'<organization> - <name>', either alone, else 'Unknown'. NULL means absent."""
    return (
        F.when(organization.isNotNull() & name.isNotNull(), F.concat(organization, F.lit(" - "), name))
        .when(organization.isNotNull(), organization)
        .when(name.isNotNull(), name)
        .otherwise(F.lit("Unknown"))
    )


def owner_contact(email: Column, api_key: Column) -> Column:
    """The email, else the key's first 12 characters and '...'."""
    return F.coalesce(email, F.concat(F.substring(api_key, 1, 12), F.lit("...")))


def joined_present(separator: str, *parts: Column) -> Column:
    """Join the parts that are neither NULL nor '' with ``separator``; NULL if none."""
    return blank_to_null(F.concat_ws(separator, *[blank_to_null(p) for p in parts]))


def network_details(organisation: Column, location: Column, fallback: str) -> Column:
    """'<organisation> • <location>', whichever exists, else ``fallback``."""
    return (
        F.when(organisation.isNotNull() & location.isNotNull(),
               F.concat(organisation, F.lit(" • "), location))
        .when(organisation.isNotNull(), organisation)
        .when(location.isNotNull(), location)
        .otherwise(F.lit(fallback))
    )
