"""Column expressions for URLs and HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    url_decode,
    when,
)

from rostermill.functions.text import WHITESPACE, empty_to_null, single_quote

# The redirect status codes to follow, and the maximum number of redirects per attempt.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

DEFAULT_PORTS = {"http": 80, "https": 443}

# Captures the scheme and ``user:password`` of a URL with embedded credentials.
CREDENTIALS_PATTERN = "^([A-Za-z]+://)([^/?#]*)@"

# Captures the scheme, hostname and port of a URL, skipping any credentials.
_ORIGIN_PATTERN = r"^([^:/?#]*)://(?:[^/?#]*@)?([^/?#]*?)(?::0*([0-9]*))?(?:[/?#]|\z)"


def is_fetchable(url: Column) -> Column:
    """Return whether the URL starts with ``http://`` or ``https://`` (case-sensitive); never null."""
    return url.isNotNull() & (url.startswith("http://") | url.startswith("https://"))


def scheme_error(url: Column) -> Column:
    """Return the error message for an invalid URL scheme, or null if the URL can be fetched."""
    message = concat(
        lit("Invalid URL scheme: "), single_quote(coalesce(url, lit("None")))
    )
    return when(~is_fetchable(url), message)


def host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, including the port."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_credentials(url: Column) -> Column:
    """Extract the percent-decoded ``user:password`` from a URL, or null if there is none."""
    userinfo = empty_to_null(regexp_extract(url, CREDENTIALS_PATTERN, 2))
    # Unlike in form encoding, a plus sign is literal here, as is a percent sign outside a valid escape.
    escaped = regexp_replace(
        regexp_replace(userinfo, "%(?![0-9A-Fa-f]{2})", "%25"), "[+]", "%2B"
    )
    return url_decode(escaped)


def strip_credentials(url: Column) -> Column:
    return regexp_replace(url, CREDENTIALS_PATTERN, "$1")


def should_forward_credentials(source_url: Column, target_url: Column) -> Column:
    """Return whether a redirect is same-origin or only upgrades to HTTPS on default ports; never null."""

    def parse_origin(url: Column) -> tuple[Column, Column]:
        scheme, hostname, port = (
            regexp_extract(lower(url), _ORIGIN_PATTERN, group) for group in (1, 2, 3)
        )
        default_port = coalesce(
            *(
                when(scheme == known_scheme, str(known_port))
                for known_scheme, known_port in DEFAULT_PORTS.items()
            )
        )
        return hostname, concat_ws(
            ":", scheme, coalesce(empty_to_null(port), default_port)
        )

    (old_host, old_scheme_port), (new_host, new_scheme_port) = parse_origin(
        source_url
    ), parse_origin(target_url)
    http_default, https_default = (
        f"{scheme}:{port}" for scheme, port in DEFAULT_PORTS.items()
    )
    return old_host.eqNullSafe(new_host) & (
        (old_scheme_port == new_scheme_port)
        | ((old_scheme_port == http_default) & (new_scheme_port == https_default))
    )


def attachment_name(content_disposition: Column | str) -> Column:
    """The file name in a Content-Disposition header, up to its first space, or null."""
    pattern = f"filename=[\"']?([^\"';{WHITESPACE}]+)"
    return empty_to_null(regexp_extract(content_disposition, pattern, 1))
