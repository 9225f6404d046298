"""URL formats of the catalogue site and the retry policy for each page type."""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, regexp_extract, when

DEFAULT_SITE = "https://catalog.example"
HTTP_OK = 200

# The band listing is grouped by first letter; NBR covers digits and ~ everything else.
LETTERS = (*string.ascii_uppercase, "NBR", "~")
PAGE_SIZE = 500

# URL templates.
LISTING_URL = (
    "https://%s/browse/ajax-letter/l/%s/json?sEcho=1&iDisplayStart=%d&iDisplayLength=%d"
)
DISCOGRAPHY_URL = "%s/band/discography/id/%d/tab/all"


@dataclass(frozen=True)
class PageKind:
    """A page type, with the URL substring that identifies it and its retry policy.

    ``retry_statuses`` lists the retryable HTTP statuses, with ``None`` representing a connection
    error. If it is empty, every failure is retryable.
    """

    name: str
    marker: str
    max_attempts: int
    retry_statuses: tuple[int | None, ...] = ()

    def matches(self, url: Column) -> Column:
        return url.contains(self.marker)

    def retries_after(self, status: Column) -> Column:
        is_retryable = lit(not self.retry_statuses)
        for retry_status in self.retry_statuses:
            is_retryable = is_retryable | status.eqNullSafe(retry_status)
        return is_retryable


LISTING = PageKind("listing", "/browse/ajax-letter/", max_attempts=4)
DISCOGRAPHY = PageKind(
    "discography", "/band/discography/", max_attempts=3, retry_statuses=(None,)
)
ALBUM = PageKind("album", "/albums/", max_attempts=2, retry_statuses=(520,))
PAGE_KINDS = (LISTING, DISCOGRAPHY, ALBUM)


def page_kind(url: Column, kinds: tuple[PageKind, ...] = PAGE_KINDS) -> Column:
    """Return the name of the first page type that matches the URL, or ``other``."""
    return coalesce(
        *(when(kind.matches(url), kind.name) for kind in kinds), lit("other")
    )


def retry_decision(
    url: Column,
    attempts: Column,
    last_status: Column,
    kinds: tuple[PageKind, ...] = PAGE_KINDS,
) -> Column:
    """Return ``retry`` or ``exhausted`` if the page type retries this failure, otherwise null."""
    kind_name = page_kind(url, kinds)
    max_attempts = coalesce(
        *(
            when(
                (kind_name == kind.name) & kind.retries_after(last_status),
                kind.max_attempts,
            )
            for kind in kinds
        )
    )
    return when(attempts < max_attempts, "retry").when(
        attempts >= max_attempts, "exhausted"
    )


def listing_url(host: Column, letter: Column, offset: Column) -> Column:
    """Build the URL of the listing page for ``letter`` that starts at ``offset``."""
    return format_string(LISTING_URL, host, letter, offset, lit(PAGE_SIZE))


def listing_host(url: Column) -> Column:
    """Extract the host from a listing URL. Any other URL gives an empty string."""
    return regexp_extract(url, rf"\Ahttps://([^/]+){LISTING.marker}", 1)


def listing_letter(url: Column) -> Column:
    """Extract the letter from a listing URL."""
    return regexp_extract(url, rf"{LISTING.marker}l/([^/]+)/", 1)


def listing_offset(url: Column) -> Column:
    """Extract the pagination offset from a listing URL, or null if it has none."""
    return regexp_extract(url, "iDisplayStart=([0-9]+)", 1).try_cast("bigint")


def discography_url(source_band_id: Column, site: str = DEFAULT_SITE) -> Column:
    """Build the URL of a band's full discography page."""
    return format_string(DISCOGRAPHY_URL, lit(site.rstrip("/")), source_band_id)
