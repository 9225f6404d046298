"""Parse the catalogue's text fields into typed values. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pmod,
    substring_index,
    trim,
    try_subtract,
    when,
)

from linernotes.functions.text import last_path_segment

_REVIEW_PATTERN = r"\A[1-9][0-9]{0,5} \((?:100|[1-9]?[0-9])%\)\z"
_MINUTES_SECONDS_PATTERN = r"\A[0-9]{1,3}:[0-5][0-9]\z"
_HOURS_MINUTES_SECONDS_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def parse_id(text: Column) -> Column:
    """Parse a source id, accepting only 1 to 18 digits so that it always fits in 64 bits."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def id_from_url(url: Column) -> Column:
    """Extract the source id from the last path segment of a band or album URL."""
    return parse_id(last_path_segment(url))


def parse_track_number(text: Column) -> Column:
    """Parse a track number, accepting only 1 to 9 digits."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, allowing leading and trailing spaces."""
    return when(text.rlike(r"\A *+[0-9]{4} *+\z"), text.try_cast("int"))


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return try_subtract(year, pmod(year, lit(10)))


def review_count(review: Column) -> Column:
    """Extract the review count, e.g. 3 from ``3 (82%)``."""
    return when(
        review.rlike(_REVIEW_PATTERN), substring_index(review, " ", 1).try_cast("int")
    )


def review_score(review: Column) -> Column:
    """Extract the mean review score, e.g. 82 from ``3 (82%)``."""
    percent = substring_index(substring_index(review, "%", 1), "(", -1)
    return when(review.rlike(_REVIEW_PATTERN), percent.try_cast("int"))


def track_seconds(length: Column) -> Column:
    """Convert a track length in ``M:SS`` or ``H:MM:SS`` format to seconds."""

    def parse_part(index_from_end: int) -> Column:
        suffix = substring_index(length, ":", -index_from_end)
        return substring_index(suffix, ":", 1).try_cast("bigint")

    mm_ss_seconds = parse_part(2) * 60 + parse_part(1)
    return when(length.rlike(_MINUTES_SECONDS_PATTERN), mm_ss_seconds).when(
        length.rlike(_HOURS_MINUTES_SECONDS_PATTERN),
        parse_part(3) * 3600 + mm_ss_seconds,
    )


def normalise_track_title(track_name: Column) -> Column:
    """Trim and lowercase a track name for matching, returning null if it is blank."""
    trimmed = trim(track_name)
    return lower(when(trimmed != "", trimmed))
