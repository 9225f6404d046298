"""Parsers for each page type, each built as a single expression over the page body.

Unparseable pages return null. All other pages return an array of entries, each with a ``verdict``:
either ``ok`` or the reason for rejecting the entry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from linernotes.functions import html
from linernotes.functions.expressions import let, struct_of
from linernotes.functions.fields import id_from_url, parse_id, parse_track_number
from linernotes.functions.text import null_if_empty, strip

OK = "ok"

# The markup that the site uses for listing cells and track lists.
BAND_LINK_PATTERN = r"(?d)\A<a href='(.+)'>(.+)</a>\z"
BAND_STATUS_PATTERN = r'(?d)\A<span class=".+">(.+)</span>\z'
LISTING_CELLS = ("band", "country", "genre", "status")
TRACK_TABLE_CLASS = "display table_lyrics"
TRACK_ROW_CLASSES = ("even", "odd")


def parse_listing_envelope(body: Column) -> Column:
    """Parse a listing page into ``struct<total, entries>``, leaving each entry as a JSON string.

    Spark stops parsing after the first JSON value, so the body is wrapped in an object with a
    trailing sentinel field. The parser reaches the sentinel only if the whole body is valid.
    """
    wrapped = from_json(
        concat(lit('{"page":'), body, lit(',"complete":true}')),
        "page struct<iTotalRecords string, aaData array<string>>, complete boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def build_envelope(parsed: Column) -> Column:
        total = parse_id(parsed["page"]["iTotalRecords"])
        entries = parsed["page"]["aaData"]
        return when(parsed["complete"], struct_of(total=total, entries=entries))

    return let(wrapped, build_envelope)


def listing_entries(body: Column) -> Column:
    """Extract and validate the raw cells of every band entry on a listing page."""

    def build_entry(cells: Column) -> Column:
        fields = {name: get(cells, index) for index, name in enumerate(LISTING_CELLS)}
        verdict = _first_failed_check(
            bad_cells=size(cells) == len(LISTING_CELLS),
            bad_link=fields["band"].rlike(BAND_LINK_PATTERN),
            bad_id=let(band_url(fields["band"]), id_from_url).isNotNull(),
            bad_status=fields["status"].rlike(BAND_STATUS_PATTERN),
        )
        return struct_of(**fields, verdict=verdict)

    return transform(
        parse_listing_envelope(body)["entries"],
        lambda entry_json: let(from_json(entry_json, "array<string>"), build_entry),
    )


def band_url(link: Column) -> Column:
    """Extract the URL from the link cell of a listing entry."""
    return regexp_extract(link, BAND_LINK_PATTERN, 1)


def band_name(link: Column) -> Column:
    """Extract the band name verbatim from the link cell of a listing entry."""
    return regexp_extract(link, BAND_LINK_PATTERN, 2)


def band_status(cell: Column) -> Column:
    """Extract the text from the status cell of a listing entry."""
    return regexp_extract(cell, BAND_STATUS_PATTERN, 1)


def discography_entries(body: Column) -> Column:
    """Parse the releases on a discography page.

    The list starts after the header row and ends before the first row with no link in its first
    cell. A page without a closing ``table`` tag is treated as truncated and returns null.

    Cells may contain nested tables, whose text is included in the cell's text. Nested rows also
    count as page rows. If one of them ends the list, later releases are rejected as ``cut_off``.
    """

    def starts_with_link(cells: Column) -> Column:
        return html.has_link(get(cells, 0))

    def parse_releases(page: Column, rows: Column, end: Column) -> Column:
        def is_nested(depths: Column) -> Column:
            return get(depths, end + 1) > array_min(F.slice(depths, 1, end + 1))

        ends_at_nested_row = (end < size(rows)) & let(html.row_depths(page), is_nested)
        release_rows = when(
            ends_at_nested_row, F.filter(rows, starts_with_link)
        ).otherwise(F.slice(rows, 1, end))
        return transform(
            release_rows, lambda cells, index: _parse_release_row(cells, index < end)
        )

    def parse_rows(page: Column, rows: Column) -> Column:
        first_unlinked = array_position(
            array_append(transform(rows, starts_with_link), False), False
        )
        return let(
            (first_unlinked - 1).cast("int"),
            lambda end: parse_releases(page, rows, end),
        )

    def parse_page(page: Column) -> Column:
        data_rows = F.filter(html.rows(page), lambda _, index: index > 0)
        return let(
            transform(data_rows, html.cells), lambda rows: parse_rows(page, rows)
        )

    def parse_if_complete(page: Column) -> Column:
        return when(
            html.has_table_end(page), let(html.annotate_table_depths(page), parse_page)
        )

    return let(html.strip_non_content(body), parse_if_complete)


def extract_track_table(body: Column) -> Column:
    """Extract the track table from an album page, or return null if it is missing or unclosed."""
    return html.extract_first_table(body, TRACK_TABLE_CLASS)


def parse_track_entries(table: Column) -> Column:
    """Parse tracks from ``extract_track_table`` output, skipping lyrics, disc titles and totals."""
    return transform(html.rows(table, TRACK_ROW_CLASSES), _parse_track_row)


def _parse_release_row(cells: Column, in_list: Column) -> Column:
    def build_release(url: Column, texts: Column) -> Column:
        album_id = id_from_url(url)
        return struct_of(
            source_album_id=album_id,
            album_name=get(texts, 0),
            album_type=get(texts, 1),
            year=get(texts, 2),
            review=strip(get(texts, 3)),
            album_url=url,
            verdict=_first_failed_check(
                cut_off=in_list, short_row=size(cells) >= 4, bad_id=album_id.isNotNull()
            ),
        )

    cell_contents = array_prepend(
        F.slice(cells, 2, 3), html.extract_link_content(cells[0])
    )
    parsed = struct_of(
        url=html.link_target(cells[0]), texts=transform(cell_contents, html.text)
    )
    return let(parsed, lambda row: build_release(row["url"], row["texts"]))


def _parse_track_row(row: Column) -> Column:
    def build_track(texts: Column) -> Column:
        number_text = regexp_replace(get(texts, 0), r"\.\z", "")
        return struct_of(
            track_name=replace(get(texts, 1), lit("\n"), lit(" ")),
            track_number=let(number_text, parse_track_number),
            track_length=get(texts, 2),
            verdict=_first_failed_check(short_row=size(texts) == 3),
        )

    stripped = transform(
        F.slice(html.cells(row), 1, 3), lambda cell: strip(html.text(cell))
    )
    return let(transform(stripped, null_if_empty), build_track)


def _first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or ``ok`` if all pass."""
    failures = (when(~check.eqNullSafe(True), name) for name, check in checks.items())
    return coalesce(*failures, lit(OK))
