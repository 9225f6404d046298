"""Pure-Python reference implementation of the crawl that reparses every page in each round."""

import json
import re
from dataclasses import dataclass

from tests.support import brute_force, pages

KINDS = {
    "listing": "/browse/ajax-letter/",
    "discography": "/band/discography/",
    "album": "/albums/",
}
LETTERS = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "NBR", "~"]
SAVED_TABLES = ("band_rows", "album_rows", "track_rows", "failed_albums")


def empty_strings_to_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def classify_url(url):
    return next((kind for kind, marker in KINDS.items() if marker in url), None)


def envelope(body):
    try:
        payload = json.loads(body or "")
    except ValueError:
        return {}
    return payload if isinstance(payload, dict) else {}


def listed_bands(responses):
    for url, body in brute_force.latest_bodies(responses).items():
        entries = (
            envelope(body).get("aaData") if classify_url(url) == "listing" else None
        )
        for cells in entries if isinstance(entries, list) else []:
            if isinstance(cells, list) and len(cells) == 4:
                link = re.fullmatch(
                    r"<a href='(.+/([0-9]{1,18}))'>(.+)</a>", cells[0] or ""
                )
                status = re.fullmatch(r'<span class=".+">(.+)</span>', cells[3] or "")
                if link and status:
                    yield int(link[2]), link[3], cells[2], cells[1], status[1], link[1]


def latest_successful_attempts(responses):
    return dict(sorted(row[:2] for row in responses if row[2] == 200))


@dataclass
class Replay:
    bands: list
    albums: list
    tracks: list
    failed_albums: list
    seen: tuple = ()

    @classmethod
    def of(cls, catalogue):
        return cls(
            *(empty_strings_to_null(catalogue.rows(name)) for name in SAVED_TABLES)
        )

    def advance(self, responses):
        """Ingest all responses and return (kind, new attempts, changed pages, saved rows) tuples."""
        self.bands = {*self.bands, *empty_strings_to_null(listed_bands(responses))}
        extracted_albums = empty_strings_to_null(
            brute_force.extract_albums(self.bands, responses)
        )
        self.albums = {*self.albums, *extracted_albums}
        saved_tables = self.albums, self.tracks
        self.failed_albums = brute_force.find_failed_albums(
            *saved_tables, self.failed_albums, responses
        )
        self.tracks = self.tracks + brute_force.extract_new_tracks(
            *saved_tables, responses
        )
        new_attempts = {row[:2] for row in responses} - {row[:2] for row in self.seen}
        changed_pages = (
            latest_successful_attempts(responses).items()
            - latest_successful_attempts(self.seen).items()
        )
        self.seen = responses
        return [
            (
                kind,
                *(
                    sum(classify_url(url) == kind for url, _ in delta)
                    for delta in (new_attempts, changed_pages)
                ),
                row_count,
            )
            for kind, row_count in zip(
                KINDS, map(len, [self.bands, self.albums, self.tracks])
            )
        ]

    def work_list(self):
        bodies = brute_force.latest_bodies(self.seen)
        listing_urls = set()
        for host in {
            row[0].split("/")[2]
            for row in self.seen
            if classify_url(row[0]) == "listing"
        }:
            for letter in LETTERS:
                first_page = envelope(bodies.get(pages.listing_url(letter, 0, host)))
                total = str(first_page.get("iTotalRecords"))
                offsets = range(0, max(int(total) if total.isdigit() else 0, 1), 500)
                listing_urls |= {
                    pages.listing_url(letter, offset, host) for offset in offsets
                }
        pending_urls = {
            "listing": listing_urls - bodies.keys(),
            "discography": {pages.discography_url(band[0]) for band in self.bands}
            - bodies.keys(),
            "album": {row[7] for row in self.albums}
            - {row[4] for row in self.tracks}
            - {None},
        }
        attempts_by_url = brute_force.sets_by_key(row[:2] for row in self.seen)
        failed_urls = {row[4] for row in self.failed_albums}
        return [
            (kind, url, len(attempts_by_url.get(url, ())), url in failed_urls)
            for kind, urls in pending_urls.items()
            for url in urls
        ]
