"""Builders for synthetic pages of the catalogue site."""

import json
from datetime import datetime, timedelta, timezone

SITE = "https://catalog.example"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def response(url, body, attempt=1, status=200, seconds=0):
    return (url, attempt, status, body, START + timedelta(seconds=seconds))


def listing_url(letter, offset=0, host="index.catalog.example"):
    query = f"sEcho=1&iDisplayStart={offset}&iDisplayLength=500"
    return f"https://{host}/browse/ajax-letter/l/{letter}/json?{query}"


def band_url(band_id):
    return f"{SITE}/bands/x/{band_id}"


def discography_url(band_id):
    return f"{SITE}/band/discography/id/{band_id}/tab/all"


def album_url(album):
    return f"{SITE}/albums/x/y/{album}"


def entry(band_id, name, country="Norway", genre="Death Metal", status="Active"):
    link = f"<a href='{band_url(band_id)}'>{name}</a>"
    return [link, country, genre, f'<span class="state">{status}</span>']


def listing(*entries, total=None):
    total_records = len(entries) if total is None else total
    return json.dumps({"iTotalRecords": total_records, "aaData": entries})


def release_row(album, name="Album", kind="Demo", year="1999", review=""):
    link = f'<a href="{album_url(album)}">{name}</a>'
    return f"<tr><td>{link}</td><td>{kind}</td><td>{year}</td><td>{review}</td></tr>"


def discography(*rows):
    return f"<table><tr><th>Name</th></tr>{''.join(rows)}</table>"


def track_row(number, name="Song", length="03:00"):
    return f'<tr class="odd"><td>{number}.</td><td>{name}</td><td>{length}</td></tr>'


def album_page(*rows):
    return f'<html><table class="display table_lyrics">{"".join(rows)}</table></html>'


def nest_in_tables(content, depth):
    return "<table><tr><td>" * depth + content + "</td></tr></table>" * depth


def nested_album_page(depth):
    """Build a page with four tracks: before, around, within and after tables nested ``depth`` deep."""
    return album_page(
        track_row(1, "Before"),
        f"<tr><td>{nest_in_tables('lyrics', depth)}</td></tr>",
        track_row(2, f"A{nest_in_tables('roun', depth)}d"),
        f"<tr><td>{nest_in_tables(album_page(track_row(3, 'Within')), depth - 1)}</td></tr>",
        track_row(4, "After"),
    )
