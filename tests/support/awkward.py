"""A small catalogue of odd rows. All names, pages and corrupted text are made up for the tests."""

import json
import random

from tests.support.pages import (
    album_page,
    album_url,
    band_url,
    discography,
    discography_url,
    entry,
    listing,
    listing_url,
    release_row,
    response,
    track_row,
)

HOT_BAND = 7
DAY = 24 * 3600
LONG_TEXT = "x" * 50

NAMES = [
    "Iron Moth",
    "iron moth ",
    "Írön Moth",
    "N/A",
    'Salt, "Rust"',
    "a\\b\nc",
    "Мгла",
    "",
    None,
]
COUNTRIES = [
    "Norway",
    "norway",
    "Norway ",
    "Åland",
    "🜏",
    "\uff21",
    LONG_TEXT,
    LONG_TEXT + "b",
    "",
    None,
]
DESCRIPTIONS = [
    "Death Metal",
    "Doom Metal (early, later), Ambient (mid)",
    "Folk Metal, Grindcore (early); Post Black (later)",
    "Speed Metal (early/demos)",
    f"{LONG_TEXT}a/{LONG_TEXT}b (early), {LONG_TEXT}c",
    "Death 'n' Roll\u200b\u00a0",
    "Metal",
    " ,;() (",
    "",
    None,
]
TAGS = (
    ["death"] * 6
    + ["black"] * 5
    + ["thrash"] * 4
    + ["doom", "folk", "Doom", "🜏", "\uff21", ""]
)
TITLES = [
    "Intro",
    " intro ",
    "INTRO",
    "Thaw",
    "Frost",
    "Ash",
    "Ember",
    "Rust",
    " ",
    "",
    None,
]
LENGTHS = [
    "03:00",
    "3:07",
    "120:59",
    "1:02:03",
    "04:75",
    "1:60:00",
    "??:??",
    "03:00\n",
    "",
    None,
]
REVIEWS = [
    "3 (82%)",
    "1 (100%)",
    "999999 (0%)",
    "0 (50%)",
    "2 (101%)",
    " 1 (5%)",
    "",
    None,
    None,
]
YEARS = ["1994", " 2001 ", "0000", "199?", "19944", "", None]
TYPES = ["Full-length", "Demo", "demo", "", None]


def tables():
    """Generate all input tables, with many duplicates and skew: one band has about a third of the rows."""
    choice = random.Random(1).choice
    band_ids = [*range(1, 61), 5_000_000_001, *[HOT_BAND] * 30]
    names_by_id = {band_id: choice(NAMES) for band_id in band_ids} | {
        HOT_BAND: "Iron Moth"
    }

    def sample_band():
        band_id = choice(band_ids)
        return band_id, choice([names_by_id[band_id]] * 5 + [choice(NAMES)])

    statuses = ["Active", "Split-up", "", None]
    bands = [
        (
            band_id,
            name,
            choice(DESCRIPTIONS),
            choice(COUNTRIES),
            choice(statuses),
            band_url(band_id),
        )
        for band_id, name in (sample_band() for _ in range(70))
    ]
    albums = [
        (
            *sample_band(),
            album_id,
            choice(NAMES),
            choice(TYPES),
            choice(YEARS),
            choice(REVIEWS),
        )
        + (album_url(album_id),)
        for album_id in (choice(range(100, 220)) for _ in range(130))
    ]
    unmatched_albums = [(99, None, 999, None, None, None, None, album_url(999))]
    tracks = [
        (
            *album[:4],
            album[7],
            choice(TITLES),
            choice([-1, 0, 1, 2, 3, 5, None]),
            choice(LENGTHS),
        )
        for album in (choice(albums[:40] + unmatched_albums) for _ in range(400))
    ]
    pending_albums = [
        (
            band_id,
            names_by_id[band_id],
            album_id,
            "Open",
            "Demo",
            "1999",
            None,
            album_url(album_id),
        )
        for album_id in range(900, 912)
        for band_id in (1, HOT_BAND)
    ]
    warehouse_bands = [
        (
            10 * index,
            band_id,
            name,
            choice(DESCRIPTIONS),
            choice([1, 1, 1, 2, 4, 5, None]),
        )
        + (choice(statuses), band_url(band_id), choice([0, 1]))
        for index, (band_id, name) in enumerate(
            [*names_by_id.items(), (HOT_BAND, "Old Name")], 1
        )
        if name is not None and band_id % 11
    ]
    tagged_ids = [band[0] for band in warehouse_bands[2:]] + [70] * 25 + [99_999]
    tags = [
        (
            choice(tagged_ids),
            choice(TAGS),
            choice([None, None, "early", "mid", "later", "Early"]),
        )
        for _ in range(330)
    ]
    return {
        "responses": _generate_responses(),
        "csv_files": _generate_csv_files(),
        "band_rows": bands + bands[:10],
        "album_rows": albums + albums[:10] + pending_albums + pending_albums[:3],
        "track_rows": tracks + tracks[:1] * 50,
        "failed_albums": [
            (1, None, album_id, "Old", album_url(album_id))
            for album_id in (900, 903, 911, 950, 950, 999)
        ],
        "wh_countries": [(1, "Norway", 0), (2, "Åland", 1), (4, "Gone", 0)],
        "wh_bands": warehouse_bands,
        "wh_band_genres": tags
        + [(30, "deaht", None), (40, "blackk", None), (50, "trash", "mid")],
        "wh_albums": [
            (
                index,
                *album[:2],
                album[3],
                album[4],
                choice([-3, 1980, 1985, 1991, 1992, 2010, None]),
            )
            + album[6:]
            for index, album in enumerate(albums + albums[:40], 1)
        ],
    }


def _generate_responses():
    edge_case_entries = [
        entry(3, "Ash &amp; Ember", country=None, genre=""),
        entry(4, "Twice", genre="Doom"),
        entry(4, "Twice", genre="Folk"),
        entry("12/edit", "Bad id"),
        entry("1" * 19, "Long id"),
        entry(5, "Short")[:3],
        [*entry(6, "Long"), "extra"],
        ["no link", "Norway", "Doom", '<span class="a">Active</span>'],
        [*entry(8, "No status")[:3], None],
        [*entry(9, "Bare status")[:3], "Active"],
        "not a list",
        None,
    ]
    edge_case_discography = discography(
        release_row(
            900, "Ash &amp; <em>Ember</em> ", review="\n <a href='#'>2 (85%)</a>&nbsp;"
        ),
        f"<TR><TD><A class=x HREF='{album_url(901)}'>&lt;b&gt;</A><TD><TD>199?<TD></TR>",
        f'<tr><td><a href="{album_url(902)}">Short</a></td><td>EP</td></tr>',
        release_row("x"),
        f"<!-- {release_row(910)} -->",
        release_row(903),
        release_row(903),
        '<tr><td>Nothing more</td><td><a href="help">?</a></td></tr>',
        release_row(904),
    )
    edge_case_album_page = (
        f'<table class="display formats">{track_row(9, "Tape")}</table>'
        "<TABLE title='a > b' CLASS='display table_lyrics'>"
        '<TR class="bonus even"><td><a name="1"> </a>1.</td><td> First\nFrost&nbsp;</td><td></td>'
        "<tr class=odd><td>A1</td><td>&#x27;&#1071;&apos;&amp;amp;</td><td>1:00</td><td>x</td></tr>"
        '<tr class="event"><td>3.</td><td>No track</td><td></td></tr>'
        '<tr class="even"><td>4.</td><td>Short</td></tr>'
        f"{track_row('1234567890', '')}</TABLE>{album_page(track_row(8, 'Second table'))}"
    )
    rows = [
        response(
            listing_url("A"), listing(entry(1, "Old"), entry(2, "Dropped"), total=1), 1
        ),
        response(
            listing_url("A"),
            listing(*[entry(1, "New")] * 2, total="1001"),
            2,
            seconds=60,
        ),
        response(listing_url("A"), "error", 3, 503, 120),
        response(listing_url("A", 500), listing(*edge_case_entries)),
        response(
            listing_url("A", 1500), listing(entry(HOT_BAND, "Unplanned", "Åland"))
        ),
        response(listing_url("A", 250), listing()),
        response(listing_url("B"), listing(entry(10, "Lost")), 1),
        response(listing_url("B"), listing(entry(10, "Lost"))[:-1], 2),
        response(listing_url("C"), listing(entry(11, "Trailing")) + " garbage"),
        response(listing_url("D"), None),
        response(listing_url("E"), listing(total=500)),
        response(listing_url("F"), listing(total=-5)),
        response(listing_url("G"), json.dumps({"iTotalRecords": 501})),
        response(
            listing_url("H"),
            json.dumps({"aaData": {"no": ["list"]}, "iTotalRecords": 7}),
        ),
        response(listing_url("I"), json.dumps([{"iTotalRecords": 1, "aaData": []}])),
        response(listing_url("~", host="down.catalog.example"), None, 1, None),
        *(
            response(listing_url("NBR"), "busy", attempt, 429)
            for attempt in range(1, 5)
        ),
        response(discography_url(1), edge_case_discography, seconds=10),
        response(discography_url(1), edge_case_discography, 2, seconds=DAY),
        response(
            discography_url(HOT_BAND), discography(release_row(900), release_row(905))
        ),
        response(discography_url(3), discography(release_row(906))[:-3]),
        response(discography_url(4), None, 1, None),
        response(discography_url(5), "gone", 1, 404),
        response(album_url(900), album_page(track_row(1, "Replaced")), 1, seconds=10),
        response(album_url(900), edge_case_album_page, 2, seconds=DAY + 10),
        response(album_url(901), album_page(), seconds=DAY + 10.5),
        response(album_url(902), album_page(track_row(1)), 1),
        response(album_url(902), "Back soon", 2),
        response(album_url(903), album_page(track_row(1))[:-15], seconds=11.9),
        response(album_url(904), "error", 1, 520),
        response(
            album_url(905), album_page(track_row(1), track_row(2)), 1, seconds=3599
        ),
        response(album_url(905), "error", 2, 520, 3600),
        response(album_url(906), None),
        *(response(album_url(907), "error", attempt, 520) for attempt in (1, 2)),
        response(album_url(908), None, 1, None),
        response(band_url(1), "other", 1, 503),
    ]
    return rows + rows[::3]


def _generate_csv_files():
    base_columns = (
        "track_name,source_album_id,source_band_id,band_name,album_name,album_url"
    )
    header = f"{base_columns},track_length,track_number"
    contents = [
        (
            "bands",
            'Id,"Two\nlines"\r\n1,"A, ""B""\r\nC", N/A ,,NULL,a\\\r\n\r\n1,a,b,c,d\r\n',
        ),
        ("bands", '\nh\n2,"",#,None,"\\","""x"\n-3,a,b,c,d,e\n4,a,b,c,d,e,\n \n5,,,,,'),
        ("bands", "only,a,header\n"),
        ("bands", ""),
        (
            "albums",
            "h\n1,a,2,b,EP, 1999 ,,u\n1,a,2,b,EP,199?,,u\n1,a, 2,b,EP,,,u\n1,a,,b,EP,,,u\n",
        ),
        (
            "tracks",
            f'{header}\n"Ash\n\nEmber",20,10,B,A,u,01:00,007\n{header}\nx,2,1,B,A,u,,1.\n',
        ),
        ("tracks", f"{base_columns},track_length,track_length\nx,2,1,B,A,u,1,1\n"),
        ("tracks", f"{header},more\nx,2,1,B,A,u,1,1\n"),
        ("other", "h\n1,a,b,c,d,e\n"),
    ]
    return [(index, kind, content) for index, (kind, content) in enumerate(contents)]
