"""Text, field and HTML expressions. The malformed values and pages are made up for the tests."""

from html import unescape
from html.entities import html5

from pyspark.sql.functions import col

from linernotes.functions import fields, html, pages, text
from tests.support.pages import (
    album_page,
    album_url,
    discography,
    release_row,
    track_row,
)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.withColumn("result", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, expected):
    assert evaluate(spark, column_fn, expected) == expected


def track_names(body):
    return pages.parse_track_entries(pages.extract_track_table(body))["track_name"]


def test_strip_removes_unicode_whitespace(spark):
    cases = {
        "\u00a0\t a  b\u2003\n": "a  b",
        " \n": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert_maps(spark, text.strip, cases)


def test_fold_name_uses_canonical_decomposition_only(spark):
    cases = {
        " MÖTÖR ": "motor",
        "Mo\u0308tor": "motor",
        "Łódź": "łodz",
        "ﬁ": "ﬁ",
        "Й": "и",
    }
    assert_maps(spark, text.fold_name, cases | {None: None})


def test_parse_id_accepts_only_ascii_digits(spark):
    invalid = dict.fromkeys(["", " 1", "1\n", "-1", "+1", "1.0", "١", "9" * 19, None])
    assert_maps(spark, fields.parse_id, {"007": 7, "9" * 18: 10**18 - 1} | invalid)


def test_parses_track_length_to_seconds(spark):
    valid = {"0:00": 0, "04:31": 271, "999:59": 59_999, "1:02:03": 3723}
    invalid = dict.fromkeys(
        ["4:5", "04:60", "1000:00", "1:2:03", "100:00:00", " 4:31", "", None]
    )
    assert_maps(spark, fields.track_seconds, valid | invalid)


def test_parses_review_count_and_score(spark):
    invalid = dict.fromkeys(
        ["0 (5%)", "1 (101%)", "1000000 (5%)", "(5%)", "1 (5%) ", None]
    )
    assert_maps(
        spark, fields.review_count, {"3 (82%)": 3, "999999 (0%)": 999_999} | invalid
    )
    assert_maps(spark, fields.review_score, {"3 (82%)": 82, "1 (100%)": 100} | invalid)


def test_decode_entities_matches_standard_library(spark):
    named = [f"<&{name} >" for name in html5]
    numeric = [
        "&#233;",
        "&#xe9",
        "&#X1F600;",
        "&#00065;b",
        "&#150;",
        "&#0;",
        "&#xD800;",
    ]
    edge_cases = [
        "&amp;lt;",
        "R&B & soul&",
        "&nosuch;",
        "&#;",
        "&#99999999999999999999;",
        "&&amp;",
    ]
    cases = {value: unescape(value) for value in named + numeric + edge_cases}
    assert_maps(spark, html.decode_entities, cases | {None: None})


def test_html_text_preserves_non_tag_angle_brackets(spark):
    cases = {"a < b <3 <B title='>'>c</b><br/>": "a < b <3 c", "&lt;i&gt;": "<i>"}
    assert_maps(spark, html.text, cases)


def test_link_target_handles_all_quoting_styles(spark):
    cases = {
        '<a href="it\'s?a=1&amp;b">x</a>': "it's?a=1&b",
        "<A data-href=no title='href=\"no\"' HREF = 'yes'>": "yes",
        "<abbr href=no><a name=top></a><a href=bare/1>x": "bare/1",
    }
    assert_maps(spark, html.link_target, cases)


def test_track_table_extraction_ignores_unrelated_markup(spark):
    real = album_page(track_row(1, "Real"))
    decoy = album_page(track_row(1, "Decoy"))
    lyrics = "<tr><td><table><tr><td>words</td></tr></table></td></tr>"
    cases = {
        f"<!-- {decoy} --><script>'{decoy}'</script>{real}{decoy}": ["Real"],
        album_page(lyrics, f"<!-- {track_row(2)}</table> -->", track_row(1, "Real")): [
            "Real"
        ],
        real.replace("</table>", "") + decoy: None,
        real.replace("table_lyrics", "table_lyrics_old"): None,
        album_page(): [],
    }
    assert_maps(spark, track_names, cases)


def test_large_pages_are_parsed_without_truncation(spark):
    count = 20_000
    [names] = evaluate(
        spark, track_names, [album_page(*map(track_row, range(count)))]
    ).values()
    assert len(names) == count
    page = discography(*map(release_row, range(count)))
    [releases] = evaluate(spark, pages.discography_entries, [page]).values()
    assert releases[-1].album_url == album_url(count - 1)
