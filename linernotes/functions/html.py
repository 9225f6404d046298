"""Native Spark expressions for extracting tables, links and text from HTML.

Spark's XPath functions require well-formed XML, so this module uses regular expressions. The
patterns ignore tag case and attribute quoting, and accept rows and cells without end tags. Repeated
groups are possessive, which Java matches without recursion, so long pages do not overflow the stack.
"""

import json
from collections.abc import Callable
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from linernotes.functions.expressions import let, struct_of

# Regex fragments for HTML syntax. A ">" within a quoted attribute value does not end its tag.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+>"
_ANY_TAG = rf"<(?:/?[A-Za-z]{_REST_OF_TAG}|[!?][^>]*+>)"
_COMMENT_SCRIPT_OR_STYLE = r"<(?is:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*+>|\z)|style\b.*?(?:</style\s*+>|\z))"
_TABLE_END = r"</(?i:table)\s*+>"
# ``extract_first_table`` and ``annotate_table_depths`` suffix the tags of a nested table with its
# nesting depth, as in <td:2>.
_DEPTH = r"(?<depth>(?::[0-9]++)?+)"
_SAME_DEPTH = r"\k<depth>"
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z][A-Za-z0-9]*+;?)"

# The HTML standard's named entities, sorted so that short (and therefore common) names come first,
# and the numeric entities 128 to 159, which the standard interprets as Windows-1252.
_NAMED_ENTITIES = json.dumps(
    dict(sorted(html5.items(), key=lambda entity: len(entity[0])))
)
_WINDOWS_ENTITIES = "".join(unescape(f"&#{code};") for code in range(128, 160))


def _tag_name_pattern(tags: str, depth: str = "") -> str:
    return rf"(?i:{tags}){depth}(?=[\s/>])"


def _content_until_tag_pattern(tags: str, depth: str = "") -> str:
    """Build a regex matching content up to the next start or end tag named in ``tags``."""
    return rf"(?:[^<]++|<(?!/?{_tag_name_pattern(tags, depth)}))*+"


def _attribute_prefix_pattern(tag: str, attribute: str, depth: str = "") -> str:
    """Build a regex matching a start tag from its name up to the value of ``attribute``."""
    target_attr = rf"(?i:{attribute})\s*+=\s*+"
    other_attr = rf"(?!{target_attr})[^\s/>=]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
    return rf"{_tag_name_pattern(tag, depth)}(?:[\s/]++|{other_attr})*+{target_attr}"


_OPENING = f"<{_tag_name_pattern('table')}"
_CLOSING = f"</{_tag_name_pattern('table')}{_REST_OF_TAG}"


def strip_non_content(page: Column) -> Column:
    """Remove comments, scripts and style sheets so tags inside them are not parsed as elements."""
    return regexp_replace(page, _COMMENT_SCRIPT_OR_STYLE, "")


def has_table_end(html: Column) -> Column:
    """Return whether the HTML contains a closing ``table`` tag."""
    return html.rlike(_TABLE_END)


def extract_first_table(page: Column, css_class: str) -> Column:
    """Extract the HTML of the first table with exactly this class, excluding its start tag.

    Returns null if the table is missing or unclosed. Tags of nested tables are annotated with their
    depth at every level, so ``rows`` and ``cells`` do not mistake them for the end of a row or cell.
    """
    classes = r"\s++".join(css_class.split())
    class_value = rf"""(?:"\s*+{classes}\s*+"|'\s*+{classes}\s*+')"""
    prefix = rf"\A(?:[^<]++|{_COMMENT_SCRIPT_OR_STYLE}|<(?!{_attribute_prefix_pattern('table', 'class')}{class_value}))*+"
    remaining_html = regexp_extract(page, f"{prefix}<{_REST_OF_TAG}((?s:.*+))", 1)

    def append_while_open(acc: Column, segment: Column) -> Column:
        appended = let(
            strip_non_content(segment),
            lambda cleaned: _append_segment(acc["html"], acc["depth"], cleaned),
        )
        return when(acc["depth"] < 0, acc).otherwise(appended)

    table = _aggregate_segments(
        remaining_html, append_while_open, lambda acc: when(acc.depth < 0, acc.html)
    )
    return when(page.contains(css_class.split()[-1]), table)


def annotate_table_depths(html: Column) -> Column:
    """Annotate the tags of every table with their depth if any row contains a nested table.

    Prepares the output of ``strip_non_content`` for ``rows`` and ``cells``.
    """

    def merge(acc: Column, segment: Column) -> Column:
        return _append_segment(acc["html"], greatest(acc["depth"], lit(0)), segment)

    has_nested_table = html.rlike(
        f"<{_tag_name_pattern('tr')}{_content_until_tag_pattern('tr|table')}{_OPENING}"
    )
    return when(
        has_nested_table, _aggregate_segments(html, merge, lambda acc: acc["html"])
    ).otherwise(html)


def _aggregate_segments(
    html: Column,
    merge: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column],
) -> Column:
    """Split HTML at table boundaries and aggregate the segments.

    Each segment has a single depth: only its first tag can open a table, and only its last tag can
    close one.
    """
    content_pattern = (
        f"(?:[^<]++|{_COMMENT_SCRIPT_OR_STYLE}|<(?!/?{_tag_name_pattern('table')}))*+"
    )
    segments = regexp_extract_all(
        html, lit(f"(?:{_OPENING})?+{content_pattern}(?:{_CLOSING})?+"), 0
    )
    return aggregate(segments, struct_of(depth=lit(0), html=lit("")), merge, finish)


def _append_segment(html: Column, depth: Column, segment: Column) -> Column:
    depth = depth + segment.rlike(rf"\A{_OPENING}").cast("int")
    tag_pattern = lit(f"</?{_tag_name_pattern('table|tr|td|th')}")
    annotated = regexp_replace(segment, tag_pattern, concat(lit("$0:"), depth))
    return struct_of(
        depth=depth - segment.rlike(rf"{_CLOSING}\z").cast("int"),
        html=concat(html, when(depth > 0, annotated).otherwise(segment)),
    )


def row_depths(html: Column) -> Column:
    """Return the annotated depth of each row found by ``rows``, or 0 if it has no annotation."""
    suffixes = regexp_extract_all(
        html, lit(f"<{_tag_name_pattern('tr', _DEPTH)}{_REST_OF_TAG}"), 1
    )
    return transform(
        suffixes, lambda suffix: zeroifnull(substr(suffix, lit(2)).try_cast("int"))
    )


def rows(html: Column, css_classes: tuple[str, ...] = ()) -> Column:
    """Extract the inner HTML of each ``tr``, optionally only those with any of ``css_classes``."""
    start_pattern = f"<{_tag_name_pattern('tr', _DEPTH)}"
    if css_classes:
        class_pattern = f"(?:{'|'.join(css_classes)})"
        class_value = (
            rf"""(?:["'](?:[^"']*?\s)?{class_pattern}[\s"']|{class_pattern}[\s>])"""
        )
        start_pattern = (
            f"<(?={_attribute_prefix_pattern('tr', 'class', _DEPTH)}{class_value})"
        )
    content_pattern = _content_until_tag_pattern("tr|table", _SAME_DEPTH)
    return regexp_extract_all(
        html, lit(f"{start_pattern}{_REST_OF_TAG}(?=({content_pattern}))"), 2
    )


def cells(row: Column) -> Column:
    """Extract the inner HTML of each top-level ``td`` in a row, including any nested tables."""
    nested_table_pattern = (
        f"<{_tag_name_pattern('table', '(?<inner>:[0-9]++)')}"
        + _content_until_tag_pattern("table", r"\k<inner>")
    )
    skip_pattern = rf"\G(?:[^<]++|{nested_table_pattern}|<(?!{_tag_name_pattern('td', '(?::[0-9]++)?+')}))*+"
    cell_pattern = f"<{_tag_name_pattern('td', _DEPTH)}{_REST_OF_TAG}({_content_until_tag_pattern('td|th', _SAME_DEPTH)})"
    return regexp_extract_all(row, lit(skip_pattern + cell_pattern), 3)


def has_link(html: Column) -> Column:
    """Return whether the HTML contains an ``a`` element with an ``href``."""
    return coalesce(
        html.rlike(f"<{_attribute_prefix_pattern('a', 'href')}"), lit(False)
    )


def link_target(html: Column) -> Column:
    """Extract the ``href`` of the first link."""
    href_value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return decode_entities(
        regexp_extract(
            html, f"<{_attribute_prefix_pattern('a', 'href')}{href_value}", 1
        )
    )


def extract_link_content(html: Column) -> Column:
    """Extract the inner HTML of the first link."""
    start_pattern = f"<(?={_attribute_prefix_pattern('a', 'href')}){_REST_OF_TAG}"
    return regexp_extract(
        html, f"{start_pattern}({_content_until_tag_pattern('a')})", 1
    )


def text(html: Column) -> Column:
    """Extract plain text by stripping tags and then decoding entities."""
    return decode_entities(regexp_replace(html, _ANY_TAG, ""))


def decode_entities(escaped: Column) -> Column:
    """Decode named and numeric entities in one pass. Unknown names are left unchanged."""

    def decode(value: Column) -> Column:
        pieces = transform(split(value, "(?=&)"), _decode_leading_entity)
        return when(value.contains("&"), array_join(pieces, "")).otherwise(value)

    return let(escaped, decode)


def _decode_leading_entity(piece: Column) -> Column:
    def decode(entity: Column) -> Column:
        named_character = try_element_at(
            from_json(lit(_NAMED_ENTITIES), "map<string,string>"), entity
        )
        character = when(
            entity.startswith("#"), _decode_numeric_entity(entity)
        ).otherwise(named_character)
        return coalesce(concat(character, substr(piece, length(entity) + 2)), piece)

    decoded = let(regexp_extract(piece, _ENTITY, 1), decode)
    return when(piece.startswith("&"), decoded).otherwise(piece)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity such as ``#233;`` or ``#xE9;``. Invalid code points become U+FFFD."""

    def to_character(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        return (
            when(
                code_point.between(128, 159),
                substr(lit(_WINDOWS_ENTITIES), code_point - 127, lit(1)),
            )
            .when(is_valid, format_string("%c", code_point))
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )

    hexadecimal = conv(
        regexp_extract(entity, r"\A#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1), 16, 10
    )
    decimal = regexp_extract(entity, r"\A#0*([0-9]{1,7});?\z", 1)
    return let(coalesce(hexadecimal, decimal).try_cast("int"), to_character)
