"""Tests for parsing genre descriptions into tags. ``name@phase`` denotes a tag with a phase."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linernotes.functions.genres import (
    DEFAULT_RULES,
    PHASES,
    parse_genre_tags,
    build_hyphenation_rules,
)

# The descriptions are synthetic, with deliberate typos and homoglyphs.
CASES = {
    "Death Metal": "death",
    "Melodic Death/Black Metal": "melodic death black",
    "Thrash Metal (early); Groove Metal (later)": "thrash@early groove@later",
    "Thrash Metal (early) Power Metal (later)": "thrash@early power@later",
    "Doom Metal (early, later), Ambient (mid)": "doom@early doom@later ambient@mid",
    "Black Metal(early/mid)": "black@early black@mid",
    "Black Metal (EARLY\\ later)": "black@early black@later",
    "Heavy Metal (1990)": "heavy",
    "Speed Metal (early/demos)": "speed@early speed",
    "Folk Metal, Black Metal (early); Doom Metal (later)": "folk black@early doom@later",
    "Thrash Metal (early)/ Heavy Metal (later)": "thrash@early heavy@later",
    "Thrash Metal (early)/Heavy Metal (later)": "thrash",
    "Grindcore": "grind hardcore",
    "Hardcore": "hardcore",
    "Metalcore": "hardcore",
    "Post-Hardcore": "post-hardcore",
    "Deathcore/Grindcore": "deathcore grind hardcore",
    "Deathgrind": "death grind",
    "Death 'n' Roll": "death rock'n'roll",
    "Rock n Roll": "rock rock'n'roll",
    "Hard Rock with Middle Eastern influences": "hard-rock middle-eastern",
    "Drum and Bass and Jazzy elements": "drum-and-bass jazz",
    "Post-/Sludge Metal": "post-metal sludge",
    "Post Black Metal": "post-black",
    "Soft Rock": "soft-rock rock",
    "Hard/World/Electronics/Post": "hard-rock world-music power-electronics post-metal",
    "Atmoshpheric Black - Metal": "atmospheric black",
    "RA\u0421\u200b": "rac",
    "A Cappella, Neue Deutsche Härte": "a-cappela neue-deutsche-härte",
    "Forró(early)": "forró@early",
    "\u00a0Doom\t/Drone\n": "doom drone",
    "Metal": "",
    "": "",
    None: "",
}

FRAGMENTS = [
    "metal",
    "post",
    "core",
    "-",
    " ",
    "/",
    ",",
    ";",
    "(",
    ")",
    " (mid)",
    " with ",
    " n ",
]


def tag_descriptions(spark, descriptions, rules=DEFAULT_RULES):
    df = spark.createDataFrame([(text,) for text in descriptions], "genre string")
    tagged_df = df.withColumn("tags", parse_genre_tags(col("genre"), rules))
    return {text: tags or [] for text, tags in tagged_df.collect()}


@pytest.fixture(scope="module")
def tagged_cases(spark):
    return tag_descriptions(spark, CASES)


@pytest.mark.parametrize("description", CASES)
def test_description_parses_to_expected_tags(tagged_cases, description):
    formatted_tags = ["@".join(filter(None, tag)) for tag in tagged_cases[description]]
    assert sorted(formatted_tags) == sorted(CASES[description].split())


@settings(max_examples=3, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=2).map("".join), min_size=100
    )
)
def test_tags_are_distinct_single_words(spark, descriptions):
    for tags in tag_descriptions(spark, descriptions).values():
        assert len(set(tags)) == len(tags)
        for name, phase in tags:
            assert name not in ("", *DEFAULT_RULES.filler)
            assert not set(name) & set(" /;")
            assert phase in (None, *PHASES)


def test_supports_custom_rewrites_and_aliases(spark):
    rules = replace(
        DEFAULT_RULES,
        rewrites=(*build_hyphenation_rules("dungeon synth"), *DEFAULT_RULES.rewrites),
        aliases={**DEFAULT_RULES.aliases, "trash": "thrash"},
    )
    [tags] = tag_descriptions(spark, ["Trash Metal/Dungeon Synth"], rules).values()
    assert [name for name, _ in tags] == ["thrash", "dungeon-synth"]


def test_long_description_is_parsed_without_truncation(spark):
    [tags] = tag_descriptions(spark, ["x" * 200_000 + " Doom (later)"]).values()
    assert tuple(tags[-1]) == ("doom", "later")
