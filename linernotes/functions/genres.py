"""Parse free-text genre descriptions into normalised tags with career phases.

``Doom/Death Metal (early); Hard Rock (later)`` is split into clauses, each with a phase. The
clauses are rewritten so that every genre is a single token, and the tokens become the tags
(doom, early), (death, early) and (hard-rock, later). All steps are row-level expressions, so
tagging needs no shuffle and works the same in batch and streaming.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from linernotes.functions.text import strip

PHASES = ("early", "mid", "later")

# Patterns for the delimiters and phase annotations in a description.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_COMMA_OUTSIDE_PARENTHESES = rf",(?![^(]*\)(?!{_WORD_CHARACTER}))"
_PHASE_NOTE = r"(?d) \((.+)\)$"
_PHASE_SEPARATOR = r"[,/\\]"


@dataclass(frozen=True)
class RewriteRule:
    """Replace every ``old`` with ``new``, even inside words. ``regex`` enables Java regexes."""

    old: str
    new: str
    regex: bool = False

    def apply(self, text: Column) -> Column:
        if self.regex:
            return regexp_replace(text, f"(?U){self.old}", self.new)
        return replace(text, lit(self.old), lit(self.new))


def build_hyphenation_rules(*phrases: str) -> tuple[RewriteRule, ...]:
    """Build rules that replace the spaces in each phrase with hyphens."""
    return tuple(RewriteRule(phrase, phrase.replace(" ", "-")) for phrase in phrases)


@dataclass(frozen=True)
class GenreRules:
    """Genre normalisation rules. Use ``dataclasses.replace(DEFAULT_RULES, ...)`` to extend them.

    ``repairs`` clean a description before it is split into clauses and ``rewrites`` apply to each
    clause, both in order. ``aliases`` map whole tokens to canonical names, and ``filler`` lists
    the stop words to drop.
    """

    repairs: tuple[RewriteRule, ...]
    rewrites: tuple[RewriteRule, ...]
    aliases: Mapping[str, str]
    filler: tuple[str, ...]


# The catalogue's established vocabulary. Stored tags depend on every value here, including the
# spellings "a-cappela", "psychedellic" and "atmoshpheric".
DEFAULT_RULES = GenreRules(
    repairs=(
        RewriteRule("\N{ZERO WIDTH SPACE}", ""),
        RewriteRule("\N{CYRILLIC SMALL LETTER ES}", "c"),
        RewriteRule(rf"({_WORD_CHARACTER})\(", "$1 (", regex=True),
        RewriteRule(r"\)/? ", "); ", regex=True),
        RewriteRule(" - ", " "),
    ),
    rewrites=(
        RewriteRule(" '?n'? ", "'n'", regex=True),
        *build_hyphenation_rules("nu ", "new ", "hard ", "free ", "post "),
        RewriteRule("jazzy", "jazz"),
        *build_hyphenation_rules("pop rock", "trip hop", "cloud rap"),
        RewriteRule("a cappella", "a-cappela"),
        *build_hyphenation_rules(
            "bossa nova",
            "spoken word",
            "film score",
            "world music",
            "middle eastern",
            "ethnic music",
            "game music",
            "drum and bass",
            "psychedellic rock",
            "power electronics",
            "neue deutsche härte",
        ),
        RewriteRule("deathgrind", "death grind"),
        RewriteRule(r"(?<!\S)(\S+)core", "$1 hardcore", regex=True),
        RewriteRule("hard hardcore", "hardcore"),
        RewriteRule(r"(?<!\S)(\S+)'n'roll", "$1 rock'n'roll", regex=True),
    ),
    aliases={
        "post": "post-metal",
        "hard": "hard-rock",
        "soft": "soft-rock",
        "electronics": "power-electronics",
        "atmoshpheric": "atmospheric",
        "world": "world-music",
    },
    filler=("metal", "elements", "influences", "music"),
)

_CONJUNCTIONS = (RewriteRule(" with ", "/"), RewriteRule(" and ", "/"))


def parse_genre_clauses(
    description: Column, rules: GenreRules = DEFAULT_RULES
) -> Column:
    """Parse a description into distinct ``struct<clause, phase_name>`` values.

    A trailing annotation such as ``(early, later)`` applies only to its own clause and produces
    one value per phase. Any other annotation, such as a year, produces a null phase.
    """
    fragments = transform(
        split(description, _COMMA_OUTSIDE_PARENTHESES),
        lambda fragment: _apply_rewrites(rules.repairs, lower(fragment)),
    )
    raw_clauses = split(array_join(fragments, ";"), ";")
    return array_distinct(flatten(transform(raw_clauses, _expand_clause_phases)))


def rewrite_clause(clause: Column, rules: GenreRules = DEFAULT_RULES) -> Column:
    """Hyphenate multi-word names and expand fusion genres such as grindcore into parent genres."""
    return _apply_rewrites(rules.rewrites, clause)


def extract_clause_genres(clause: Column, rules: GenreRules = DEFAULT_RULES) -> Column:
    """Extract the distinct genre names from a lowercase clause."""

    def canonicalise(token: Column) -> Column:
        name = when(token.endswith("-"), concat(token, lit("metal")))
        for alias, genre in rules.aliases.items():
            name = name.when(token == alias, genre)
        return name.otherwise(token)

    tokens = split(
        _apply_rewrites(_CONJUNCTIONS, rewrite_clause(clause, rules)), "[/ ]"
    )
    names = transform(transform(tokens, strip), canonicalise)
    return array_except(names, lit(["", *rules.filler]))


def parse_genre_tags(description: Column, rules: GenreRules = DEFAULT_RULES) -> Column:
    """Parse a description into distinct ``struct<genre_name, phase_name>`` tags."""

    def build_tags(clause: Column) -> Column:
        phase = clause["phase_name"].alias("phase_name")
        names = extract_clause_genres(clause["clause"], rules)
        return transform(names, lambda name: struct(name.alias("genre_name"), phase))

    return array_distinct(
        flatten(transform(parse_genre_clauses(description, rules), build_tags))
    )


def _expand_clause_phases(piece: Column) -> Column:
    labels = transform(
        split(regexp_extract(piece, _PHASE_NOTE, 1), _PHASE_SEPARATOR), strip
    )
    phases = array_distinct(
        transform(labels, lambda label: when(label.isin(*PHASES), label))
    )
    clause = strip(regexp_replace(piece, _PHASE_NOTE, "")).alias("clause")
    return transform(phases, lambda phase: struct(clause, phase.alias("phase_name")))


def _apply_rewrites(rewrites: Iterable[RewriteRule], text: Column) -> Column:
    for rewrite in rewrites:
        text = rewrite.apply(text)
    return text
