"""Detect and redact credentials using only Spark expressions, with no shuffle.

Known secret formats are matched by regex. Other secrets are detected by entropy: a window slides
over every long run of one character class, and the run is reported if the Shannon entropy of any
window reaches the threshold for that class and the run is not allowlisted.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from linernotes.functions.expressions import let, struct_of
from linernotes.llm.arrays import prefix_scan, prefix_sums, span, extract_substrings
from linernotes.llm.columns import sanitise_text

ENTROPY = "entropy"
PLACEHOLDER = "[SECRET]"

_SEGMENT_LENGTH = 512


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    ``value_group`` captures the secret value and must end the pattern. Values shorter than
    ``min_chars`` are ignored.
    """

    kind: str
    pattern: str
    min_chars: int
    value_group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding window size and entropy threshold in bits."""

    name: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        value_group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_chars=16),
)

CHARACTER_CLASSES = (
    CharacterClass("base16", string.hexdigits, window=20, min_entropy=3.0),
    CharacterClass(
        "base36", string.ascii_uppercase + string.digits, window=20, min_entropy=3.5
    ),
    CharacterClass(
        "base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=4.0,
    ),
)

# High-entropy strings that are not secrets. A candidate is skipped if it contains a match.
ALLOWLIST_PATTERNS = (
    # A UUID.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # A subresource integrity hash.
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i:example|placeholder|changeme|abcdefgh|0123456789)",
    # Words and numbers, as in paths and identifiers.
    r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]{2,}+|[A-Za-z]?\d++|[A-Za-z])(?![A-Za-z\d])|[+/_-])++$",
)


def find_secrets(
    text: Column,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return an array of ``(start, rule, end, value_start, kind, character_class, entropy)``.

    Positions are zero-based code point offsets, and the end is exclusive. The secret value runs
    from ``value_start`` to ``end``. Findings are sorted by start and then by ``rule``, the index
    into ``shapes`` followed by ``classes``. Findings from different rules may overlap. The
    allowlist applies only to entropy findings. Null or empty text has no findings; long text is
    scanned without truncation.
    """

    def scan(sanitised: Column) -> Column:
        pattern_findings = [
            _find_pattern_secrets(sanitised, pattern, rule_index)
            for rule_index, pattern in enumerate(shapes)
        ]
        entropy_findings = [
            _find_high_entropy_secrets(sanitised, character_class, allowed, rule_index)
            for rule_index, character_class in enumerate(classes, len(shapes))
        ]
        return sort_array(concat(*pattern_findings, *entropy_findings))

    return let(sanitise_text(text), scan)


def scan_secrets(documents: DataFrame, **rules: Sequence) -> DataFrame:
    """Add a ``secrets`` column with each row's findings, replacing it if it already exists.

    All rows are preserved, including duplicates. Empty input returns an empty DataFrame.
    """
    return documents.withColumn("secrets", find_secrets(col("text"), **rules))


def redact(text: Column, findings: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each secret in ``text`` with a placeholder, merging overlapping or adjacent spans."""

    def replace_spans(spans: Column, source: Column) -> Column:
        running_max_ends = prefix_scan(spans["end"], greatest)
        gaps = zip_with(
            running_max_ends, array_append(spans["start"], length(source)), span
        )
        retained_spans = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return array_join(extract_substrings(source, retained_spans), placeholder)

    return let(
        sort_array(
            transform(
                findings, lambda finding: span(finding["value_start"], finding["end"])
            )
        ),
        lambda spans: when(size(spans) == 0, text).otherwise(
            let(sanitise_text(text), lambda source: replace_spans(spans, source))
        ),
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``c * log2(c)`` over its character counts. Each step updates two counts and their two terms.
    The counts are bit-packed into a few longs, and the window is initialised with a padding symbol.
    Long candidates are processed in overlapping segments, short-circuiting once a window has a
    mass of 0, the minimum possible.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    mass_deltas = lit([current - previous for previous, current in pairwise(terms)])
    max_mass = lit(terms[window])
    # Each symbol's counter is addressed by its bit offset across all longs. Padding uses offset 0.
    bit_width = window.bit_length()
    counter_slots = [
        divmod(symbol, 63 // bit_width) for symbol in range(len(alphabet) + 1)
    ]
    bit_offsets = lit(
        [64 * word_index + bit_width * slot for word_index, slot in counter_slots]
    )
    initial_counts = lit([window] + [0] * counter_slots[-1][0]).cast("array<long>")

    # Shifting a long takes the distance modulo 64.
    def get_count(counts: Column, bit_offset: Column) -> Column:
        shifted = call_function(
            "shiftright", counts[shiftright(bit_offset, 6)], bit_offset
        )
        return shifted.bitwiseAND((1 << bit_width) - 1)

    def get_increment(word_index: Column, bit_offset: Column) -> Column:
        increment = call_function("shiftleft", lit(1).cast("long"), bit_offset)
        return when(shiftright(bit_offset, 6) == word_index, increment).otherwise(0)

    def move(state: Column, entering: Column, leaving: Column, whole: Column) -> Column:
        counts, mass = state["counts"], state["mass"]
        next_state = struct_of(
            counts=transform(
                counts,
                lambda word, i: word
                - get_increment(i, leaving)
                + get_increment(i, entering),
            ),
            mass=mass
            + mass_deltas[get_count(counts, entering)]
            - mass_deltas[get_count(counts, leaving) - 1],
            lowest=when(whole & (mass < state["lowest"]), mass).otherwise(
                state["lowest"]
            ),
        )
        return when(entering == leaving, state).otherwise(next_state)

    def find_min_mass(symbols: Column) -> Column:
        lagged_symbols = F.slice(
            concat(array_repeat(lit(0), window), symbols), 1, size(symbols)
        )
        return aggregate(
            zip_with(
                symbols, lagged_symbols, lambda new, old: struct_of(new=new, old=old)
            ),
            struct_of(counts=initial_counts, mass=max_mass, lowest=max_mass),
            lambda state, step: move(
                state, step["new"], step["old"], whole=step["old"] > 0
            ),
            lambda state: least(state["lowest"], state["mass"]),
        )

    def scan_segment(min_mass: Column, segment: Column) -> Column:
        characters = split(segment, "")
        symbols = transform(
            characters, lambda char: bit_offsets[position(char, lit(alphabet))]
        )
        return when(min_mass < 1e-9, min_mass).otherwise(
            least(min_mass, let(symbols, find_min_mass))
        )

    segment_pattern = lit(
        f"(?s)(?=(.{{{window},{_SEGMENT_LENGTH + window - 1}}})).{{1,{_SEGMENT_LENGTH}}}"
    )
    min_mass = aggregate(
        regexp_extract_all(candidate, segment_pattern), max_mass, scan_segment
    )
    return F.round(math.log2(window) - min_mass / window, 6)


def _find_pattern_secrets(
    text: Column, secret_pattern: SecretPattern, rule_index: int
) -> Column:
    def build_finding(match: Column) -> Column:
        value = regexp_extract(
            match["text"], secret_pattern.pattern, secret_pattern.value_group
        )
        return _finding_struct(match, rule_index, secret_pattern.kind, value)

    findings = transform(
        _find_regex_matches(text, secret_pattern.pattern), build_finding
    )
    return F.filter(
        findings,
        lambda finding: finding["end"] - finding["value_start"]
        >= secret_pattern.min_chars,
    )


def _find_high_entropy_secrets(
    text: Column,
    character_class: CharacterClass,
    allowed: Sequence[str],
    rule_index: int,
) -> Column:
    def build_finding(match: Column) -> Column:
        entropy = peak_entropy(
            match["text"], character_class.alphabet, character_class.window
        )
        return _finding_struct(
            match, rule_index, ENTROPY, match["text"], character_class.name, entropy
        )

    candidates = _find_regex_matches(
        text, f"[{re.escape(character_class.alphabet)}]{{{character_class.window},}}"
    )
    if allowed:
        allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed)
        candidates = F.filter(
            candidates, lambda match: ~match["text"].rlike(allowlist_regex)
        )
    findings = transform(candidates, build_finding)
    return F.filter(
        findings, lambda finding: finding["entropy"] >= character_class.min_entropy
    )


def _finding_struct(
    match: Column,
    rule_index: int,
    kind: str,
    value: Column,
    character_class: str | None = None,
    entropy: Column | None = None,
) -> Column:
    return struct_of(
        start=match["end"] - length(match["text"]),
        rule=lit(rule_index),
        end=match["end"],
        value_start=match["end"] - length(value),
        kind=lit(kind),
        character_class=lit(character_class).cast("string"),
        entropy=lit(entropy).cast("double"),
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return ``(text, end)`` for each leftmost, non-overlapping match.

    End offsets are the cumulative lengths of the matches and the gaps before them.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(prefix_sums(lengths), 2, size(matches))
        ends = when(size(matches) > 0, ends).otherwise(array())
        return zip_with(
            matches, ends, lambda match, end: struct_of(text=match, end=end)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
