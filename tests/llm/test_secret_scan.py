"""Tests for secret scanning against Python regexes and brute-force sliding-window entropy.

Every credential here is made up for the test.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from linernotes.llm.queries import secret_report
from linernotes.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redact,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tests.support.frames import get_formatted_plan

RANDOM_KEY = "q7Zp2Lx9VbT4mKs8Wd1RfY6hNc3J"
ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
KNOWN = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = (
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    "0123abcd",
    "AKIA",
    "QW12ER34",
    "🎸",
    "é",
)


def expected_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(KNOWN.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def collect_secrets(spark, texts, **rules):
    return [
        row.secrets
        for row in collect_sorted(scan_secrets(documents(spark, texts), **rules))
    ]


def test_known_secret_patterns_match_python_regex(spark):
    random_texts = [
        generate_text(seed, 40, syllables=FRAGMENTS).replace(" ", "")
        for seed in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, "token=secret: abcdefghijklmnop", *random_texts]
    findings = collect_secrets(spark, texts, classes=())
    assert [
        [(finding.kind, finding.start, finding.end) for finding in row]
        for row in findings
    ] == [expected_spans(text) for text in texts]
    assert {finding.kind for row in findings for finding in row} == set(KNOWN)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(2), characters.window
    alphabets = (characters.alphabet[: rng.randint(1, 70)] for _ in range(200))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(width, 90)))
        for alphabet in alphabets
    ]
    peaks = [
        max(entropy(t[i : i + width]) for i in range(len(t) - width + 1)) for t in texts
    ]
    findings = collect_secrets(
        spark, texts, shapes=(), classes=[characters], allowed=()
    )
    assert [[finding.entropy for finding in row] for row in findings] == [
        (
            [pytest.approx(peak, abs=1e-6)]
            if round(peak, 6) >= characters.min_entropy
            else []
        )
        for peak in peaks
    ]
    assert 0 < sum(map(len, findings)) < len(texts)


@pytest.mark.parametrize(
    "symbols, width", [(1, 1), (2, 7), (30, 31), (94, 32), (200, 127)]
)
def test_packed_counters_do_not_overflow(spark, symbols, width):
    rng = random.Random(5)
    alphabet = "".join(map(chr, range(0x100, 0x100 + symbols)))
    texts = [char * 2 * width for char in alphabet]
    for _ in range(20):
        char_runs = (
            rng.choice(alphabet) * rng.randint(1, 2 * width) for _ in range(20)
        )
        texts.append("".join(char_runs) + alphabet[-1] * width)
    peaks = [
        max(entropy(t[i : i + width]) for i in range(len(t) - width + 1)) for t in texts
    ]
    entropy_df = documents(spark, texts).select(
        "doc_id", peak_entropy(col("text"), alphabet, width)
    )
    assert [row[1] for row in collect_sorted(entropy_df)] == pytest.approx(
        peaks, abs=1e-6
    )


def test_detects_key_inside_low_entropy_padding(spark):
    [[finding]] = collect_secrets(spark, [f"é {'x' * 500}{RANDOM_KEY}{'x' * 500}"])
    assert (finding.kind, finding.character_class, finding.start) == (
        "entropy",
        "base64",
        2,
    )


def test_allowlist_suppresses_only_entropy_findings(spark):
    allowlisted = [
        "3f9a1c7e-5b2d-48e6-a0c4-71d8b6f25e93",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "docs/v2/quick-brown-fox/JumpsOverLazyDog",
    ]
    assert collect_secrets(spark, allowlisted) == [[]] * len(allowlisted)
    assert all(collect_secrets(spark, allowlisted[1:], allowed=()))
    assert [
        finding.kind for finding in collect_secrets(spark, ["password=changeme1234"])[0]
    ] == ["assign"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        RANDOM_KEY: "[SECRET]",
        f'🎸 token = "0123456789abcdef0123.x" é {RANDOM_KEY}!': '🎸 token = "[SECRET]" é [SECRET]!',
        "é deadbeefdeadbeef " * 20_000: "é [SECRET] " * 20_000,
    }
    text = col("text")
    redacted_df = documents(spark, expected).withColumn(
        "text", redact(text, find_secrets(text))
    )
    assert [row.text for row in collect_sorted(redacted_df)] == list(expected.values())


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, RANDOM_KEY, "old")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    assert [len(row.secrets) for row in scan_secrets(df).collect()] == [1, 1]
    assert scan_secrets(df.limit(0)).count() == 0


def test_scans_sample_corpus_without_python_udfs_or_shuffles(
    spark, corpus_dir, corpus_texts
):
    report_df = secret_report(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_formatted_plan(report_df))
    for row, text in zip(collect_sorted(report_df), corpus_texts, strict=True):
        spans = expected_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in KNOWN
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_long_candidates_report_peak_entropy_across_all_windows(spark):
    alphabet = CHARACTER_CLASSES[-1].alphabet
    offsets = range(480, 520)
    texts = [
        f"{'q' * offset}{RANDOM_KEY[:24]}{'q' * suffix_len}"
        for offset in offsets
        for suffix_len in (0, 600)
    ]
    texts.append("".join(random.Random(3).choices(alphabet, k=1_000_000)))
    findings = collect_secrets(
        spark, texts, shapes=(), classes=CHARACTER_CLASSES[-1:], allowed=()
    )
    assert [
        [(finding.end, finding.entropy) for finding in row] for row in findings
    ] == [[(len(text), pytest.approx(math.log2(24), abs=1e-6))] for text in texts]
