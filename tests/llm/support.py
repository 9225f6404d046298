"""Synthetic corpora and brute-force reference implementations shared by the operator tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Edge cases for tokenization, hashing and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 !!!",
    "  two  spaces   and\ttabs \n",
    "nul\x00inside",
    "naïve café ÉÈ İstanbul straße",
    "no break em　wide \u0085 next",
    "日本語のテキスト、句読点。",
    "🎸 𝔪𝔢𝔱𝔞𝔩 é",
]


def generate_words(
    seed, count, syllables=("ka", "lo", "mi", "ne", "ru", "sta", "ve", "zo")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count, **options):
    return " ".join(generate_words(seed, count, **options))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted(df):
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def brute_force_components(count, is_linked):
    """Return ``(degree, smallest node in its connected component)`` per node, comparing all pairs."""
    adjacency = [
        [j for j in range(count) if j != i and is_linked(i, j)] for i in range(count)
    ]
    component_ids = [None] * count
    for root in range(count):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = root
                stack += adjacency[node]
    return [(len(adjacency[node]), component_ids[node]) for node in range(count)]
