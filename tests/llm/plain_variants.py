"""Pure-Python reference implementation of spelling variant grouping."""

import re
from collections import Counter


def tokenize(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens]


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def by_all_pairs(words):
    return {
        word: [other for other in words if is_one_edit_apart(word, other)]
        for word in words
    }


def by_every_edit(words):
    letters = ["", *set("".join(words))]

    def generate_edits(word):
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        return {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } - {word}

    return {word: generate_edits(word) & words.keys() for word in words}


def expected_spelling_groups(
    tokens, min_length=7, min_count=2, ratio=10, neighbours=by_all_pairs
):
    counts = Counter(word for word in tokens if word and len(word) >= min_length)
    counts = {word: count for word, count in counts.items() if count >= min_count}
    adjacency, parents = neighbours(counts), {}
    for word, candidates in adjacency.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if counts.get(best, 0) >= ratio * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            count,
            len(adjacency[word]),
            counts.get(parents[word]),
        )
        for word, count in counts.items()
    ]
