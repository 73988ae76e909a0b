"""Single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(value: str) -> bool:
    doubled = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(_digits(value)))
    )
    return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def jaccard_clusters(
    texts: dict[int, str | None], width: int = 5, threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and link count by comparing all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, shingle_count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(
            dict.fromkeys(itertools.combinations(doc_ids, 2), shingle_count)
        )
    link_counts = Counter()
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), overlap in overlaps.items():
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            link_counts.update((a, b))
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {doc_id: (find_root(doc_id), link_counts[doc_id]) for doc_id in texts}


def source_targets(
    sizes: dict[str | None, int], weight_cycle=(5, 2, 1), max_copies: int = 3
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle(weight_cycle)))
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            del weights[source]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def character_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def kneser_ney_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the cross-entropy of `text` in bits per character, using the standard Kneser-Ney recursion."""
    counts = {
        order: Counter(
            ngram
            for sample in training_texts
            for ngram in character_ngrams(sample, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return estimate_probability(ngram[1:])
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * estimate_probability(ngram[1:])
        ) / sum(successor_counts)

    ngrams = character_ngrams(text, order)
    return -sum(math.log2(estimate_probability(ngram)) for ngram in ngrams) / len(
        ngrams
    )
