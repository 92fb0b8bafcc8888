"""Synthetic near-duplicate generators and a brute-force, all-pairs reference for grouping."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

from tests.llm.corpus import ascii_lower, sort_rows, random_text, split_words


def shingles(text: str | None, size: int = 5) -> frozenset[str]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(" ".join(words[start : start + size]) for start in starts)


def reference_groups(rows, similarity) -> list[tuple]:
    doc_sets = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    numerator, denominator = similarity.ratio.as_integer_ratio()
    groups = defaultdict(set, {doc_id: {doc_id} for doc_id, _ in doc_sets})
    for (id_a, a), (id_b, b) in combinations(
        (row for row in doc_sets if row[0] is not None), 2
    ):
        overlap = len(a & b) if id_b not in groups[id_a] else 0
        if overlap and overlap * denominator >= numerator * (len(a) + len(b) - overlap):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(tokens), min(groups[doc_id])) for doc_id, tokens in doc_sets
    )


def generate_near_duplicates(rng: Random) -> list[tuple]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    texts = [
        random_text(rng, size, vocabulary=300).split()
        for size in (3, 9, 20, 35, 70, 70, 140)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(3)] = random_text(
                rng, rng.randrange(3), 5
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(-100, 900), len(texts)), map(" ".join, texts)))


def generate_templated_documents(
    rng: Random, count: int, slots=16, wordings=4, words=8
) -> list[tuple]:
    """Generate documents by filling each slot of a shared template with a random variant."""
    template = [
        [random_text(rng, words) for _ in range(wordings)] for _ in range(slots)
    ]
    return [(doc_id, " ".join(map(rng.choice, template))) for doc_id in range(count)]
