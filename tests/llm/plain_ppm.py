"""Byte-level reference implementation of textbook PPM with escape method C and exclusion."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

BOUNDARY = b"\xff"


class ReferencePPM:
    def __init__(self, texts: Iterable[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self._steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][byte] += 1

    def _steps(self, text: str) -> Iterator[tuple[bytes, int]]:
        data = BOUNDARY * self.order + text.encode() + BOUNDARY
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = len(counts) + sum(
                    n for sym, n in counts.items() if sym not in excluded
                )
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def log_probability(self, text: str) -> float:
        return sum(math.log10(self.probability(*step)) for step in self._steps(text))
