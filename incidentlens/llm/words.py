"""Words of whole texts as numbers, for steps that work on arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 3_000_000


def raw_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8; ``lower`` changes A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


@dataclass
class WordBlock:
    """Some consecutive texts: ``ids`` numbers their words into ``vocabulary``, ``lengths`` counts them by text."""

    first: int
    ids: np.ndarray
    lengths: np.ndarray
    vocabulary: list[bytes]

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)


def word_blocks(texts: Sequence[str | None], lower: bool = True, chars: int = BLOCK_CHARS) -> Iterator[WordBlock]:
    """Whole texts in blocks of about ``chars`` characters, so that memory depends on the block and its longest text."""
    start = 0
    while start < len(texts):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        parts, taken, at = [], 0, start
        while at < len(texts) and (taken < chars or at == start):
            words = raw_words(texts[at], lower)
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            taken += len(texts[at] or "")
            at += 1
        yield WordBlock(start, np.concatenate(parts), np.array([len(p) for p in parts], np.int64), list(numbers))
        start = at
