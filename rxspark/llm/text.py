"""Words of a text as bytes, cut at blank, tab, newline, vertical tab, form feed and carriage return."""

from __future__ import annotations

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of `text` (null: none); other Unicode spaces are part of words."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))
