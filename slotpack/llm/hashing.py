"""Words and word windows as 64-bit numbers, computed inside tasks with numpy.

``bytes.split`` separates exactly at the six space characters of
``common.SPACES``, and ``bytes.lower`` changes only A-Z.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: A task remembers the numbers of this many words and then starts afresh.
REMEMBERED = 1_000_000


class WordNumbers(dict):
    """The number of each word, remembered while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.number(word)
        return value

    def number(self, word: bytes) -> int:
        return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case; none for NULL."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def numbers_of(words: list[bytes], known: WordNumbers) -> np.ndarray:
    """One unsigned 64-bit number per word."""
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(numbers: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text gives one for the whole."""
    width = min(width, len(numbers))
    if not width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + numbers[i:len(numbers) - width + 1 + i] + np.uint64(0x9E3779B97F4A7C15))
    return out
