"""Scores of words from their letters, computed once per distinct word and worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

CACHED_WORDS = 400_000


class WordScores:
    """Rows of scores for the lower-case words of texts; `score` gives them for new words."""

    def __init__(self, score: Callable[[list[str]], np.ndarray]):
        self.score = score
        self.numbers: dict[str, int] = {}
        self.rows = score([])

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text a matrix with one row per word; null texts have no words."""
        words = [(text or "").lower().split() for text in texts]
        if len(self.numbers) > CACHED_WORDS:
            self.numbers.clear()
            self.rows = self.score([])
        if new := [word for word in set().union(*words) if word not in self.numbers]:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.rows = np.concatenate([self.rows, self.score(new)])
        number = self.numbers.__getitem__
        return [self.rows[np.fromiter(map(number, w), np.int64, len(w))] for w in words]


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters with a space before, between and after the words, and each one's word."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return codes, np.cumsum(codes == ord(" ")) - 1
