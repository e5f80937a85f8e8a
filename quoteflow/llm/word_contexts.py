"""Restaurants of a hierarchical Pitman-Yor model for the word that stands before another.

Each preceding word has a restaurant whose customers are the words that follow it. They sit at
tables, and each table is a customer of the corpus's restaurant, which all words share. Gibbs sweeps
seat all customers anew, and the tables are averaged over the sweeps after the first ones.

Words stand in 1,024 classes, so that all restaurants together have at most 2**20 cells, however
large the corpus: the commonest words have a class of their own, all others share one with words
that end alike. Within its class a word keeps the share that it has in the corpus's restaurant.
"""

import zlib
from collections.abc import Iterable

import numpy as np

from quoteflow.llm.pitman_yor import seat

CLASSES, OWN_CLASSES = 1024, 768
#: The column of words that no trained text has.
NEW_WORD = CLASSES
DISCOUNT, STRENGTH = 0.75, 10.0
SWEEPS, WARM_UP = 8, 3
_SHARED = CLASSES - OWN_CLASSES


class WordClasses(dict):
    """The class of every word, made from the commonest words."""

    def __init__(self, common: Iterable[bytes] = ()):
        super().__init__((word, number) for number, word in enumerate(common))

    def __missing__(self, word: bytes) -> int:
        return OWN_CLASSES + zlib.crc32(word[-2:]) % _SHARED

    def __reduce__(self):
        return WordClasses, (list(self),)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, words)), np.int64)


class WordContexts:
    """Seats the customers counted in each cell: the class before, times 1,024, plus the own class."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.before, self.own = cells // CLASSES, cells % CLASSES
        self.counts, self.tables = counts, np.zeros(len(cells))
        tables = np.ones(len(cells), np.int64)
        for sweep in range(SWEEPS):
            sent = np.bincount(self.own, tables, CLASSES)
            opened = np.bincount(self.before, tables, CLASSES)
            shared = sent / max(1, sent.sum())
            weight = (STRENGTH + DISCOUNT * opened[self.before]) * shared[self.own]
            tables = seat(counts, weight, DISCOUNT, random)
            if sweep >= WARM_UP:
                self.tables += tables / (SWEEPS - WARM_UP)

    def sent_up(self) -> np.ndarray:
        """Of each class's words, the part that opened a table and so came to the corpus's restaurant."""
        counts = np.bincount(self.own, self.counts, CLASSES)
        return np.bincount(self.own, self.tables, CLASSES) / np.maximum(counts, 1)

    def factors(self, shared: np.ndarray) -> np.ndarray:
        """By class before and own class, how much likelier words are there than in the whole corpus.

        shared: each class's probability in the corpus's restaurant. The last column is for new words.
        """
        size = STRENGTH + np.bincount(self.before, self.counts, CLASSES)
        opened = STRENGTH + DISCOUNT * np.bincount(self.before, self.tables, CLASSES)
        made = np.repeat((opened / size)[:, None], CLASSES + 1, 1)
        seated = (self.counts - DISCOUNT * self.tables) / np.maximum(shared[self.own], 1e-300)
        made[self.before, self.own] += seated / size[self.before]
        return made.astype(np.float32)
