"""A hierarchical Pitman-Yor model of how words are spelled.

Every context of up to three letters is a restaurant whose customers are the letters that follow
it. Letters sit at tables, and each table is a customer of the restaurant of the next shorter
context, so that rare contexts borrow from the parent that they share. Gibbs sweeps seat all
letters anew, and predictions are averaged over the sweeps after the first ones.

Letters are bytes in 64 classes, so that all contexts together have at most 2**24 cells, however
large the corpus: the 62 commonest bytes, one class for all others, and the end of a word.
"""

from dataclasses import dataclass

import numpy as np

CLASSES, DEPTH = 64, 3
END, OTHER = 0, 63
DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS, WARM_UP = 12, 4


def letter_classes(byte_counts: np.ndarray) -> np.ndarray:
    """The class of each of the 256 byte values, the commonest 62 having one of their own."""
    classes = np.full(256, OTHER, np.int64)
    classes[np.argsort(-byte_counts, kind="stable")[: OTHER - 1]] = np.arange(1, OTHER)
    return classes


def spell(words: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells (context, letter) of all letters and ends, whose word each is, and which are rare bytes."""
    lengths = np.array([len(word) + 1 for word in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = np.zeros(len(owner), np.int64)
    ends = np.cumsum(lengths) - 1
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    letters[inside] = classes[np.frombuffer(b"".join(words), np.uint8)]
    place = np.arange(len(owner)) - np.repeat(ends - lengths + 1, lengths)
    cells = letters.copy()
    for back in range(1, DEPTH + 1):
        before = np.roll(letters, back)
        before[place < back] = END
        cells += before * CLASSES**back
    return cells, owner, letters == OTHER


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random) -> np.ndarray:
    """Tables of each dish after its customers came in one by one.

    new_table: the weight of opening a table against the others, strength and tables included.
    Customers beyond the 64th come in groups that double, each with the chance at its middle.
    """
    tables = np.minimum(customers, 1)
    seated, step = 1, 1
    while np.any(left := customers > seated):
        group = np.minimum(customers[left] - seated, step)
        weight = new_table[left]
        chance = weight / (weight + seated + group / 2 - discount * tables[left])
        tables[left] += random.binomial(group, np.clip(chance, 0, 1))
        seated += step
        step = 1 if seated < 64 else seated
    return tables


@dataclass
class SpellingModel:
    """Averaged predictions: a row of letter probabilities for each context, by context number."""

    row_of: np.ndarray
    rows: np.ndarray
    classes: np.ndarray

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word's letters and end."""
        if not words:
            return np.empty(0)
        cells, owner, rare = spell(words, self.classes)
        chance = self.rows[self.row_of[cells // CLASSES], cells % CLASSES].astype(float)
        chance[rare] /= max(1, int(np.sum(self.classes == OTHER)))
        return np.bincount(owner, np.log10(chance), len(words))


def fit_spelling(cells: np.ndarray, counts: np.ndarray, classes: np.ndarray, seed: int = 0) -> SpellingModel:
    """Seat the letters counted in each cell; cells are distinct."""
    random = np.random.default_rng(seed)
    levels = [(cells, None)]
    for depth in range(DEPTH, 0, -1):
        shorter, parent = np.unique(levels[-1][0] % CLASSES**depth, return_inverse=True)
        levels[-1] = (levels[-1][0], parent)
        levels.append((shorter, None))
    tables = [np.ones(len(own), np.int64) for own, _ in levels]
    contexts = np.unique(cells // CLASSES)
    total = np.zeros((len(contexts) + 1, CLASSES), np.float32)
    for sweep in range(SWEEPS):
        customers = [counts]
        for level, (own, parent) in enumerate(levels):
            above = _predict(levels, tables, customers_of(levels, tables, counts), level + 1)
            context, at = np.unique(own // CLASSES, return_inverse=True)
            open_tables = np.bincount(at, tables[level], len(context))
            weight = (STRENGTH + DISCOUNT * open_tables[at]) * above
            tables[level] = seat(customers[level], weight, DISCOUNT, random)
            if parent is not None:
                customers.append(np.bincount(parent, tables[level], len(levels[level + 1][0])).astype(np.int64))
        if sweep >= WARM_UP:
            total[:-1] += _table_of(levels, tables, customers, contexts)
            total[-1] += _table_of(levels[-1:], tables[-1:], customers[-1:], np.zeros(1, np.int64))[0]
    row_of = np.full(CLASSES**DEPTH, len(contexts), np.int32)
    row_of[contexts] = np.arange(len(contexts))
    return SpellingModel(row_of, (total / (SWEEPS - WARM_UP)).astype(np.float32), classes)


def customers_of(levels: list, tables: list, counts: np.ndarray) -> list[np.ndarray]:
    customers = [counts]
    for (_, parent), seated, (shorter, _) in zip(levels, tables, levels[1:]):
        customers.append(np.bincount(parent, seated, len(shorter)).astype(np.int64))
    return customers


def _predict(levels: list, tables: list, customers: list, level: int) -> np.ndarray:
    """Probability that the restaurants from `level` up give to each cell of the level below."""
    below = levels[level - 1]
    if level == len(levels):
        return np.full(len(below[0]), 1 / CLASSES)
    own = levels[level][0]
    above = _predict(levels, tables, customers, level + 1)
    _, at = np.unique(own // CLASSES, return_inverse=True)
    size, seated = np.bincount(at, customers[level]), np.bincount(at, tables[level])
    chance = (
        customers[level] - DISCOUNT * tables[level] + (STRENGTH + DISCOUNT * seated[at]) * above
    ) / (STRENGTH + size[at])
    return chance[below[1]]


def _table_of(levels: list, tables: list, customers: list, contexts: np.ndarray) -> np.ndarray:
    """Probabilities of all letters after each context, whether seen there or not."""
    chance = np.full((len(contexts), CLASSES), 1 / CLASSES, np.float32)
    for level in range(len(levels) - 1, -1, -1):
        depth = len(levels) - 1 - level
        own = levels[level][0]
        wanted = contexts % CLASSES**depth
        known, at = np.unique(own // CLASSES, return_inverse=True)
        size, seated = np.bincount(at, customers[level]), np.bincount(at, tables[level])
        dense = np.zeros((len(known), CLASSES), np.float32)
        dense[at, own % CLASSES] = (customers[level] - DISCOUNT * tables[level]) / (STRENGTH + size[at])
        passed_on = ((STRENGTH + DISCOUNT * seated) / (STRENGTH + size)).astype(np.float32)
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        found = known[place] == wanted
        mixed = dense[place] + passed_on[place][:, None] * chance
        chance = np.where(found[:, None], mixed, chance)
    return chance
