"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often each occurs. For every
coordinate each term draws gamma and uniform variates that depend on the term alone; they turn its
weight into a level and an arrival value, and the term with the least value is the sample. Two
texts have the same sample with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.llm.dart_minhash import mix

#: Samples of a fingerprint. The likeness of two texts is off by 0.04 at most in two cases of three.
COORDINATES = 128
#: Terms draw their variates from tables with this many rows, each table at a row of its own.
_ROWS = 1 << 11
#: Terms whose values are compared at once: their tables stay in the processor's cache.
_TERMS_AT_ONCE = 1_024
#: Places in a word after which a letter's factor repeats.
_FACTORS = 1 << 12


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a byte is white space, a number for each byte, and a factor for each place in a word."""
    spaces = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
    return spaces, mix(np.arange(1, 257, dtype=np.uint64)), mix(np.arange(257, 257 + _FACTORS, dtype=np.uint64)) | np.uint64(1)


def word_codes(text: str) -> np.ndarray:
    """A hash of each word: the sum of its bytes' numbers, each times the factor of its place."""
    spaces, numbers, factors = _letters()
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(spaces[letters])) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    inside = place + np.repeat(starts - ends + sizes, sizes)
    factor = factors[(place - np.repeat(ends - sizes, sizes)) & (_FACTORS - 1)]
    return np.add.reduceat(numbers[letters[inside]] * factor, ends - sizes)


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's word pairs and their counts. A single word is a term of its own."""
    words = word_codes(text)
    if len(words) > 1:
        words = mix(words[:-1]) ^ words[1:]
    return np.unique(mix(words), return_counts=True)


@functools.cache
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of r, of r * beta - r, of beta and of log c: r, c ~ Gamma(2, 1) and beta ~ U(0, 1)."""
    uniform = 1 - np.random.Generator(np.random.PCG64(0)).random((5, _ROWS, COORDINATES))
    r, beta = -np.log(uniform[0] * uniform[1]), 1 - uniform[2]
    log_c = np.log(-np.log(uniform[3] * uniform[4]))
    return tuple(table.astype(np.float32) for table in (r, r * beta - r, beta, log_c))


def samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A text's sample at each coordinate as a number from 1 to 65535; 0 if it has no terms.

    A sample's value depends on its term and level only, so equal values tell equal samples.
    """
    if not len(terms):
        return np.zeros(COORDINATES, np.uint16)
    r, at_one, beta, log_c = _variates()
    least = np.full(COORDINATES, np.inf, np.float32)
    values, others = np.empty((2, min(len(terms), _TERMS_AT_ONCE), COORDINATES), np.float32)
    for i in range(0, len(terms), _TERMS_AT_ONCE):
        some, weight = terms[i : i + _TERMS_AT_ONCE], weights[i : i + _TERMS_AT_ONCE]
        row = (some % np.uint64(_ROWS)).astype(np.intp)
        own = ((some >> np.uint64(32)) % np.uint64(_ROWS)).astype(np.intp)
        value = at_one.take(row, 0, values[: len(some)], "clip")
        heavy = np.flatnonzero(weight > 1)
        if len(heavy):
            at = row[heavy]
            level = np.floor(np.log(weight[heavy])[:, None].astype(np.float32) / r[at] + beta[at])
            value[heavy] -= r[at] * level
        value += log_c.take(own, 0, others[: len(some)], "clip")
        np.minimum(least, value.min(0), out=least)
    bits = least.view(np.uint32).astype(np.uint64)
    return (mix(bits) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, in hexadecimal; a null text counts as empty.

    Equal texts have equal fingerprints, whatever table they stand in. Case and the amount of
    ASCII white space between words make no difference.
    """

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [samples(*weighted_terms(text or "")).astype("<u2").tobytes().hex() for text in texts], dtype=object)

    return sign(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of samples that two fingerprints have in common: about the texts' similarity.

    Texts without words are wholly like each other and unlike all others. Null if either is null.
    """

    @F.pandas_udf("double")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        both = (left.notna() & right.notna()).to_numpy()
        found = np.full(len(left), np.nan)
        found[both] = (_table(left[both]) == _table(right[both])).mean(1)
        return pd.Series(found).astype(object).where(both, None).astype("Float64")

    return shared(left, right)


def _table(fingerprints: Sequence[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), "<u2").reshape(-1, COORDINATES)
