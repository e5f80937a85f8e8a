"""Runs equal those of a plain search of all periods; the transform is exact."""

import numpy as np
import pytest

from quoteflow.llm import number_transform as nt
from quoteflow.llm.periodic_runs import find_runs, periodic_runs


def _plain_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("size", [2, 8, 64, 512, 1024])
def test_correlation_is_exact(size):
    rng = np.random.default_rng(size)
    width = max(size // 4, 1)
    blocks, windows = (rng.integers(0, nt.MODULUS, (2, n)) for n in (width, size))
    got = np.rint(nt.correlate(blocks.astype(float), windows.astype(float))).astype(np.int64) % nt.MODULUS
    want = [[int(b @ w[i : i + width].astype(object)) % nt.MODULUS for i in range(size - width + 1)]
            for b, w in zip(blocks.astype(object), windows, strict=True)]
    assert got.tolist() == want


def test_runs_equal_those_of_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(600):
        words = rng.integers(0, rng.integers(1, 6), rng.integers(0, 170))
        if len(words) > 20 and rng.random() < 0.7:
            start = rng.integers(0, len(words) // 2)
            period = rng.integers(1, (len(words) - start) // 2)
            for i in range(start + period, rng.integers(start + period, len(words)) + 1):
                words[i] = words[i - period]
        min_length = int(rng.integers(2, 20))
        assert list(map(tuple, find_runs(words, min_length).tolist())) == _plain_runs(words, min_length)


def test_long_repeats_and_repeats_of_repeats():
    page = np.arange(3_000)
    assert find_runs(np.concatenate([[9_999], page, page, page[:7]])).tolist() == [[1, 6_007, 3_000]]
    assert find_runs(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]
    inner = np.concatenate([np.tile([1, 2], 8), [3]])
    assert len(find_runs(np.tile(inner, 3))) == 4


def test_documents_keep_the_first_period_of_each_run(spark):
    # Made-up texts: one that repeats a phrase, short and empty ones, and neighbours with equal words.
    rows = [
        (1, "go " + "on and " * 6 + "on stop", "x"), (2, None, "x"), (3, " \n", "x"), (4, "on and " * 3, "x"),
        (5, "on and " * 3, "x"), (None, "a\u00a0b " * 12, "x"), (1, "go", "x"), (7, "w" * 300_000, None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect()]
    assert got[:4] == [(1, 15, [(1, 13, 2)], "go on and stop"), (2, 0, [], ""), (3, 0, [], ""),
                       (4, 6, [], "on and on and on and")]
    assert got[4][2] == [] and got[5] == (None, 12, [(0, 12, 1)], "a\u00a0b") and got[6] == (1, 1, [], "go")
    assert got[7][1:3] == (1, [])
    assert periodic_runs(frame.limit(0)).collect() == []
