"""Fingerprints agree as often as the texts' weighted terms do."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm import weighted_sampling as ws


def _similarity(a: dict, b: dict) -> float:
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)


def test_samples_agree_as_often_as_the_generalised_jaccard_similarity():
    rng = np.random.default_rng(1)
    gaps = []
    for _ in range(150):
        terms = rng.integers(1, 1 << 63, 60).astype(np.uint64)
        sides = []
        for _ in range(2):
            weights = rng.integers(0, 9, len(terms)) * (rng.random(len(terms)) < 0.8)
            sides.append(dict(zip(terms[weights > 0].tolist(), weights[weights > 0].tolist())))
        signed = [ws.samples(np.array(list(s), np.uint64), np.array(list(s.values()))) for s in sides]
        gaps.append((signed[0] == signed[1]).mean() - _similarity(*sides))
    assert abs(np.mean(gaps)) < 0.012
    assert np.std(gaps) < 0.06


def test_terms_are_word_pairs_with_their_counts():
    words = "a b a b c".split()
    _, counts = ws.weighted_terms(" A b\ta  b\nc ")
    assert sorted(counts) == sorted(Counter(zip(words, words[1:])).values())
    assert len(ws.weighted_terms("one")[0]) == 1
    assert len(ws.weighted_terms(" \n")[0]) == 0


def test_columns_handle_null_empty_long_and_repeated_texts(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, long), (4, long), (5, long[: len(long) // 2]), (6, "x" * 500_000), (None, "a")]
    signed = spark.createDataFrame(rows, "doc_id long, text string").withColumn("f", ws.fingerprint(F.col("text")))
    prints = {r.doc_id: r.f for r in signed.collect()}
    assert prints[1] == prints[2] and prints[3] == prints[4]
    pairs = spark.createDataFrame(
        [(prints[a], prints[b] if b else None) for a, b in [(1, 2), (2, 3), (3, 4), (3, 5), (3, 6), (3, 0)]],
        "a string, b string")
    near = [r[0] for r in pairs.select(ws.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[:3] == [1.0, 0.0, 1.0] and abs(near[3] - 0.5) < 0.2 and near[4] < 0.05 and near[5] is None
    assert signed.limit(0).select(ws.likeness(F.col("f"), F.col("f"))).collect() == []


def test_word_codes_tell_words_apart():
    words = "ab ba abba baab a é ê e\u0301 longer longre".split()
    codes = ws.word_codes("\n".join(words))
    assert len(set(codes.tolist())) == len(words)
    assert ws.word_codes(" ".join(words[::-1])).tolist() == codes[::-1].tolist()
