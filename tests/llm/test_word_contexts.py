"""How preceding words count in the language model, on made-up sentences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import language_model
from quoteflow.llm.word_contexts import CLASSES, WordContexts

SENTENCE = "the cat sat on a mat while two dogs ran past her old house".split()


@pytest.mark.parametrize("common_words", [200_000, 5])
def test_words_in_their_usual_order_score_higher(spark, monkeypatch, common_words):
    """The same words in another order; whether words are common or joined makes no difference."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", common_words)
    texts = [" ".join(SENTENCE)] * 200 + [" ".join(SENTENCE[::-1]), "an unseen zebra"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(table, F.col("doc_id") >= 199).collect()}
    assert got[199].base_score == pytest.approx(got[200].base_score)
    assert got[199].score > got[200].score + 5
    assert (got[201].n_known, got[201].n_tokens) == (1, 4)
    if common_words == 5:
        monkeypatch.setattr(language_model, "COMMON_WORDS", 200_000)
        whole = {r.doc_id: r.score for r in language_model.score_documents(table, F.col("doc_id") >= 199).collect()}
        assert [got[i].score for i in range(202)] == pytest.approx([whole[i] for i in range(202)], rel=1e-5)


def test_chances_after_every_word_sum_to_one():
    random = np.random.default_rng(2)
    cells = np.sort(random.choice(40, 300) * CLASSES + random.choice(40, 300))
    cells, counts = np.unique(cells, return_counts=True)
    contexts = WordContexts(cells, counts * random.integers(1, 200, len(cells)))
    shared = np.where(np.arange(CLASSES) < 40, 0.9 / 40, 0.0)
    sums = contexts.factors(shared) @ np.append(shared, 0.1)
    assert np.allclose(sums, 1, atol=1e-5)
    assert np.all(contexts.sent_up() <= 1)
