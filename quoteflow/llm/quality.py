"""Document quality from a conditional random field over lines.

Each line is judged good or bad by its own form and by that of the lines around it. The lines'
probabilities, weighted by length, give the document's score.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import crf
from quoteflow.llm.labelled import labelled_sample
from quoteflow.llm.tables import in_fold, read_table, text_or_empty

#: Characters that are measured side by side.
_CHARS_AT_ONCE = 4_000_000
#: Character classes: other, lower case, upper case, digit, space, sentence signs, other signs.
_CLASSES = 7
_BINS = 12


def _character_classes() -> np.ndarray:
    def kind(char: str) -> int:
        if char.isspace():
            return 4
        if char in ".,;:'\"?-()":
            return 5
        category = unicodedata.category(char)
        if category == "Lu":
            return 2
        return {"L": 1, "N": 3, "P": 6, "S": 6}.get(category[0], 0)

    return np.array([kind(chr(code)) for code in range(1 << 16)], np.uint8)


_CLASS_OF = _character_classes()


@dataclass
class QualityModel:
    chain: crf.Chain
    calibration: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        out, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size < _CHARS_AT_ONCE):
                size += len(texts[end])
                end += 1
            out.append(crf.logistic(self.summaries(texts[start:end]), self.calibration))
            start = end
        return np.concatenate(out) if out else np.empty(0)

    def summaries(self, texts: list[str]) -> np.ndarray:
        features, first, sizes = line_features(texts)
        good = self.chain.marginals(self.chain.weights[features].sum(1), first)
        owner = np.cumsum(first) - 1
        weighted = np.bincount(owner, good * sizes, len(texts)) / np.bincount(owner, sizes, len(texts))
        return np.log((weighted + 1e-3) / (1 - weighted + 1e-3))[:, None]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all lines, which of them begin a text, and their lengths plus one."""
    documents = [text.split("\n") for text in texts]
    lines = [line for own in documents for line in own]
    first = np.zeros(len(lines), bool)
    first[np.cumsum([0] + [len(own) for own in documents[:-1]])] = True
    sizes = np.array([len(line) + 1 for line in lines])
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _CLASS_OF[np.minimum(codes, 0xFFFF)]
    starts = np.cumsum(sizes) - sizes
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / sizes for k in range(_CLASSES)]
    words = [_word_signs(line) for line in lines]
    signs = np.column_stack([*shares[1:4], *shares[5:], np.array(words)])
    binned = np.ceil(np.clip(signs, 0, 1) * (_BINS - 2)).astype(np.int64)
    length = np.minimum(np.log2(sizes), _BINS - 1).astype(np.int64)
    own = np.column_stack([binned, length])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = _BINS - 1
    after[np.append(first[1:], True)] = _BINS - 1
    features = np.column_stack([own, before, after])
    return features + np.arange(features.shape[1]) * _BINS, first, sizes


N_FEATURES = 3 * 10 * _BINS


def _word_signs(line: str) -> tuple[float, float, float, float]:
    """Shares of words that repeat the one before, that are new, and that end in a sign; their length."""
    words = line.split()
    count = len(words)
    if not count:
        return 0.0, 1.0, 0.0, 0.0
    repeats = sum(map(str.__eq__, words, words[1:]))
    signed = sum(not word[-1].isalnum() for word in words)
    return repeats / count, len(set(words)) / count, signed / count, len(line) / count / 20


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """Learn from labelled texts: a document's lines start with its label.

    With one label only, or no text at all, every score is near that label's share or a half.
    """
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy()
    if not texts:
        return QualityModel(crf.Chain(np.zeros(N_FEATURES), np.zeros(2)), np.zeros(2))
    features, first, _ = line_features(texts)
    chain = crf.fit(features, N_FEATURES, labels[np.cumsum(first) - 1], first, rounds=150, rate=0.1)
    model = QualityModel(chain, np.zeros(2))
    model.calibration = crf.fit_logistic(model.summaries(texts), labels)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return score(text)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, learned from the labels outside the held-out fold."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_quality(labelled_sample(documents, labels, "quality", ~in_fold("doc_id", 5, 0)))
    return documents.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"),
        quality_score(text_or_empty("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
