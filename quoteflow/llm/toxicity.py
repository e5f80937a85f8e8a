"""Toxic passages and document scores from a conditional random field over words.

Labels say only which documents are toxic. Words and word beginnings that occur almost only in
toxic documents label the single words first; the field then learns from those words, from their
beginnings and from what precedes them, so it also finds forms that no labelled text has.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import crf
from quoteflow.llm.labelled import labelled_sample
from quoteflow.llm.pretokens import MAX_REMEMBERED
from quoteflow.llm.tables import in_fold, read_table, text_or_empty

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
N_FEATURES = 1 << 18
#: Share of toxic documents among those that have a feature tied to toxicity.
MIN_PURITY = 0.95
#: Documents of either label that the field is fitted on.
MAX_FITTED = 800
#: Words that are scored side by side.
_WORDS_AT_ONCE = 400_000

VERDICT = "struct<score:double,spans:array<struct<start:int,end:int>>>"


@dataclass
class ToxicityModel:
    chain: crf.Chain
    calibration: np.ndarray

    def verdicts(self, texts: list[str], known: dict[str, float]) -> Iterator[tuple[float, list]]:
        """For each text its score from 0 to 1 and the offsets of its toxic words."""
        start = 0
        while start < len(texts):
            lines, size, end = [], 0, start
            while end < len(texts) and (end == start or size < _WORDS_AT_ONCE):
                lines.append(WORD.findall(texts[end]))
                size += len(lines[-1])
                end += 1
            yield from self._score(texts[start:end], lines, known)
            start = end

    def _score(self, texts: list[str], lines: list[list[str]], known: dict[str, float]):
        for word in {word for words in lines for word in words if word not in known}:
            known[word] = float(self.chain.weights[features(word)].sum())
        lengths = np.array([len(words) for words in lines])
        scores = np.array([known[word] for words in lines for word in words])
        ends = np.cumsum(lengths)
        toxic = _marginals(self.chain, scores, lengths)
        verdicts = crf.logistic(_summaries(toxic, lengths), self.calibration)
        hits = np.concatenate([[0], np.cumsum(toxic >= 0.5)])
        for text, score, begin, end in zip(texts, verdicts, ends - lengths, ends, strict=True):
            spans = []
            if hits[end] > hits[begin]:
                found = WORD.finditer(text)
                spans = [m.span() for m, p in zip(found, toxic[begin:end], strict=True) if p >= 0.5]
            yield float(score), [{"start": a, "end": b} for a, b in spans]


def features(word: str) -> list[int]:
    """Numbers of a word's features: itself and its beginnings, lower-cased."""
    word = word.lower()
    names = [f"={word}", *(f"{n}{word[:n]}" for n in PREFIXES)]
    return [zlib.crc32(name.encode()) % N_FEATURES for name in names]


def _marginals(chain: crf.Chain, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    first = np.zeros(len(scores) + 1, bool)
    first[np.cumsum(lengths) - lengths] = True
    return chain.marginals(scores, first[:-1]) if len(scores) else scores


def _summaries(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each document the expected number of toxic words, as a logarithm, and the surest one."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    surest = np.zeros(len(lengths))
    np.maximum.at(surest, owner, toxic)
    expected = np.bincount(owner, np.where(toxic > 0.05, toxic, 0), len(lengths))
    return np.column_stack([np.log1p(expected), surest])


def telling_features(documents: Iterable[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which features occur almost only in documents with label 1, by a likelihood-ratio test.

    The more features are tested, the larger the ratio must be to rule out chance.
    """
    counts = np.zeros((2, N_FEATURES))
    for own, label in zip(documents, labels, strict=True):
        counts[label, np.unique(own)] += 1
    least = 2 * np.log(np.count_nonzero(counts.sum(0)) + 1)
    share = min(max(float(labels.mean()), 1e-9), 1 - 1e-9)
    off, on = counts
    both = np.maximum(on + off, 1)
    ratio = 2 * (on * np.log(np.maximum(on, 1e-9) / both / share)
                 + off * np.log(np.maximum(off, 1e-9) / both / (1 - share)))
    return (on > 0) & (on >= MIN_PURITY * (on + off)) & (ratio >= least)


def first_of_copies(lines: list[np.ndarray], marks: np.ndarray) -> list[int]:
    """Texts that share less than two marks, their long words of lowest hash, with earlier texts.

    Copies of one toxic text would make each of its words look tied to toxicity. `marks` holds the
    hash of each word, and -1 for short words.
    """
    seen, single = set(), []
    for i, words in enumerate(lines):
        own = np.unique(marks[words])
        own = own[own >= 0][:4].tolist()
        if len(seen.intersection(own)) < 2:
            single.append(i)
        seen.update(own)
    return single


def fit_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Learn from labelled texts. Without a toxic text among them every score is about 0.

    Texts are kept as arrays of word numbers, so that the memory needed is about that of the texts.
    """
    labels = sample["label"].to_numpy()
    distinct: dict[str, int] = {}
    lines = [
        np.array([distinct.setdefault(w, len(distinct)) for w in WORD.findall(text)], np.int32)
        for text in sample["text"]
    ]
    if not labels.any() or not distinct:
        return ToxicityModel(crf.Chain(np.zeros(N_FEATURES), np.zeros(2)), np.array([-9.0, 0, 0]))
    numbers = np.fromiter((f for word in distinct for f in features(word)), np.int32).reshape(-1, 1 + len(PREFIXES))
    marks = np.fromiter((zlib.crc32(w.lower().encode()) if len(w) >= 8 else -1 for w in distinct), np.int64)
    del distinct
    single = first_of_copies(lines, marks)
    telling = telling_features((numbers[lines[i]] for i in single), labels[single])
    toxic_words = telling[numbers].any(1)
    fitted = [i for s in (0, 1) for i in np.flatnonzero(labels == s)[:MAX_FITTED] if len(lines[i])]
    words = np.concatenate([lines[i] for i in fitted])
    first = np.zeros(len(words), bool)
    first[np.cumsum([0] + [len(lines[i]) for i in fitted[:-1]])] = True
    chain = crf.fit(numbers[words], N_FEATURES, toxic_words[words].astype(int), first, rounds=40)
    lengths = np.array([len(own) for own in lines])
    scores = chain.weights[numbers].sum(1)[np.concatenate(lines)]
    summaries = _summaries(_marginals(chain, scores, lengths), lengths)
    return ToxicityModel(chain, crf.fit_logistic(summaries, labels))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score and toxic spans of a text column; null counts as empty, and offsets are characters."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(VERDICT)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > MAX_REMEMBERED:
                known.clear()
            rows = list(shared.value.verdicts(texts.fillna("").tolist(), known))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return verdict(text)


def fit_on_tables(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labels outside the held-out fold, on a bounded sample of their documents."""
    return fit_toxicity(labelled_sample(documents, labels, "toxic", ~in_fold("doc_id", 4, 2)))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    Each row is judged by its text alone, whatever its id; a missing text is an empty one.
    """
    model = fit_on_tables(documents, labels)
    scored = documents.withColumn("_toxicity", toxicity(text_or_empty("text"), model)["score"])
    return scored.filter(F.col("_toxicity") < threshold).drop("_toxicity")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and where."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_on_tables(documents, read_table(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"),
        toxicity(text_or_empty("text"), model).alias("verdict"),
    ).select(
        "doc_id", "held_out", "verdict.score",
        (F.col("verdict.score") >= 0.3).cast("int").alias("predicted"), "verdict.spans",
    )
