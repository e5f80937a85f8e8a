"""The bounded sample of labelled documents from which the classifiers learn."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents to learn from, and the longest among them in characters: together at most 160 MB.
MAX_DOCUMENTS = 8_000
MAX_CHARS = 20_000


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, allowed: Column,
    max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS,
) -> pd.DataFrame:
    """Texts and labels (text, label) of up to `max_documents` documents, chosen by a hash of the id.

    Only rows of `labels` for which `allowed` holds and the label is 0 or 1 are looked at.
    """
    chosen = (
        labels.filter(allowed & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    return (
        documents.select("doc_id", "text")
        .filter(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("label").cast("int")).toPandas()
    )
