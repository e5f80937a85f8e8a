"""The corpus pipeline: its stages drop what they should and keep the documents' columns."""

import os

import corpus_pipeline
from quoteflow.llm import dart_minhash, exact_dedup, mixing
from quoteflow.llm.tables import keep, read_table


def test_stages_follow_each_other(spark, sf):
    documents = read_table(spark, sf, "documents")
    kept, columns = documents, documents.columns
    for name, stage in corpus_pipeline.STAGES:
        after = keep(stage(spark, kept, sf), "test-stage")
        assert 0 < after.count() <= kept.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == columns
        kept = after
    assert kept.count() == kept.select("doc_id").distinct().count()


# Made-up texts under missing and repeated ids.
ONE, TWO, THREE = (" ".join(f"{name}{i}" for i in range(80)) for name in ("ant", "bee", "cat"))


def texts_left(documents):
    return sorted((r.text or "" for r in documents.collect()))


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_text(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([
        (1, ONE, "en", "web", 1), (2, ONE.upper(), "en", "web", 1), (1, TWO, "en", "web", 1), (1, TWO, "en", "web", 1),
        (None, ONE, "en", "web", 1), (None, THREE, None, None, None), (None, None, "en", "web", 0)], schema)
    exact = keep(exact_dedup.drop_exact_duplicates(odd), "test-exact")
    assert texts_left(exact) == sorted(["", ONE.upper(), TWO, THREE])
    near = exact.union(spark.createDataFrame([(2, TWO + " end", "en", "web", 1), (None, THREE + " end", "en", "web", 1)], schema))
    left = texts_left(dart_minhash.drop_near_duplicates(near))
    assert [x.removesuffix(" end") for x in left] == sorted(["", ONE.upper(), TWO, THREE])
    assert texts_left(mixing.mix_documents(exact, budget_share=1.0)) == sorted([ONE.upper(), TWO, THREE])


def test_stages_take_an_empty_table_and_repeated_ids(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    documents = read_table(spark, sf, "documents")
    repeated = documents.unionByName(documents.selectExpr("CAST(NULL AS BIGINT) AS doc_id", *documents.columns[1:]))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), sf).count() == 0, name
        assert stage(spark, repeated, sf).count() > 0, name
