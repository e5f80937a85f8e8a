"""The draw is the same however the rows are partitioned."""

from quoteflow.llm.mixing import mixture


def test_draw_does_not_depend_on_partitions(spark):
    rows = [(i if i % 50 else None, 40 + i % 90, "notes", "en" if i % 3 else "de", f"s{i % 4}", i) for i in range(3_000)]
    rows += rows[:200]
    documents = spark.createDataFrame(rows, "doc_id long, n_tokens long, domain string, lang string, source string, epoch long")
    draws = [
        sorted(map(tuple, mixture(documents.repartition(parts), budget_share=0.7, seed=3).collect()), key=repr)
        for parts in (1, 7)
    ]
    assert draws[0] == draws[1] and 0 < len(draws[0]) < len(rows)
    assert mixture(documents.limit(0)).collect() == []
