"""Mixing sources to target weights with a budget that runs down a tree.

The token budget is split over domains, then languages, then sources by their weights. A node
that has too few tokens takes what it has; its siblings share the rest by their weights, and only
what a whole branch cannot supply goes back to the branches beside it. Each source then supplies
whole epochs of its documents and the beginning of one more, every epoch in its own seeded order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import keep, read_table, text_or_empty

TREE = ("domain", "lang", "source")
#: Weights by level and name; a name that is not listed weighs 1.
WEIGHTS = {
    "domain": {"notes": 1.0, "articles": 4.0, "long_reads": 5.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
MAX_EPOCHS = 4
#: Documents of a source that are put in order together.
_BUCKET_ROWS = 5_000


def length_domain(n_tokens: Column) -> Column:
    """The domain of a document in a table that names none: its form, told by its length."""
    return F.when(n_tokens < 100, "notes").when(n_tokens < 1_000, "articles").otherwise("long_reads")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def leaf_targets(
    leaves: DataFrame, tree: Sequence[str], weights: Mapping[str, Mapping[str, float]],
    budget_share: float, max_epochs: int,
) -> DataFrame:
    """`leaves` (the tree's columns, n_tokens) with the tokens to take from each as `target`."""
    leaves = leaves.withColumn("capacity", F.col("n_tokens").cast("double") * max_epochs)
    budget = leaves.agg((F.sum("n_tokens") * budget_share).alias("budget"))
    budgets, parents = budget.withColumn("_root", F.lit(0)), ["_root"]
    rows = leaves.withColumn("_root", F.lit(0))
    for depth, level in enumerate(tree):
        nodes = rows.groupBy(*parents, level).agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", _weight(level, weights.get(level, {}))
        ).filter("weight > 0")
        joined = nodes.join(budgets, parents)
        siblings = Window.partitionBy(*parents)
        fullest = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.sum("capacity").over(fullest.rowsBetween(Window.unboundedPreceding, 0))
        open_weight = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
        shared = joined.withColumn("left", F.col("budget") - before + F.col("capacity")).withColumn(
            "short", F.col("capacity") * open_weight <= F.col("weight") * F.col("left")
        )
        taken = F.sum(F.when(F.col("short"), F.col("capacity")).otherwise(0)).over(siblings)
        able = F.sum(F.when(~F.col("short"), F.col("weight")).otherwise(0)).over(siblings)
        part = F.when(F.col("short"), F.col("capacity")).otherwise(
            F.col("weight") * (F.col("budget") - taken) / able
        )
        parents = ["_root", *tree[: depth + 1]]
        budgets = shared.select(*parents, part.alias("budget"))
    return leaves.join(
        budgets.withColumn("target", F.round("budget").cast("long")).select(*tree, "target"), list(tree)
    )


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    return weight


def mixture(
    documents: DataFrame, tree: Sequence[str] = TREE,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS, budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS, seed: int = 0,
) -> DataFrame:
    """One row per document and epoch taken: doc_id, the tree's columns, n_tokens, epoch.

    documents: doc_id, n_tokens and the tree's columns; others are ignored. The budget is
    `budget_share` times all tokens. A null in the tree is a branch named ''. Documents without
    tokens are not taken. A source ends with the document that reaches its target, taken whole.
    Rows that repeat an id are drawn like different documents. The draw depends on the seed and the
    rows alone, not on how they are partitioned.
    """
    rows = keep(
        documents.select(
            "doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
            *(F.coalesce(F.col(level).cast("string"), F.lit("")).alias(level) for level in tree),
        ).filter("n_tokens > 0"),
        "mixture-rows",
    )
    leaves = keep(
        leaf_targets(
            rows.groupBy(*tree).agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")),
            tree, weights, budget_share, max_epochs,
        ).select(
            *tree, "n_rows", F.expr("target div n_tokens").alias("epochs"),
            F.expr("target % n_tokens").alias("rest"),
        ),
        "mixture-targets",
    )
    order = F.xxhash64(F.lit(seed), "epochs", "doc_id", "n_tokens")
    place = F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53))
    placed = _with_leaf(rows, leaves, tree).withColumn("order", order).withColumn(
        "bucket", F.floor(place * F.ceil(F.col("n_rows") / _BUCKET_ROWS))
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*tree, "bucket").agg(F.sum("n_tokens").alias("size")).withColumn(
        "bucket_start",
        F.coalesce(F.sum("size").over(before.partitionBy(*tree).orderBy("bucket")), F.lit(0)),
    ).drop("size")
    start = F.col("bucket_start") + F.coalesce(
        F.sum("n_tokens").over(before.partitionBy(*tree, "bucket").orderBy("order", "doc_id", "n_tokens")), F.lit(0)
    )
    return (
        placed.join(buckets, [*tree, "bucket"])
        .withColumn("taken", F.col("epochs") + (start < F.col("rest")).cast("long"))
        .filter("taken > 0")
        .select("doc_id", *tree, "n_tokens", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("epoch"))
    )


def _with_leaf(rows: DataFrame, leaves: DataFrame, tree: Sequence[str]) -> DataFrame:
    """Join the leaves to their documents; large leaves by broadcast, as one may hold a third of all.

    Fewer than 1,000 leaves can hold over a thousandth of the rows each.
    """
    least = max(1, int(rows.count() * 0.001))
    large = F.broadcast(leaves.filter(F.col("n_rows") > least))
    small = leaves.filter(F.col("n_rows") <= least)
    return rows.join(large, list(tree)).unionByName(
        rows.join(large, list(tree), "left_anti").join(small, list(tree))
    )


def measured(documents: DataFrame) -> DataFrame:
    """Documents as the mixture takes them: counted in words, with a domain by length."""
    return documents.select(
        "doc_id", "lang", "source", count_words(text_or_empty("text")).alias("n_tokens")
    ).withColumn("domain", length_domain(F.col("n_tokens")))


def mix_documents(documents: DataFrame, budget_share: float = 0.9) -> DataFrame:
    """The documents taken in one epoch at most, with all their columns.

    Rows are told apart by id and number of words: of rows that agree in both, as copies or documents
    without an id may, all are taken if one is. Documents without words are not taken.
    """
    taken = mixture(measured(documents), budget_share=budget_share, max_epochs=1)
    taken = taken.select(F.col("doc_id").alias("_taken_id"), F.col("n_tokens").alias("_taken_tokens")).distinct()
    same = documents["doc_id"].eqNullSafe(taken["_taken_id"])
    return documents.join(
        taken, same & (count_words(text_or_empty("text")) == taken["_taken_tokens"]), "left_semi")


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads in which epoch, at the target weights."""
    return mixture(measured(read_table(spark, tables_dir, "documents")))
