"""Exact duplicate documents, found with two passes over a Bloom filter.

The first pass hashes every normalised text once and counts hits on the filter's cells: a cell
hit twice may hold a repeated text. The second pass looks every document up. One whose cell was
hit once is certainly unique and passes straight through; only the others are shuffled and
compared by their full hash. A full filter lets more rows into the comparison, never fewer, so
its size affects cost and not results.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import keep, read_table, text_or_empty

#: Filter cells for each document: a unique text meets another one in its cell in 1 of 16 cases.
CELLS_PER_ROW = 16
#: Bounds the filter that every executor receives: 2**28 bits are 32 MB.
MAX_CELLS = 1 << 28
#: A group with more than this share of all rows is joined by broadcast; there are fewer than 1,000.
HOT_SHARE = 0.001


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster general function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of equal
    texts the row with the largest id stays, a null id being the smallest. Of rows repeated with
    their id exactly one is kept. Other input columns are ignored, whatever their names. An empty
    table gives an empty result.
    """
    hashed = keep(
        documents.select(
            F.col(id_column).alias("doc_id"),
            F.unhex(F.sha2(lower_ascii(text_or_empty(text_column)), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-hashes",
    )
    total = hashed.count()
    cells = min(max_cells, 1 << max(10, (total * CELLS_PER_ROW).bit_length()))
    cell = F.pmod(F.xxhash64("digest"), F.lit(cells))
    filter_words = (
        hashed.groupBy(cell.alias("cell")).count().filter("count > 1")
        .groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 AS int))")).alias("bits"))
    )
    looked_up = (
        hashed.withColumn("cell", cell).withColumn("word", F.shiftright("cell", 6))
        .join(F.broadcast(filter_words), "word", "left")
        .withColumn("suspect", F.expr("coalesce(getbit(bits, cast(cell % 64 AS int)) = 1, false)"))
        .select("doc_id", "row", "digest", "suspect")
    )
    unique = looked_up.filter(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest",
    )
    return unique.unionByName(_compare(looked_up.filter("suspect"), total)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def _compare(suspects: DataFrame, total: int) -> DataFrame:
    """Group suspects by hash. Hot groups join by broadcast, so that no task holds one of them."""
    groups = suspects.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size")
    )
    hot_size = max(2, int(total * HOT_SHARE))
    hot = groups.filter(F.col("group_size") > hot_size)
    rest = groups.filter(F.col("group_size") <= hot_size)
    marked = suspects.join(
        F.broadcast(hot.withColumnsRenamed({"stays": "hot_stays", "group_size": "hot_size"})),
        "digest", "left",
    )
    in_hot = marked.filter("hot_size IS NOT NULL").select(
        "doc_id", "row", "digest", F.col("hot_stays").alias("stays"),
        F.col("hot_size").alias("group_size"),
    )
    in_rest = marked.filter("hot_size IS NULL").select("doc_id", "row", "digest").join(rest, "digest")
    return in_hot.unionByName(in_rest).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: one of each text, that of the largest id.

    Rows are told apart by id and text, so another text under the id of a dropped one stays. A missing
    id is the smallest.
    """
    marks = keep(
        exact_duplicates(documents).groupBy("doc_id", "text_sha256").agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
        ),
        "exact-duplicates",
    )
    digest = F.lower(F.sha2(lower_ascii(text_or_empty("text")), 256))
    dropped = marks.filter("NOT kept").select(F.col("doc_id").alias("_dropped_id"), "text_sha256")
    unique = documents.join(
        dropped, documents["doc_id"].eqNullSafe(dropped["_dropped_id"]) & (digest == dropped["text_sha256"]), "left_anti")
    if marks.filter("rows > 1").isEmpty():
        return unique
    return unique.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
