"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree's leaves partition all vectors. A query walks the tree best bin first: a priority queue
yields leaves in the order of their centres' nearness. How many leaves are visited is found by
widening the visits until sampled queries reach the wanted recall against an exact search. A query
whose leaves hold too few vectors goes on to further ones.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.pretokens import columns_in_rows
from quoteflow.llm.tables import keep, read_table

#: Vectors that the tree is fitted on, and queries that calibrate the visits.
FITTED_VECTORS = 20_000
CALIBRATORS = 200
#: Vectors in a leaf on average, as long as the fitted vectors suffice for so many leaves.
LEAF_VECTORS = 256
BRANCHES = 16
MIN_RECALL = 0.97
#: Vectors, and queries, of a leaf that are compared in one piece.
PIECE_VECTORS, PIECE_QUERIES = 4_096, 1_024

_HITS = "query_id bigint, vec_id bigint, score double"


@dataclass
class Node:
    centres: np.ndarray
    children: list  # a Node or a leaf's number for each centre


@dataclass
class Tree:
    root: Node
    leaves: int

    def leaf_order(
        self, query: np.ndarray, visits: int, sizes: np.ndarray | None = None, least: int = 0
    ) -> list[int]:
        """Leaves for a unit vector, best bin first: `visits`, and more until they hold `least` vectors."""
        queue, order, ties, held = [(0.0, 0, self.root)], [], 0, 0
        while queue and (len(order) < visits or held < least):
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                order.append(node)
                held += 0 if sizes is None else sizes[node]
                continue
            for distance, child in zip(-(node.centres @ query), node.children, strict=True):
                ties += 1
                heapq.heappush(queue, (float(distance), ties, child))
        return order

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: the nearest centre at each level."""
        out = np.empty(len(vectors), np.int64)

        def descend(node, rows: np.ndarray) -> None:
            if not isinstance(node, Node):
                out[rows] = node
                return
            nearest = np.argmax(vectors[rows] @ node.centres.T, 1)
            for i, child in enumerate(node.children):
                if len(own := rows[nearest == i]):
                    descend(child, own)

        descend(self.root, np.arange(len(vectors)))
        return out


def fit_tree(vectors: np.ndarray, leaves: int, seed: int = 0) -> Tree:
    """Split unit vectors by k-means into up to 16 parts, and these again, into about `leaves`."""
    random, made = np.random.default_rng(seed), 0

    def grow(own: np.ndarray, share: float):
        nonlocal made
        parts = min(BRANCHES, round(share), len(np.unique(own, axis=0)))
        if parts < 2:
            made += 1
            return made - 1
        centres = own[random.choice(len(own), parts, replace=False)]
        for _ in range(12):
            nearest = np.argmax(own @ centres.T, 1)
            sums = np.stack([own[nearest == i].sum(0) for i in range(parts)])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
        nearest = np.argmax(own @ centres.T, 1)
        filled = [i for i in range(parts) if np.any(nearest == i)]
        if len(filled) < 2:
            made += 1
            return made - 1
        return Node(centres[filled], [
            grow(own[nearest == i], share * np.mean(nearest == i)) for i in filled
        ])

    root = grow(vectors, leaves) if len(vectors) else 0
    if not isinstance(root, Node):
        root, made = Node(np.zeros((1, vectors.shape[1] if len(vectors) else 0)), [0]), 1
    return Tree(root, made)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) in double precision, without ids or vectors that can take no part.

    Null, empty and zero vectors and those with null or non-finite parts are left out, and so are
    vectors of another length than most.
    """
    part = "x IS NULL OR isnan(x) OR abs(x) = double('infinity')"
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter("vec_id IS NOT NULL AND vector IS NOT NULL").filter(
        f"NOT exists(vector, x -> {part}) AND exists(vector, x -> x <> 0)"
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (usual["length"] if usual else 0))


def nearest(
    vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id",
    vector_column: str = "embedding", min_recall: float = MIN_RECALL,
) -> DataFrame:
    """query_id, rank from 1, vec_id and score of each query's k nearest other vectors.

    Ties go to the smaller vec_id. A repeated id is taken once. Other columns are ignored.
    """
    rows = keep(usable(vectors, id_column, vector_column).dropDuplicates(["vec_id"]), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1)
    candidates = keep(candidates.drop("copy"), "candidates")
    queries = rows.filter(is_query)
    total = candidates.count()
    sample = _matrix(candidates.orderBy(F.xxhash64("vec_id")).limit(FITTED_VECTORS))[1]
    leaves = max(1, min(total // LEAF_VECTORS, len(sample) // 8))
    tree = fit_tree(_unit(sample) if len(sample) else sample, leaves)
    visits = _calibrate(tree, candidates, queries, k, min_recall)
    return _search(tree, candidates, queries, k, visits)


def _matrix(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select("vec_id", "vector").toPandas()
    return found["vec_id"].to_numpy(np.int64), (
        np.array(found["vector"].tolist(), float) if len(found) else np.zeros((0, 0))
    )


def _calibrate(tree: Tree, candidates: DataFrame, queries: DataFrame, k: int, wanted: float) -> int:
    """The number of leaves to visit: doubled until sampled queries find enough of their nearest."""
    ids, vectors = _matrix(queries.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(CALIBRATORS))
    if not len(ids):
        return 1
    shared = candidates.sparkSession.sparkContext.broadcast((ids, vectors))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, table = _arrays(batch, "vec_id", "vector")
            yield _best(*shared.value, own, table, k)

    true = _top(candidates.mapInArrow(exact, _HITS), k).join(candidates, "vec_id").select(
        "query_id", "vec_id", "vector").toPandas()
    if not len(true):
        return 1
    leaves = tree.leaf_of(_unit(np.array(true["vector"].tolist(), float)))
    order = {
        query: {leaf: i for i, leaf in enumerate(tree.leaf_order(unit, tree.leaves))}
        for query, unit in zip(ids.tolist(), _unit(vectors), strict=True)
    }
    place = np.array([order[q][leaf] for q, leaf in zip(true["query_id"], leaves, strict=True)])
    visits = 1
    while np.mean(place < visits) < wanted:
        visits *= 2
    return min(visits, tree.leaves)


def _arrays(batch: pa.RecordBatch, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    flat = batch.column(vectors).flatten().to_numpy(zero_copy_only=False)
    return batch.column(ids).to_numpy(zero_copy_only=False), flat.reshape(batch.num_rows, -1)


def _best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pa.RecordBatch:
    """The k nearest of `vectors` for each query, but for the query itself, with exact scores."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(query_ids):
        lengths = np.sqrt((vectors * vectors).sum(1))
        rough = (_unit(queries) @ (vectors / lengths[:, None]).T)
        rough[query_ids[:, None] == ids[None, :]] = -np.inf
        count = min(k, len(ids))
        least = np.partition(rough, -count, axis=1)[:, -count]
        # Products round differently in a matrix than alone: all near the k-th are scored again.
        at, which = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
        own = queries[at]
        score = (own * vectors[which]).sum(1) / (np.sqrt((own * own).sum(1)) * lengths[which])
        order = np.lexsort((ids[which], -score, at))
        at, which, score = at[order], which[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        out = [query_ids[at][rank < k], ids[which][rank < k], score[rank < k]]
    columns = out or [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"]
    )


def _top(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _search(tree: Tree, candidates: DataFrame, queries: DataFrame, k: int, visits: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.leaf_of(_unit(_arrays(batch, "vec_id", "vector")[1]))
                yield batch.append_column("leaf", pa.array(leaves))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(_arrays(batch, "vec_id", "vector")[1])
                # One more than k, as a query's own vector may be among them.
                orders = [shared.value.leaf_order(unit, visits, sizes, k + 1) for unit in units]
                owner = np.repeat(np.arange(batch.num_rows), [len(x) for x in orders])
                yield batch.take(pa.array(owner)).append_column("leaf", pa.array(np.concatenate(orders)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("query_ids", "queries", "ids", "vectors")
        for query_ids, asked, ids, vectors in columns_in_rows(batches, *names):
            yield _best(np.array(query_ids), np.array(asked), np.array(ids), np.array(vectors), k)

    schema = "vec_id bigint, vector array<double>, leaf bigint"

    def pieces(rows: DataFrame, size: int, ids: str, vectors: str) -> DataFrame:
        """Rows of a leaf gathered in pieces of about `size`, however many the leaf has."""
        counts = rows.groupBy("leaf").count()
        return (
            rows.join(F.broadcast(counts), "leaf")
            .withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / size)))
            .groupBy("leaf", "piece").agg(F.collect_list(F.struct("vec_id", "vector")).alias("own"))
            .select("leaf", F.col("own.vec_id").alias(ids), F.col("own.vector").alias(vectors))
        )

    placed = keep(candidates.select("vec_id", "vector").mapInArrow(place, schema), "leaves")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():
        sizes[leaf] = count
    asked = keep(queries.select("vec_id", "vector").mapInArrow(visit, schema), "visits")
    met = pieces(asked, PIECE_QUERIES, "query_ids", "queries").join(
        pieces(placed, PIECE_VECTORS, "ids", "vectors"), "leaf"
    )
    return _top(met.mapInArrow(compare, _HITS), k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
