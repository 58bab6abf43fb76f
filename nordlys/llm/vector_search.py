"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits the space into leaves. Every
vector goes into its leaf, and leaves that hold too many are split again, so
that their number follows the table. A query visits leaves best bin first: a priority
queue holds the nodes seen so far, and the one whose centre is most similar to
the query is opened next. How many leaves queries visit is calibrated against
exact results for some of them and widened until the wanted share of true
neighbours lies inside.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.llm.common import durable
from nordlys.sources.io import read_table

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
BLOCK_ROWS = 8_192
# Leaves with more rows are split again by a sample of about SPLIT_SAMPLE of them. From
# MOST_LEAVES on leaves grow instead, as every task holds the tree.
LEAF_ROWS = 8_192
SPLIT_SAMPLE = 4_000
MOST_LEAVES = 20_000
_ROUND = 12


@dataclass
class VectorTree:
    """Nodes with unit centres; ``leaf`` numbers the nodes without children."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: dict[int, int] = field(default_factory=dict)

    def leaf_order(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self.leaf:
                yield self.leaf[node]
            elif self.children[node]:
                below = self.children[node]
                for child, near in zip(below, np.array([self.centres[c] for c in below]) @ query):
                    heapq.heappush(queue, (-float(near), child))

    def graft(self, leaf: int, branch: VectorTree) -> None:
        """Replace a leaf by a tree that was fitted on its rows. Its first leaf
        takes the old number, the others get new ones."""
        at = next(node for node, number in self.leaf.items() if number == leaf)
        moved = [at, *range(len(self.centres), len(self.centres) + len(branch.centres) - 1)]
        self.centres += branch.centres[1:]
        self.children += [[] for _ in moved[1:]]
        for node, below in enumerate(branch.children):
            self.children[moved[node]] = [moved[child] for child in below]
        numbers, count = {}, len(self.leaf)
        for node, number in branch.leaf.items():
            numbers[moved[node]] = leaf if number == 0 else count + number - 1
        del self.leaf[at]
        self.leaf |= numbers

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, going to the nearest centre at every level."""
        leaves, open_nodes = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node in self.leaf:
                leaves[rows] = self.leaf[node]
                continue
            below = self.children[node]
            nearest = np.argmax(vectors[rows] @ np.array([self.centres[c] for c in below]).T, axis=1)
            open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return leaves


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_rows: int = 128, rounds: int = 10) -> VectorTree:
    """Split unit vectors by spherical k-means until a node holds at most
    ``leaf_rows`` of the sample or cannot be split."""
    tree, rng = VectorTree([np.zeros(sample.shape[1])], [[]]), np.random.default_rng(0)
    open_nodes = [(0, sample)]
    while open_nodes:
        node, rows = open_nodes.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:1]
        if len(distinct) <= branches:
            tree.leaf[node] = len(tree.leaf)
            continue
        centres = distinct[rng.choice(len(distinct), branches, replace=False)]
        for _ in range(rounds):
            nearest = np.argmax(rows @ centres.T, axis=1)
            sums = np.array([rows[nearest == i].sum(axis=0) for i in range(branches)])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
        nearest = np.argmax(rows @ centres.T, axis=1)
        used = [i for i in range(branches) if (nearest == i).any()]
        if len(used) < 2:
            tree.leaf[node] = len(tree.leaf)
            continue
        for i in used:
            tree.children[node].append(len(tree.centres))
            open_nodes.append((len(tree.centres), rows[nearest == i]))
            tree.centres.append(centres[i])
            tree.children.append([])
    return tree


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, cosine) of the ``k`` nearest ids of each query,
    its own id left out; ties go to the smaller id."""
    # Rows that repeat an id must not crowd out other ids.
    k += len(ids) - len(np.unique(ids))
    lengths, found = np.linalg.norm(vectors, axis=1), []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        scores = part @ vectors.T / (np.linalg.norm(part, axis=1)[:, None] * lengths)
        scores = np.round(scores, _ROUND)
        scores[query_ids[at:at + 256, None] == ids] = -np.inf
        for i, row in enumerate(scores):
            least = np.partition(row, -k)[-k] if k < len(row) else -np.inf
            near = np.flatnonzero((row >= least) & np.isfinite(row))
            near = near[np.lexsort((ids[near], -row[near]))][:k]
            found.append((np.full(len(near), at + i), near))
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    left, right = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    exact = (queries[left] * vectors[right]).sum(axis=1)
    return left, right, exact / np.sqrt((queries[left] ** 2).sum(axis=1) * (vectors[right] ** 2).sum(axis=1))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: with an id, without
    NULL or non-finite components, not all zero, and of the usual length."""
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    usual = (rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") == (usual["n"] if usual else -1))
                      & finite & F.exists("vector", lambda x: x != 0))


def _with_leaves(vectors: DataFrame, tree: VectorTree) -> DataFrame:
    sent = vectors.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = sent.value.assign(unit(_matrix(batch.column(1)))) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())],
                                             names=["vec_id", "vector", "leaf"])

    return vectors.mapInArrow(run, "vec_id bigint, vector array<float>, leaf int")


def planted(vectors: DataFrame) -> tuple[VectorTree, DataFrame, dict[int, int]]:
    """The tree of (vec_id, vector) rows, the rows with their leaves, and the number
    of rows in each leaf. The table must not be empty.

    Leaves of equal vectors cannot be split and stay as large as they are.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    tree, whole = fit_tree(unit(_matrix(sample["vector"]))), set()
    sample_rows = SPLIT_SAMPLE

    def fit(rows: pa.Table) -> pa.Table:
        branch = fit_tree(unit(_matrix(rows["vector"])), leaf_rows=sample_rows // 2)
        return pa.table({"leaf": rows["leaf"][:1], "branch": pa.array([pickle.dumps(branch)], pa.binary())})

    while True:
        placed = durable(_with_leaves(vectors, tree))
        # One count per leaf; MOST_LEAVES bounds their number.
        rows_in = dict(placed.groupBy("leaf").count().collect())
        most = max(LEAF_ROWS, sum(rows_in.values()) // MOST_LEAVES)
        # A branch has about 8 leaves, so the largest leaves are split while there is room.
        room = max(0, MOST_LEAVES - len(tree.leaf)) // 16
        large = sorted(((leaf, n) for leaf, n in rows_in.items() if n > most and leaf not in whole),
                       key=lambda held: -held[1])[:room]
        if not large:
            return tree, placed, rows_in
        sizes = placed.sparkSession.createDataFrame(large, "leaf int, n bigint")
        branches = (placed.join(F.broadcast(sizes), "leaf").where(F.rand(0) * F.col("n") < sample_rows)
                    .select("leaf", "vector").groupBy("leaf").applyInArrow(fit, "leaf int, branch binary").collect())
        for row in sorted(branches):
            branch = pickle.loads(row["branch"])
            if len(branch.leaf) > 1:
                tree.graft(row["leaf"], branch)
            else:
                whole.add(row["leaf"])


def calibrated_visits(placed: DataFrame, queries: DataFrame, tree: VectorTree, k: int,
                      recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours are found.

    Compares at most ``CALIBRATION_QUERIES`` queries with all rows, in blocks,
    and looks up when best-bin-first order reaches each true neighbour.
    """
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return 1
    ids, vectors = np.asarray(sample["vec_id"]), _matrix(sample["vector"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK_ROWS) for at in range(0, len(batch), BLOCK_ROWS)):
                left, right, score = best_matches(ids, vectors, np.asarray(part.column(0)),
                                                  _matrix(part.column(1)), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left), pa.array(np.asarray(part.column(0))[right]), pa.array(score),
                     pa.array(np.asarray(part.column(2))[right])], names=["query", "vec_id", "score", "leaf"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (placed.mapInArrow(exact, "query bigint, vec_id bigint, score double, leaf int")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).collect())
    orders = [{leaf: turn for turn, leaf in enumerate(tree.leaf_order(q))} for q in unit(vectors)]
    turns = sorted(orders[row["query"]][row["leaf"]] for row in true)
    return 1 + (turns[min(len(turns) - 1, int(np.ceil(recall * len(turns))))] if turns else 0)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each
    row of ``table`` where ``is_query`` (over ``vec_id``) holds.

    ``score`` is the cosine of the original vectors in double precision; ties
    go to the smaller id. Unusable vectors take no part. Rows that share an id
    count as one candidate with its best score. Leaves with many rows are
    worked on in blocks of about ``BLOCK_ROWS``, so a common vector does not
    end up in one task.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double")
    tree, placed, rows_in = planted(vectors)
    queries = placed.where(is_query)
    visits = calibrated_visits(placed, queries, tree, k, recall)
    sent = placed.sparkSession.sparkContext.broadcast((tree, rows_in))

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows_in = sent.value
        for batch in batches:
            rows, leaves = [], []
            for i, query in enumerate(unit(_matrix(batch.column(1))) if len(batch) else []):
                seen = 0
                for turn, leaf in enumerate(tree.leaf_order(query)):
                    if turn >= visits and seen > 2 * k:
                        break
                    seen += rows_in.get(leaf, 0)
                    rows.append(i)
                    leaves.append(leaf)
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns[:2], pa.array(leaves, pa.int32())],
                                             names=["query_id", "query", "leaf"])

    visiting = durable(queries.mapInArrow(traverse, "query_id bigint, query array<float>, leaf int"))
    queries_in = dict(visiting.groupBy("leaf").count().collect())
    blocks = placed.sparkSession.createDataFrame(
        [(leaf, 1 + rows_in[leaf] // BLOCK_ROWS, 1 + n // BLOCK_ROWS)
         for leaf, n in queries_in.items() if leaf in rows_in], "leaf int, row_blocks int, query_blocks int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda name, count: F.pmod(F.xxhash64(name), F.col(count)).cast("int")
    keys = ["leaf", "row_block", "query_block"]
    left = (visiting.join(F.broadcast(blocks), "leaf").withColumn("query_block", own("query_id", "query_blocks"))
            .withColumn("row_block", every("row_blocks")).select(*keys, "query_id", "query"))
    right = (placed.join(F.broadcast(blocks), "leaf").withColumn("row_block", own("vec_id", "row_blocks"))
             .withColumn("query_block", every("query_blocks")).select(*keys, "vec_id", "vector"))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, ids = np.asarray(asked["query_id"]), np.asarray(rows["vec_id"])
        if len(query_ids) and len(ids):
            near, row, score = best_matches(query_ids, _matrix(asked["query"]), ids, _matrix(rows["vector"]), k)
        else:
            near, row, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        return pa.table({"query_id": pa.array(query_ids[near], pa.int64()),
                         "vec_id": pa.array(ids[row], pa.int64()), "score": pa.array(score, pa.float64())})

    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", _ROUND)), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
