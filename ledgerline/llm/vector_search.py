"""Approximate nearest neighbours by a forest of random-projection trees.

Trees split space at the median projection on the line through two random
points.  They are grown on a bounded sample; then every vector is filed
under one leaf of each tree.  A query walks all trees at once through one
priority queue, which always opens the branch it came closest to taking,
until it has seen enough leaves.  The vectors of those leaves are ranked by
their exact inner products.

Inner products are searched as angles: every indexed vector gets one more
coordinate that gives all the same length, and queries get a zero there.
Equal vectors are indexed and searched once, however many rows hold them.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import Workspace

TREES = 8
LEAF_VECTORS = 2000
#: Leaves a query sees, as a multiple of those of one tree.  Vectors without clusters need this
#: much for a recall over 0.9; clustered ones far less.
SEARCH_SHARE = 1.0
#: A query sees at least so many leaves: trees of few leaves lead it less well to the near ones.
LEAST_LEAVES = 16
SAMPLE_VECTORS = 1 << 16
BLOCK_VECTORS = 4096


class Tree(NamedTuple):
    """Inner nodes' directions and cuts; a child below zero is the leaf ``-child - 1``."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray


def grow(points: np.ndarray, leaf_size: int, random: np.random.Generator) -> Tree:
    directions, cuts, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(points)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        direction, values = None, None
        if len(rows) > leaf_size:
            a, b = points[random.choice(rows, 2, replace=False)]
            direction = a - b
            values = points[rows] @ direction
            if not np.ptp(values) > 0:
                direction = None
        if direction is None:
            here, leaves = -leaves - 1, leaves + 1
        else:
            cut = np.median(values)
            low = values < cut if (values < cut).any() else values <= cut
            here = len(cuts)
            directions.append(direction)
            cuts.append(cut)
            children.append([0, 0])
            waiting += [(rows[low], here, 0), (rows[~low], here, 1)]
        if parent is not None:
            children[parent][side] = here
    return Tree(np.array(directions, np.float32).reshape(len(cuts), points.shape[1]),
                np.array(cuts, np.float32), np.array(children or [[-1, -1]], np.int64))


def leaves_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of every point."""
    if not len(tree.cuts):
        return np.zeros(len(points), np.int64)
    node = np.zeros(len(points), np.int64)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        side = np.einsum("ij,ij->i", points[inner], tree.directions[at]) >= tree.cuts[at]
        node[inner] = tree.children[at, side.astype(np.int64)]
    return -node - 1


def nearest_leaves(forest: list[Tree], point: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """``(tree, leaf)`` in the order the shared queue reaches them."""
    margins = [(t.directions @ point - t.cuts).tolist() for t in forest]
    children = [t.children.tolist() for t in forest]
    queue, found = [(0.0, i, 0 if len(t.cuts) else -1) for i, t in enumerate(forest)], []
    while queue and len(found) < wanted:
        missed_by, tree, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[tree][node]
            side = margin >= 0
            heapq.heappush(queue, (max(missed_by, abs(margin)), tree, children[tree][node][not side]))
            node = children[tree][node][side]
        found.append((tree, -node - 1))
    return found


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _with_length(vectors: np.ndarray, square: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(square - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack((vectors, rest)).astype(np.float32)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = TREES,
                       share: float = SEARCH_SHARE, seed: int = 7) -> DataFrame:
    """Each query row's ``k`` best other rows by inner product: ``query_id, rank, id_col, score``.

    ``is_query`` is a condition on ``id_col``.  Ranks start at 1, ties go to
    the smaller id, and scores are exact in double precision.  Rows whose id
    or vector is null, whose vector is zero or holds null, NaN or infinite
    components, or whose length is not the table's most common, take no part.
    Repeated ids count as one row.  Trees are grown on up to
    ``SAMPLE_VECTORS`` vectors; every vector is indexed.
    """
    work = Workspace(vectors.sparkSession, "nearest-neighbours")
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    kind = vectors.schema[vector_col].dataType.simpleString()
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & whole & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == sizes["size"])
    same = Window.partitionBy("vector").orderBy("id")
    first = (rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(same))
             .where(F.col("place") <= k + 1))
    asked = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    index = work.save(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                      .join(asked, "vector").withColumn("key", F.col("ids")[0]), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = index.agg(F.count("*"), F.max(square)).first()
    sample = _with_length(_matrix(index.orderBy(F.xxhash64("key")).limit(SAMPLE_VECTORS)
                                  .select("vector").toArrow().column(0)), longest)
    random = np.random.default_rng(seed)
    leaf_size = max(2, LEAF_VECTORS * len(sample) // count)
    forest = spark.sparkContext.broadcast([grow(sample, leaf_size, random) for _ in range(trees)])

    leaves = max(LEAST_LEAVES, math.ceil(share * max(len(t.cuts) + 1 for t in forest.value)))

    def file(batches):
        for batch in batches:
            points = _with_length(_matrix(batch.column("vector")), longest)
            for i, tree in enumerate(forest.value):
                leaf = pa.array(leaves_of(tree, points) * trees + i, pa.int64())
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], names=["leaf", *batch.schema.names])

    def search(batches):
        for batch in batches:
            points = np.column_stack((_matrix(batch.column("vector")), np.zeros(batch.num_rows))).astype(np.float32)
            found = [nearest_leaves(forest.value, p, leaves) for p in points]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            leaf = pa.array([leaf * trees + tree for f in found for tree, leaf in f], pa.int64())
            yield pa.RecordBatch.from_arrays([leaf, *(c.take(pa.array(row)) for c in batch.columns)],
                                             names=["leaf", *batch.schema.names])

    members = work.save(index.select("key", "ids", "vector").mapInArrow(
        file, f"leaf long, key long, ids array<long>, vector {kind}"), "leaves")
    blocks = work.save(members.groupBy("leaf").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    members = members.join(blocks, "leaf").withColumn("block", block).drop("blocks")
    queries = (index.where("asks").select("key", "vector").repartition("key")
               .mapInArrow(search, f"leaf long, key long, vector {kind}")
               .join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    out = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return out.empty_table()
        vectors_, ids = _matrix(held.column("vector")), held.column("ids").to_pylist()
        keys = asking.column("key").to_pylist()
        found = []
        for start in range(0, len(keys), 1000):
            scores = _matrix(asking.column("vector").slice(start, 1000)) @ vectors_.T
            for key, row in zip(keys[start:start + 1000], scores):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                near = [(-row[j], i) for j in np.flatnonzero(row >= least) for i in ids[j]]
                found += [(key, i, -s) for s, i in heapq.nsmallest(k + 1, near)]
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), out)], schema=out)

    near = (queries.groupBy("leaf", "block").cogroup(members.groupBy("leaf", "block"))
            .applyInArrow(rank, "key long, id long, score double").groupBy("key", "id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    asking = (rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
              .join(index.select("vector", "key"), "vector").select("query_id", "key"))
    own = Window.partitionBy("query_id").orderBy("place")
    return (asking.join(near, "key").where("id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
