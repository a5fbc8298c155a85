"""Exact search for the vectors with the largest inner products, by two cover trees.

Queries meet candidates in blocks of bounded size, each pair of blocks in one task.  There,
both sides are indexed by a cover tree: a node covers its vectors within a radius of its
centre, and its children do so within smaller ones.  Walking both trees together, a pair of
nodes is left out when no inner product between them can reach the worst score that counts
for any of the queries below the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropmart.llm.tables import read

TOP = 20
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Vectors in a leaf, and by how much the radius shrinks from a node to its children.
LEAF, SHRINK = 64, 0.7
#: After so many children in a row with few vectors, the rest counts as scattered.
TRIES = 32
SCALE = 64


@dataclass
class Node:
    """Vectors within ``radius`` of ``centre``; a leaf has no children."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Index ``vectors``: every child covers what is near the first vector not yet covered."""
    if members is None:
        members = np.arange(len(vectors))
    own = vectors[members]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(members, centre, distance.max(initial=0.0))
    if len(members) <= LEAF or node.radius == 0:
        return node
    left, single, failed = np.ones(len(members), bool), [], 0
    while left.any() and failed < TRIES:
        first = np.flatnonzero(left)
        far = ((own[first] - own[first[0]]) ** 2).sum(axis=1)
        near = first[far <= (SHRINK * node.radius) ** 2]
        left[near] = False
        if len(near) == len(members):
            return node
        if len(near) > LEAF // 4:
            node.children.append(cover_tree(vectors, members[near]))
            failed = 0
        else:
            single.append(members[near])
            failed += 1
    single.append(members[left])
    if sum(map(len, single)):  # scattered vectors share leaves, whose radius is their real one
        rest = np.concatenate(single)
        for part in np.array_split(rest, -(-len(rest) // LEAF)):
            around = vectors[part].mean(axis=0)
            reach = np.sqrt(((vectors[part] - around) ** 2).sum(axis=1)).max()
            node.children.append(Node(part, around, reach))
    return node


class Search:
    """Best ``top`` candidates of each query; ties go to the smaller id."""

    def __init__(self, query_ids, queries, ids, vectors, top: int):
        self.query_ids, self.queries, self.top = query_ids, queries, top
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.scores = np.full((len(queries), top), -np.inf)
        self.found = np.full((len(queries), top), len(ids))  # rows of self.ids, in id order

    def run(self) -> pd.DataFrame:
        self._visit(cover_tree(self.queries), [cover_tree(self.vectors)])
        query, place = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query_id": self.query_ids[query],
                             "vec_id": self.ids[self.found[query, place]],
                             "score": self.scores[query, place].astype(np.int64)})

    def _visit(self, queries: Node, nodes: list[Node]) -> None:
        """Walk ``nodes`` for the queries below one query node, the most promising first."""
        length = np.linalg.norm(queries.centre)
        centres = np.stack([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        most = (centres @ queries.centre + queries.radius * np.linalg.norm(centres, axis=1)
                + radii * (length + queries.radius)) + 1e-6 * (1 + abs(centres @ queries.centre))
        for i in np.argsort(-most, kind="stable"):
            if most[i] < self.scores[queries.members, -1].min():
                break
            node = nodes[i]
            if queries.children and (not node.children or queries.radius > node.radius):
                for child in queries.children:
                    self._visit(child, [node])
            elif node.children:
                self._visit(queries, node.children)
            else:
                self._compare(queries.members, node.members)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        for at in range(0, len(rows), 1024):
            part = rows[at:at + 1024]
            score = self.queries[queries] @ self.vectors[part].T
            score[self.query_ids[queries][:, None] == self.ids[part]] = -np.inf
            query, place = np.nonzero(score >= self.scores[queries, -1:])
            if not len(query):
                continue
            better = np.unique(query)
            own = queries[better]
            query = np.concatenate([np.repeat(better, self.top), query])
            score = np.concatenate([self.scores[own].ravel(), score[query[len(own) * self.top:], place]])
            found = np.concatenate([self.found[own].ravel(), part[place]])
            order = np.lexsort((found, -score, query))
            best = order[np.searchsorted(query[order], better)[:, None] + np.arange(self.top)]
            self.scores[own], self.found[own] = score[best], found[best]


def top_products(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` candidates of each query by inner product, other than the query itself.

    Both sides have an integer ``vec_id`` (not NULL) and a ``vector`` of whole numbers as
    doubles, whose products stay below 2^53; only vectors of equal length are compared.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id.
    """
    def blocks(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    query_blocks, candidate_blocks = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
                           .alias(other))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        sides = [(side["vec_id"].to_numpy(), np.stack(side["vector"]).astype(float))
                 for side in (queries, candidates)]
        return Search(*sides[0], *sides[1], top).run()

    by = ["length", "query_block", "candidate_block"]
    best = (dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
            .groupBy(*by).cogroup(
                dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
                .groupBy(*by))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id")
                               .orderBy(F.col("score").desc(), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``SCALE``, rounded down.

    Rows without an id or embedding, or with a NULL or non-finite component, are left out.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (embeddings.where(F.col("vec_id").isNotNull() & value.isNotNull() & usable
                             & (F.size(value) > 0))
            .select("vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)
                                          .cast("double")).alias("vector")))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best 20 partners of every 20th row of ``embeddings`` among all its rows."""
    vectors = whole_vectors(read(spark, source_dir, "embeddings"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 64)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""
