"""Exact search for the vectors with the largest inner products, by two cover trees.

Queries and data are both indexed.  Every node of a tree has a centre and a
radius that covers its vectors, so a pair of nodes bounds the score of every
pair of vectors below it.  Both trees are descended together, the most
promising pairs first.  A pair is left out, with all below it, when its bound
is less than the worst score in the lists of the queries below its node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128


@dataclass
class Node:
    """Vectors ``rows`` of a matrix within ``radius`` of ``centre``, none longer than ``longest``.

    For queries, ``worst`` is the lowest score that ends the list of one of them.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf


def _node(points: np.ndarray, rows: np.ndarray) -> Node:
    centre = points[rows].mean(axis=0)
    lengths = np.linalg.norm(points[rows], axis=1)
    return Node(rows, centre, float(np.linalg.norm(points[rows] - centre, axis=1).max()), float(lengths.max()))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Divide vectors into balls of half the radius, and these again, down to small or single-valued leaves.

    The centres of a level lie farther apart than the radius they cover.
    Where vectors lie so far apart that most balls would hold few of them, the
    node is cut into leaves along its widest direction.
    """
    node = _node(points, np.arange(len(points)) if rows is None else rows)
    if len(node.rows) <= LEAF or node.radius == 0:
        return node
    reach, left, parts = node.radius / 2, node.rows, []
    while len(left) and len(node.rows) - len(left) >= (len(parts) - 8) * (LEAF // 4):
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= reach * reach
        parts.append(left[near])
        left = left[~near]
    if len(left):
        parts = _halves(points, node.rows)
    node.children = [cover_tree(points, part) for part in parts]
    return node


def _halves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    own = points[rows] - points[rows].mean(axis=0)
    far = own[np.argmax((own**2).sum(axis=1))]
    order = np.argsort(own @ far, kind="stable")
    return [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def _bounds(group: Node, nodes: list[Node]) -> np.ndarray:
    """For each of ``nodes``, a score that no vector of it exceeds with any query of ``group``."""
    centres = np.array([n.centre for n in nodes])
    radii, longest = np.array([(n.radius, n.longest) for n in nodes]).T
    own, sizes = np.linalg.norm(group.centre), np.linalg.norm(centres, axis=1)
    by_place = centres @ group.centre + group.radius * sizes + radii * own + group.radius * radii
    for_rounding = 1e-9 * (own + group.radius) * (sizes + radii)
    return np.minimum(by_place, group.longest * longest) + for_rounding


class Search:
    """The lists of the ``k`` best rows of ``data`` for each query: ``ids`` and ``scores``, ties to smaller ids.

    Id -1 and an infinitely low score fill short lists.  A query does not find
    the row of its own id.  ``products`` counts the scores computed.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), -1, np.int64)
        self.products = 0
        if len(queries) and len(data):
            self._meet(cover_tree(queries), cover_tree(data))
        self.ids[np.isneginf(self.scores)] = -1

    def _meet(self, group: Node, node: Node) -> None:
        """Search the data below ``node`` for all queries below ``group``."""
        if not group.children and not node.children:
            return self._compare(group, node)
        parts = node.children or [node]
        for own in group.children or [group]:
            bounds = _bounds(own, parts)
            for i in np.argsort(-bounds):
                if bounds[i] < own.worst:
                    break  # the parts left have lower bounds still
                self._meet(own, parts[i])
        if group.children:
            group.worst = min(own.worst for own in group.children)

    def _compare(self, group: Node, node: Node) -> None:
        """Score the vectors of two leaves, for those queries whose list can still change."""
        most = self.queries[group.rows] @ node.centre + self.lengths[group.rows] * node.radius
        most += 1e-9 * self.lengths[group.rows] * (np.linalg.norm(node.centre) + node.radius)
        own = group.rows[most >= self.scores[group.rows, -1]]
        step = max(1, (1 << 18) // max(1, len(own)))  # equal vectors can make a leaf large
        for start in range(0, len(node.rows) if len(own) else 0, step):
            rows = node.rows[start : start + step]
            scores = self.queries[own] @ self.data[rows].T
            self.products += scores.size
            scores[self.query_ids[own][:, None] == self.data_ids[rows]] = -np.inf
            better = np.flatnonzero((scores >= self.scores[own, -1:]).any(axis=1))
            who = own[better]
            merged = np.hstack([self.scores[who], scores[better]])
            names = np.hstack([self.ids[who], np.broadcast_to(self.data_ids[rows], (len(who), len(rows)))])
            order = np.lexsort((names, -merged), axis=1)[:, : self.k]
            self.scores[who], self.ids[who] = np.take_along_axis(merged, order, 1), np.take_along_axis(names, order, 1)
        group.worst = float(self.scores[group.rows, -1].min())


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return ids, out


def search_vectors(queries: DataFrame, data: DataFrame, k: int, data_block: int = 1 << 15, query_block: int = 1 << 12) -> DataFrame:
    """The ``k`` vectors of ``data`` with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of double); other
    columns are ignored.  Ties go to the smaller vec_id, and a query never
    finds a row of its own id.  Vectors or ids that are null take no part, and
    neither do vectors with a null or non-finite component; shorter vectors
    count as filled up with zeros.  Rows are dealt to blocks by a hash of their
    id, and each pair of a query block and a data block is one task with two
    trees; the best of all blocks are ranked together.  Whole-numbered
    vectors have exact scores while these stay below 2^53.
    """
    usable = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    queries, data = queries.where(usable).select("vec_id", "vector"), data.where(usable).select("vec_id", "vector")
    data_blocks, query_blocks = -(-data.count() // data_block) or 1, -(-queries.count() // query_block) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        (query_ids, a), (data_ids, b) = _matrix(left), _matrix(right)
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
        best = Search(a, query_ids, b, data_ids, k)
        found = np.isfinite(best.scores)
        return pa.table({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best.ids[found], "score": best.scores[found]})

    left = dealt(queries, "q", query_blocks, "d", data_blocks).groupBy("q", "d")
    right = dealt(data, "d", data_blocks, "q", query_blocks).groupBy("q", "d")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
