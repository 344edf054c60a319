"""Exact top-k search by inner product with ball trees.

Components are rounded down to multiples of 1/1024, so scores are exact: in 64
bits where they fit, else in integers of any size, computed only for pairs that
rounded products can't rule out. Every shard of vectors gets a ball tree, which is built
once and kept for all queries. A block of queries descends it together, taking
the node with the largest possible inner product first and leaving out nodes
that cannot beat a query's current k-th score. That score starts from the
block's queries among themselves, is the same in all tasks, and is carried on
from shard to shard.
"""

from __future__ import annotations

import heapq
import math
import operator
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscreen.operators.shared import checkpointed

SCALE = 1024
LEAF_ROWS = 64
#: Components in one shard, and so in one tree.
SHARD_COMPONENTS = 1 << 20
QUERY_BLOCK = 4096
#: From here on, doubles are multiples of 1/1024 already.
WHOLE = 2.0 ** 43


@dataclass
class Ball:
    """A node. Only leaves list their rows."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Halve the rows along the line between two far points until they fit a leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    center = own.mean(axis=0)
    away = np.sqrt(((own - center) ** 2).sum(axis=1))
    if len(rows) <= LEAF_ROWS or not away.any():
        return Ball(center, float(away.max()), rows, ())
    far = own[away.argmax()]
    other = own[((own - far) ** 2).sum(axis=1).argmax()]
    order = np.argsort(own @ (far - other), kind="stable")
    half = len(rows) // 2
    return Ball(center, float(away.max()), rows[:0],
                (ball_tree(vectors, rows[order[:half]]), ball_tree(vectors, rows[order[half:]])))


def _quotient(score) -> float:
    """A score in units of whole components, rounded; infinite beyond a double."""
    try:
        return score / SCALE ** 2
    except OverflowError:
        return math.inf if score > 0 else -math.inf


def _integers(vector: np.ndarray) -> list[int]:
    """Components multiplied by ``SCALE``, exactly."""
    return [int(x) * SCALE if abs(x) >= WHOLE else int(x * SCALE) for x in vector.tolist()]


def order_key(score: int) -> bytes:
    """Bytes that sort like the integers they stand for."""
    size = (score.bit_length() + 7) // 8
    if score < 0:
        return (0x8000 - size).to_bytes(2) + (score + 256 ** size).to_bytes(size)
    return (0x8000 + size).to_bytes(2) + score.to_bytes(size)


class Best:
    """The k best rows of each query so far: score descending, then id ascending."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.largest = np.abs(queries).max(initial=0)
        #: Integers of any size, and minus infinity for none, once a product may not fit 64 bits.
        self.wide = False
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _widen(self) -> None:
        if not self.wide:
            none = self.scores == np.iinfo(np.int64).min
            self.scores, self.wide = self.scores.astype(object), True
            self.scores[none] = -math.inf

    def _last(self, who: np.ndarray) -> np.ndarray:
        """The k-th scores as doubles, in units of whole components."""
        if not self.wide:
            return self.scores[who, -1] / SCALE ** 2
        # Dividing integers by a power of two rounds once; too large ones count as infinite.
        return np.array([_quotient(x) for x in self.scores[who, -1]], np.float64)

    def offer(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score some rows for the queries ``who`` and keep the best."""
        size = max(np.abs(vectors).max(initial=0), 1) * max(self.largest, 1) * SCALE ** 2 * max(vectors.shape[1], 1)
        if size >= 1 << 62:
            self._widen()
            self._offer_wide(who, ids, vectors)
            return
        if size < 1 << 53:
            scores = (self.queries[who] @ vectors.T * SCALE ** 2).astype(np.int64)
        else:
            scores = (self.queries[who] * SCALE).astype(np.int64) @ (vectors.T * SCALE).astype(np.int64)
        last, last_id = self.scores[who, -1:], self.found[who, -1:]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        better &= ids != self.ids[who][:, None]
        hit = np.flatnonzero(better.any(axis=1))
        who, better, scores = who[hit], better[hit], scores[hit]
        if self.wide:
            self._merge(who, better, ids, lambda i, j: int(scores[i, j]))
            return
        low = np.iinfo(np.int64)
        scores = np.concatenate([self.scores[who], np.where(better, scores, low.min)], axis=1)
        found = np.concatenate([self.found[who], np.where(better, ids, low.max)], axis=1)
        order = np.lexsort((found, ~scores))[:, :self.k]
        self.scores[who] = np.take_along_axis(scores, order, axis=1)
        self.found[who] = np.take_along_axis(found, order, axis=1)

    def _offer_wide(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Rule out pairs by rounded products and their largest error; score the others exactly."""
        about = self.queries[who] @ vectors.T
        error = np.outer(self.norms[who], np.sqrt((vectors ** 2).sum(axis=1))) * (vectors.shape[1] + 8) * 2.0 ** -52
        other = ids != self.ids[who][:, None]
        least = np.where(other, np.nan_to_num(about - error, nan=-math.inf, posinf=-math.inf), -math.inf)
        last = self._last(who)
        if len(ids) >= self.k:
            last = np.maximum(last, np.partition(least, -self.k, axis=1)[:, -self.k])
        # Products beyond a double are not numbers or infinite, and never ruled out.
        able = other & ~(about + error < (last - np.abs(last) * 2.0 ** -50)[:, None])
        able |= other & ~np.isfinite(about + error)
        asked = {i: _integers(self.queries[who[i]]) for i in np.flatnonzero(able.any(axis=1)).tolist()}
        offered = {j: _integers(vectors[j]) for j in np.flatnonzero(able.any(axis=0)).tolist()}
        self._merge(who, able, ids, lambda i, j: sum(map(operator.mul, asked[i], offered[j])))

    def _merge(self, who: np.ndarray, able: np.ndarray, ids: np.ndarray, score) -> None:
        for i in np.flatnonzero(able.any(axis=1)).tolist():
            rows = [(-s, f) for s, f in zip(self.scores[who[i]], self.found[who[i]].tolist())]
            rows += [(-score(i, j), int(ids[j])) for j in np.flatnonzero(able[i]).tolist()]
            rows = heapq.nsmallest(self.k, rows)
            self.scores[who[i]] = [-s for s, _ in rows]
            self.found[who[i]] = [f for _, f in rows]

    def search(self, ids: np.ndarray, vectors: np.ndarray, tree: Ball) -> None:
        """Branch and bound over one shard."""
        every = np.arange(len(self.ids))
        heap, made = [(0.0, 0, tree, every)], 0
        while heap:
            _, _, node, who = heapq.heappop(heap)
            bounds = self.queries[who] @ node.center + self.norms[who] * node.radius
            slack = self.norms[who] * (np.sqrt((node.center ** 2).sum()) + node.radius) * 1e-12 * (len(node.center) + 8)
            last = self._last(who)
            able = ~(bounds + slack < last - np.abs(last) * 2.0 ** -50) | ~np.isfinite(bounds + slack)
            who, bounds = who[able], bounds[able]
            if not len(who):
                continue
            if not node.children:
                for at in range(0, len(node.rows), 1024):
                    rows = node.rows[at:at + 1024]
                    self.offer(who, ids[rows], vectors[rows])
            for child in node.children:
                made += 1
                most = (self.queries[who] @ child.center + self.norms[who] * child.radius).max()
                heapq.heappush(heap, (-most, made, child, who))


def _rounded(vectors: np.ndarray) -> np.ndarray:
    """Components rounded down to multiples of ``1 / SCALE``; a double holds these exactly."""
    small = np.abs(vectors) < WHOLE
    return np.where(small, np.floor(np.where(small, vectors, 0) * SCALE) / SCALE, vectors)


def _arrays(batch):
    """Ids and rounded vectors of a batch, for each vector length."""
    vectors = batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    ids, values = batch.column("id").to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield int(length), ids[own], _rounded(values[starts[own][:, None] + np.arange(length)])


def _shard(length: int, parts: list) -> pa.RecordBatch:
    """A shard's ids, vectors and tree. Vectors take four bytes a component where that is exact."""
    ids, vectors = map(np.concatenate, zip(*parts))
    tree = ball_tree(vectors)
    with np.errstate(over="ignore"):
        short = vectors.astype(np.float32)
    vectors = short if (short == vectors).all() else vectors
    return pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([pickle.dumps((ids, vectors, tree))])],
                                      ["length", "shard"])


def _shard_rows(batches):
    waiting: dict[int, list] = {}
    for batch in batches:
        for n, ids, vectors in _arrays(batch):
            step = max(1, SHARD_COMPONENTS // max(n, 1))
            for at in range(0, len(ids), step):
                own = waiting.setdefault(n, [])
                own.append((ids[at:at + step], vectors[at:at + step]))
                if sum(len(x) for x, _ in own) >= step:
                    yield _shard(n, waiting.pop(n))
    for n, own in waiting.items():
        yield _shard(n, own)


def _search_shards(block):
    def run(batches):
        bests = {n: Best(ids, queries, k) for n, (ids, queries, k) in block.value.items()}
        for n, best in bests.items():
            for at in range(0, len(best.ids), 512):
                best.offer(np.arange(len(best.ids)), best.ids[at:at + 512], best.queries[at:at + 512])
            # Only these scores are known, not which task holds the rows: keep them as a floor.
            best.scores[:, :-1] = best.scores[:, -1:]
            best.found[:] = np.iinfo(np.int64).max
        for batch in batches:
            for n, shard in zip(batch.column("length").to_pylist(), batch.column("shard")):
                if n in bests:
                    ids, vectors, tree = pickle.loads(shard.as_buffer())
                    bests[n].search(ids, vectors.astype(np.float64), tree)
        for n, best in bests.items():
            query, place = np.nonzero(best.found != np.iinfo(np.int64).max)
            scores = best.scores[query, place].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[query]), pa.array(best.found[query, place]),
                 pa.array([s if -1 << 63 <= s < 1 << 63 else None for s in scores], pa.int64()),
                 pa.array(map(order_key, scores), pa.binary())], ["query_id", "vec_id", "score", "order_key"])
    return run


def _blocks(queries: DataFrame, k: int):
    """The queries in blocks of bounded size, by vector length."""
    block, seen = {}, 0
    for row in queries.toLocalIterator():
        block.setdefault(len(row.vector), {})[row.id] = row.vector
        seen += 1
        if seen == QUERY_BLOCK:
            yield _block(block, k)
            block, seen = {}, 0
    yield _block(block, k)


def _block(block, k):
    return {n: (np.array(list(own), np.int64), _rounded(np.array(list(own.values()), np.float64).reshape(len(own), n)), k)
            for n, own in block.items()}


def top_products(vectors: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The k best rows for each query: ``(query_id, rank, vec_id, score)``.

    ``queries`` is a condition that picks the query rows. A score is the inner
    product of the components multiplied by 1024 and rounded down. Equal scores
    go to the smaller id. A query is not matched with rows of its own id, only
    with vectors of its length. Vectors that are null or hold null or non-finite
    components take no part. A score beyond a long is null, but ranked by its exact
    value. A repeated query counts once; other repeated rows are candidates each.
    Other columns are ignored.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    rows = (vectors.where(F.col(id_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"), queries.alias("asked"),
                    F.transform(vector_column, lambda x: x.cast("double")).alias("vector")))
    session, found = vectors.sparkSession, None
    shards = checkpointed(rows.select("id", "vector").mapInArrow(_shard_rows, "length int, shard binary"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("order_key"), "vec_id")
    for block in _blocks(rows.where("asked"), k):
        sent = session.sparkContext.broadcast(block)
        best = (shards.mapInArrow(_search_shards(sent), "query_id long, vec_id long, score long, order_key binary")
                .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
        best = checkpointed(best)
        sent.destroy()
        found = best if found is None else found.union(best)
    return found
