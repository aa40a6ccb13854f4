"""Nearest vectors by cosine through learnt partitions.

A neighbour graph of a bounded sample is cut into parts of equal size.  A small
classifier learns in which parts the neighbours of a vector lie.  It files every
vector under its likeliest part and sends each query to its most probable ones,
where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, saved, table


class Router(NamedTuple):
    """A softmax classifier over parts and how much probability a query has to reach."""

    weights: np.ndarray
    bias: np.ndarray
    reach: float

    def probabilities(self, units: np.ndarray) -> np.ndarray:
        scores = units @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, part): the most probable parts of each row that reach ``reach`` together."""
        shares = self.probabilities(units)
        order = np.argsort(-shares, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(shares, order, 1), 1)
        take = np.c_[np.ones(len(units), bool), sums[:, :-1] < self.reach]
        rows, ranks = np.nonzero(take)
        return rows, order[rows, ranks]


def _nearest(units: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the ``count`` nearest of ``among`` for each row, itself left out."""
    out = []
    for at in range(0, len(units), 1000):
        near = units[at:at + 1000] @ among.T
        near[near > 1 - 1e-6] = -2
        out.append(np.argpartition(-near, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, units: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` of equal size with few links between them.

    Starts from a tree of median splits; then nodes move to where most of their
    neighbours are, best gains first, as far as each part has room.
    """
    n, room = len(units), -(-len(units) // parts)
    order, split = np.arange(n), [np.arange(n)]
    while len(split) < parts:
        split.sort(key=len)
        block = split.pop()
        centred = units[block] - units[block].mean(0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        block = block[np.argsort(centred @ axis, kind="stable")]
        split += [block[:len(block) // 2], block[len(block) // 2:]]
    label = np.empty(n, np.int64)
    for i, block in enumerate(split):
        label[block] = i
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(order, graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes[order, best] - votes[order, label]
        sizes, moved = np.bincount(label, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if sizes[best[i]] < 1.1 * room and sizes[label[i]] > 0.9 * room:
                sizes[best[i]] += 1
                sizes[label[i]] -= 1
                label[i] = best[i]
                moved += 1
        if not moved:
            break
    return label


def fit_router(units: np.ndarray, parts: int, neighbours: int = 10, recall: float = 0.97,
               steps: int = 300) -> Router:
    """Learn the parts of a sample of unit vectors and how far queries must reach for ``recall``."""
    count = min(neighbours, len(units) - 1)
    if parts < 2 or count < 1:
        return Router(np.zeros((units.shape[1], 1)), np.zeros(1), 1.0)
    graph = _nearest(units, units, count)
    label = balanced_parts(graph, units, parts)
    target = np.zeros((len(units), parts))
    np.add.at(target, (np.repeat(np.arange(len(units)), count), label[graph].ravel()), 1 / count)
    weights, bias, speed = np.zeros((units.shape[1], parts)), np.zeros(parts), [0.0, 0.0]
    for _ in range(steps):
        error = Router(weights, bias, 1).probabilities(units) - target
        speed[0] = 0.9 * speed[0] - 4.0 * (units.T @ error / len(units) + 1e-5 * weights)
        speed[1] = 0.9 * speed[1] - 1.0 * error.mean(0)
        weights, bias = weights + speed[0], bias + speed[1]
    # Vectors are filed by the classifier, so the reach is measured on where it files neighbours.
    shares = Router(weights, bias, 1).probabilities(units)
    filed = shares.argmax(1)
    order = np.argsort(-shares, axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    before = np.take_along_axis(np.cumsum(np.take_along_axis(shares, order, 1), 1), place, 1) - shares
    needed = np.take_along_axis(before, filed[graph[:, :min(5, count)]], 1)
    return Router(weights, bias, float(np.quantile(needed, recall)) + 1e-9)


def _vectors(column, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dims)


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, count: int = 5, sample_rows: int = 8_000,
                      part_rows: int = 4_000, block_rows: int = 20_000, max_parts: int = 256) -> DataFrame:
    """For each row of ``queries`` its ``count`` nearest rows of ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision, best
    first and ties to the smaller id; rows with the query's own id are left out.  The index is
    learnt from at most ``sample_rows`` vectors; every vector is filed in it.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite components take no part.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v")).filter(
            F.col("vec_id").isNotNull() & sound & F.exists("v", lambda x: x != 0))

    # Bounded by sample_rows vectors.
    sample = [r["v"] for r in clean(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    lengths = np.bincount([len(v) for v in sample])
    dims = int(lengths.argmax())
    units = np.array([v for v in sample if len(v) == dims])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = clean(vectors).filter(F.size("v") == dims)
    total = rows.count()
    router = fit_router(units, int(min(max_parts, max(1, total // part_rows))))

    def file(batches: Iterator[pa.RecordBatch], as_query: bool) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4 << 20):
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            norms = values / np.linalg.norm(values, axis=1, keepdims=True)
            if as_query:
                own, part = router.probes(norms)
            else:
                own, part = np.arange(len(values)), router.probabilities(norms).argmax(1)
            packed = [values[i].tobytes() for i in own.tolist()]
            yield pa.record_batch([batch.column(0).take(pa.array(own)), pa.array(part.astype(np.int64)),
                                   pa.array(packed, pa.binary())], names=["vec_id", "part", "v"])

    filed = saved(rows.mapInArrow(lambda b: file(b, False), "vec_id long, part long, v binary"), "neighbours")
    # One row per part; large parts are searched in several blocks.
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    blocks = F.create_map(*[F.lit(int(x)) for k, n in sizes.items() for x in (k, -(-n // block_rows))])
    index = filed.withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), blocks[F.col("part")].cast("long")))
    asked = (clean(queries).filter(F.size("v") == dims)
             .mapInArrow(lambda b: file(b, True), "vec_id long, part long, v binary")
             .withColumn("block", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.coalesce(blocks[F.col("part")], F.lit(1)).cast("long") - 1))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, all_held = held.column("vec_id").to_numpy(), _vectors(held.column("v"), dims)
            norms = np.sqrt((all_held * all_held).sum(1))
            units = all_held / norms[:, None]
            for at in range(0, len(asked), 256):
                part = asked.slice(at, 256)
                own, wanted = part.column("vec_id").to_numpy(), _vectors(part.column("v"), dims)
                length = np.sqrt((wanted * wanted).sum(1))
                rough = (wanted / length[:, None]) @ units.T
                rough[own[:, None] == ids[None, :]] = -9
                k = min(count, len(ids))
                least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
                q, i = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -5))
                score = (wanted[q] * all_held[i]).sum(1) / (length[q] * norms[i])
                order = np.lexsort((ids[i], -score, q))
                q, i, score = q[order], i[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                take = place < count
                found.append((own[q[take]], ids[i[take]], score[take]))
        columns = [np.concatenate([f[c] for f in found] or [np.empty(0, t)]) for c, t in
                   enumerate((np.int64, np.int64, np.float64))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = asked.groupBy("part", "block").cogroup(index.groupBy("part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every row whose vec_id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter("vec_id % 50 = 0"))
