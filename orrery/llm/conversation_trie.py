"""The prefix trie of conversations: what they share from their first turn on, and what reuse saves.

Each different sequence of first turns is a node.  A node is known by the sum of hashes of its
turns and their places, so long conversations need no task of their own.

Subtree sums come from an Euler tour: every node has an arc that enters it and one that leaves
it, and each arc names the next one.  Ranking that list gives the place of every arc and the
weights from there to the end; the difference between the two arcs of a node belongs to its
subtree.  To rank the list, each task first shortens the chains among the arcs that it holds
itself; joins that double the step each time do the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orrery.llm.common import saved

WEIGHTS = ["steps", "leaves", "saved"]
#: Arcs whose chains are followed at once within a task.
PIECE = 1 << 20
NO_ARC = -1


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` sorted by ``keys`` over all tasks, with an ascending number ``row``."""
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("row", F.monotonically_increasing_id()))


def running_sums(rows: DataFrame, group: str, **sums: Column) -> DataFrame:
    """Add running sums within each group of a stored table that :func:`in_order` has sorted by it.

    A group of any size is summed in as many parts as it was sorted in.
    """
    rows = rows.withColumn("part", F.shiftright("row", 33))
    here = Window.partitionBy("part", group).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "part").agg(*(F.sum(c).alias(f"{n}_before") for n, c in sums.items()))
              .select(group, "part", *(F.sum(f"{n}_before").over(earlier).alias(f"{n}_before") for n in sums))
              .dropna())
    # Only the first group of a part can have begun in an earlier one: a row for each part at most.
    return (rows.select("*", *(F.sum(c).over(here).alias(n) for n, c in sums.items()))
            .join(F.broadcast(before), [group, "part"], "left")
            .select(*(c for c in rows.columns if c != "part"),
                    *((F.col(n) + F.coalesce(f"{n}_before", F.lit(0))).alias(n) for n in sums)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: ``conv_id``, ``depth``, ``n_bytes``, and keys of the turns up to it and before it."""
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("tie"))
    rows = saved(in_order(rows, "conv_id", "turn", "role", "text", "tie").select(
        "conv_id", "row", F.octet_length("text").cast("long").alias("n_bytes"),
        *(F.xxhash64(F.lit(s), "role", "text").alias(f"turn_{s}") for s in "ab")), "turns")
    placed = saved(running_sums(rows, "conv_id", depth=F.lit(1)).select("*", *(
        F.shiftrightunsigned(F.xxhash64(f"turn_{s}", "depth"), 1).cast("decimal(20,0)").alias(f"own_{s}")
        for s in "ab")), "turns-placed")
    key = lambda total: F.pmod(total, F.lit(1 << 62)).cast("long")
    return running_sums(placed, "conv_id", **{f"sum_{s}": F.col(f"own_{s}") for s in "ab"}).select(
        "conv_id", "depth", "n_bytes", *(key(F.col(f"sum_{s}")).alias(s) for s in "ab"),
        *(key(F.col(f"sum_{s}") - F.col(f"own_{s}")).alias(f"up_{s}") for s in "ab"))


def follow_chains(arc: np.ndarray, after: np.ndarray, weights: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the list from every arc until it leaves these arcs.

    Returns the arc reached outside, the weights on the way there, and which arcs no other one
    of these names as its next.
    """
    order = np.argsort(arc)
    at = np.minimum(np.searchsorted(arc, after, sorter=order), len(arc) - 1)
    inside = arc[order[at]] == after
    here = np.arange(len(arc))
    to = np.where(inside, order[at], here)
    first = np.ones(len(arc), bool)
    first[to[inside]] = False
    way = np.where(inside, weights, 0)
    while (to[to] != to).any():
        way, to = way + way[:, to], to[to]
    return after[to], way + weights[:, to], first


def tour_sums(arcs: DataFrame) -> DataFrame:
    """Rank a list: ``arc``, and each weight summed from that arc to the end of the list.

    ``arcs`` has ``arc``, ``after`` (the next arc, -1 at the end) and the weights.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def shortened() -> pa.RecordBatch:
            arc, after, *weights = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            held.clear()
            after, weights, first = follow_chains(arc, after, np.stack(weights))
            return pa.record_batch([pa.array(x) for x in (arc, after, *weights, first)],
                                   names=["arc", "after", *WEIGHTS, "first"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PIECE:
                yield shortened()
        if any(b.num_rows for b in held):
            yield shortened()

    schema = ", ".join(f"{c} long" for c in ("arc", "after", *WEIGHTS)) + ", first boolean"
    pieces = saved(arcs.select("arc", "after", *WEIGHTS).repartitionByRange("arc").mapInArrow(run, schema), "tour")
    # Chains enter a piece at its first arcs alone, so these lead to one another.
    ends = saved(pieces.filter("first").drop("first"), "tour-ends")

    def joined(rows: DataFrame) -> DataFrame:
        """``rows`` taken on to where the arc that they lead to leads."""
        on = ends.select(F.col("arc").alias("after"), F.col("after").alias("beyond"),
                         *(F.col(w).alias(f"{w}_on") for w in WEIGHTS))
        return rows.join(on, "after", "left").select(
            "arc", F.coalesce("beyond", F.lit(NO_ARC)).alias("after"),
            *((F.col(w) + F.coalesce(f"{w}_on", F.lit(0))).alias(w) for w in WEIGHTS))

    while not ends.filter(F.col("after") != NO_ARC).isEmpty():
        ends = saved(joined(ends), "tour-ends")
    return joined(pieces.drop("first")).drop("after")


def _id_digests(ends: DataFrame, most: int = 50_000) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every key (a, b).

    Ids are joined where they are sorted; the task that hashes a key reads them piece by piece.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            starts = np.union1d(np.r_[0, cuts], np.arange(0, len(ids), most))[:len(ids)]
            pieces = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(starts, np.r_[starts[1:], len(ids)])]
            yield pa.record_batch([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]),
                                   pa.array(pieces, pa.string())], names=["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if key:
            yield _digest_rows([(*key, state.hexdigest())])

    keys = ["a", "b", "conv_id"]
    return (ends.select(keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInArrow(join, "a long, b long, first long, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r)) for r in rows], pa.schema(
        [("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists every ``conv_id``; one without turns belongs to the root alone.  Turns
    are ordered by ``turn`` (null first), equal ones by role and text; a null role or text is empty
    and rows without a conv_id take no part.  Repeated rows are repeated turns.  Without any
    conversation there is no node.

    ``conv_id`` is the smallest conversation that begins with the node's turns, which with
    ``depth`` names the node; ``parent_conv_id`` that of its parent.  ``n_convs``, ``n_children``
    and ``n_leaves`` count conversations, children and childless nodes of the subtree.
    ``saved_tokens`` is what reusing the node and its subtree saves: bytes of each last turn for
    every conversation but one.  ``ends_sha256`` digests the conversations that end here, and
    ``place`` is the place of the node in a depth-first walk of its arcs, from 0.
    """
    spark = turns.sparkSession
    rows = saved(_prefixes(turns), "prefixes")
    ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = saved(ids.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{s}", F.lit(0)).alias(s) for s in "ab")), "conversation-ends")

    columns = ["a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs", "n_bytes"]
    inner = rows.groupBy("a", "b").agg(
        *(F.min(c).alias(c) for c in ("up_a", "up_b", "conv_id", "depth")), F.count("*").alias("n_convs"),
        F.max("n_bytes").alias("n_bytes"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        "*", *(F.lit(0).cast("long").alias(c) for c in ("a", "b", "depth", "n_bytes")),
        *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")))
    nodes = saved(in_order(inner.select(columns).union(root.select(columns)), "conv_id", "depth")
                  .withColumnRenamed("row", "node"), "trie-nodes")

    # Every node at depth 1 has the same parent, which needs no join.
    top = nodes.filter("depth = 0").first()
    over = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
                        F.col("conv_id").alias("parent_conv_id"))
    at_top = nodes.filter("depth = 1").select(
        "*", *(F.lit(top and top[c]).cast("long").alias(n) for c, n in (("node", "parent"), ("conv_id", "parent_conv_id"))))
    placed = saved(nodes.filter("depth > 1").join(over, ["up_a", "up_b"]).select(at_top.columns).union(at_top)
                   .drop("up_a", "up_b"), "trie-parents")
    children = saved(running_sums(saved(in_order(placed.select("parent", "node"), "parent", "node"), "trie-children"),
                                  "parent", nth=F.lit(1)).select("parent", "node", "nth"), "trie-siblings")

    # Arc 2n enters node n, arc 2n + 1 leaves it.  What a node counts for lies on the arc that leaves it.
    n_children = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    top_row = nodes.filter("depth = 0").drop("up_a", "up_b").select(
        "*", *(F.lit(None).cast("long").alias(n) for n in ("parent", "parent_conv_id")))
    whole = saved(placed.unionByName(top_row).join(n_children, "node", "left").select(
        "*", F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own_saved")).fillna(0, ["n_children"]), "trie")
    sibling = children.select("parent", (F.col("nth") - 1).alias("nth"), F.col("node").alias("sibling"))
    then = children.join(sibling, ["parent", "nth"], "left").select(
        "node", F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("after"))
    leave = whole.join(then, "node", "left").select(
        (F.col("node") * 2 + 1).alias("arc"), F.coalesce("after", F.lit(NO_ARC)).alias("after"), F.lit(1).alias("steps"),
        F.col("leaf").alias("leaves"), F.col("own_saved").alias("saved"))
    enter = children.filter("nth = 1").select((F.col("parent") * 2).alias("arc"), (F.col("node") * 2).alias("after")).union(
        whole.filter("leaf = 1").select(F.col("node") * 2, F.col("node") * 2 + 1))
    arcs = leave.union(enter.select("arc", "after", F.lit(1), F.lit(0), F.lit(0))).select(
        *(F.col(c).cast("long").alias(c) for c in ("arc", "after", *WEIGHTS)))

    entering = F.col("arc") % 2 == 0
    between = tour_sums(arcs).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        *(F.sum(F.when(entering, F.col(w)).otherwise(-F.col(w))).alias(w) for w in ("leaves", "saved")),
        F.max("steps").alias("to_end"))
    n_arcs = 2 * whole.count()
    digests = _id_digests(ends)
    return whole.join(between, "node").join(digests, ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved") + F.col("own_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        (F.lit(n_arcs) - F.col("to_end")).alias("place"))
