"""Packing of tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence give full sequences first.  The rest pieces
are a cutting-stock problem: a linear program over patterns, ways to fill one
sequence with piece sizes, solved by column generation on the histogram of
sizes.  The histogram and the patterns have a bounded size however many
documents there are; documents take their places in the patterns by their rank
within a size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, saved, table, texts
from orrery.llm.tokens import tokenizer_file, word_encoder


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with pieces, by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = int(np.searchsorted(sizes, room, "right"))
        if fits:
            worth = values[:fits] + best[room - sizes[:fits]]
            if worth[k := int(worth.argmax())] > best[room] + 1e-12:
                best[room], last[room] = worth[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern so that all pieces have a place: (times, {size: pieces}).

    Column generation runs until the linear program is proven to be within half a sequence
    or a ten-thousandth of its best value.  Patterns are rounded down; first fit decreasing
    places the few pieces left.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0))
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    while True:
        amounts, prices = inverse @ wanted, inverse.sum(0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + 1e-9 or amounts.sum() * (1 - 1 / worth) <= max(0.5, 1e-4 * amounts.sum()):
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    times = np.floor(np.maximum(amounts, 0) + 1e-6).astype(int)
    left = wanted.astype(int) - (columns @ times).astype(int)
    while (left < 0).any():  # rounding errors of the program; take one use of a pattern back
        times[np.flatnonzero((columns[left < 0].max(0) > 0) & (times > 0))[0]] -= 1
        left = wanted.astype(int) - (columns @ times).astype(int)
    plan = [(int(n), {int(s): int(k) for s, k in zip(sizes, columns[:, j]) if k})
            for j, n in enumerate(times) if n]
    open_bins: list[list] = []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            place = next((b for b in open_bins if b[0] >= size), None)
            if place is None:
                open_bins.append(place := [capacity, Counter()])
            place[0] -= size
            place[1][size] += 1
    return plan + [(1, dict(b[1])) for b in open_bins]


def _pieces(docs: DataFrame, tokenizer: str, length: int, step: int, end_id: int, keep_ids: bool
            ) -> DataFrame:
    """Pieces of all documents with their size class and their rank in it within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches, 1 << 20):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    size = -(-len(piece) // (4 * step)) * step
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 task, min(size, length), seen[size], piece))
                    seen[size] += 1
            *columns, pieces = zip(*rows)
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if keep_ids:
                values = np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)
                ends = np.cumsum([0, *columns[2]]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, values))
            yield pa.record_batch(arrays, names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "place"]
    schema = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * keep_ids
    names += ["ids"] * keep_ids
    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, step: int = 8,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Pack every document, its ids followed by ``end_id``, into sequences of ``length`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset and, with ``keep_ids``, the ids.  Pieces of a sequence follow each other from
    offset 0 without gaps; what is left of it is padding.  Piece sizes are planned in steps of
    ``step`` tokens.  A null text is an empty document, which is its end id alone.
    """
    pieces = saved(_pieces(docs, tokenizer, length, step, end_id, keep_ids), "packing")
    counts = pieces.groupBy("task", "size").count()
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}

    runs, taken, sequence = [], Counter(), 0
    units = {-(-size // step): n for size, n in demand.items()}
    of_unit = {-(-size // step): size for size in demand}
    for times, pattern in plan_patterns(units, -(-length // step)):
        for unit, each in pattern.items():
            size = of_unit[unit]
            runs.append((size, taken[size], taken[size] + times * each, each, sequence))
            taken[size] += times * each
        sequence += times
    # At most one row for each size and pattern, and there are about as many patterns as sizes.
    places = pieces.sparkSession.createDataFrame(
        runs, "size long, from_rank long, to_rank long, each long, first_sequence long")
    ranked = pieces.join(starts, ["task", "size"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(F.broadcast(places), "size").filter("rank >= from_rank AND rank < to_rank")
    placed = placed.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - from_rank) div each"))
    order = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
        *["ids"] * keep_ids)


def packed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          keep_ids=False)
