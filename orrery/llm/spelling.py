"""Spelling variants: words that differ by one letter, found through the nodes of two tries.

A trie of all words and one of all reversed words number every beginning and every ending.
Cutting a word at a position gives a pair of numbers: the beginning before it and the ending
after it.  Words that share a pair with one letter skipped in both differ in that letter alone;
words that share a pair with a letter skipped in one of them differ by an inserted letter.  So
equality joins on pairs of integers find exactly the words one letter apart.

A trie is numbered in sorted order, each task walking its own range of words.  Where two ranges
meet, the first words of the later one may continue nodes of the earlier one; those few nodes
(one path for each range) are matched afterwards.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.common import free_worker, in_slices, saved, texts

RUN = re.compile("[a-zÀ-ÿ]+")
#: Words that a task counts before it hands the counts on.
MOST_WORDS = 200_000


def shared_length(a: str, b: str) -> int:
    """How many letters two words begin with alike."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` (occurrences in all texts) of words with enough letters and occurrences.

    Words are runs of Latin letters; only A-Z are lower-cased.  A null text has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                    names=["word", "n"])
            counts.clear()
            return batch

        for batch in in_slices(batches, 4 << 20):
            for text in batch.column(0).to_pylist():
                # Lower-casing bytes changes A-Z alone.
                counts.update(w for w in RUN.findall(text.encode().lower().decode()) if len(w) >= least_length)
                if len(counts) > MOST_WORDS:
                    yield rows()
        yield rows()

    return (texts(docs).select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def trie_nodes(words: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Number the trie of the different strings in ``words`` (word, more columns).

    Returns the rows with ``id`` (which ascends with the words) and ``nodes`` (the numbers of all
    beginnings of the word, the empty one first), and a small table of nodes that have a second
    number: ``node`` and ``same_as``.
    """
    others = [c for c in words.columns if c != "word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        row, node = part << 40, part << 40
        last, path = "", [node]
        for batch in batches:
            flat, ends = [], [0]
            for word in batch.column("word").to_pylist():
                kept = shared_length(last, word)
                path = path[:kept + 1] + list(range(node + 1, node + 1 + len(word) - kept))
                node += len(word) - kept
                last = word
                flat += path
                ends.append(len(flat))
            ids = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            nodes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
            yield pa.record_batch([ids, nodes, *(batch.column(c) for c in ("word", *others))],
                                  names=["id", "nodes", "word", *others])

    schema = ", ".join(["id long", "nodes array<long>", "word string",
                        *(f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields if f.name != "word")])
    rows = saved(words.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(run, schema), name)
    ends = (rows.groupBy(F.shiftright("id", 40).alias("part"))
            .agg(*(f(F.struct("word", "nodes"), "id").alias(c) for f, c in ((F.min_by, "first"), (F.max_by, "last"))))
            .orderBy("part").collect())
    # One path for each range of words, whatever their number.
    same: dict[int, int] = {}
    word, path = "", []
    for r in ends:
        first, final = r["first"], r["last"]
        if path:
            same |= zip(first["nodes"][:shared_length(word, first["word"]) + 1], path)
        word, path = final["word"], [same.get(n, n) for n in final["nodes"]]
    pairs = words.sparkSession.createDataFrame(list(same.items()), "node long, same_as long")
    return rows, pairs


def _joined_up(pairs: DataFrame, column: str, same: DataFrame) -> DataFrame:
    """``pairs`` with one number for each node of ``column``."""
    twice = F.broadcast(same.withColumnRenamed("node", column))
    return pairs.join(twice, column, "left").withColumn(column, F.coalesce("same_as", column)).drop("same_as")


def words_one_letter_apart(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every ordered pair of different strings in ``words`` (word, n) that are one letter apart.

    Returns ``words`` with an ``id`` that ascends with the word, and the pairs: ``id``, ``n``,
    ``near`` (the id of the other word) and ``near_n``.  Words that share a pair of nodes around a
    skipped letter are all one letter apart, and no more than the alphabet has letters.
    """
    forward, same_start = trie_nodes(words, "words-forward")
    backward, same_end = trie_nodes(forward.select(F.reverse("word").alias("word"), F.col("id").alias("word_id")),
                                    "words-backward")
    letters = F.split("word", "")
    # Skipping any letter of "ll" gives the same word: only the first one counts.
    new = F.transform(letters, lambda c, i: (i == 0) | (F.get(letters, i - 1) != c))
    both = saved(forward.join(backward.select(F.col("word_id").alias("id"), F.reverse("nodes").alias("ends")), "id")
                 .select("id", "n", F.col("nodes").alias("starts"), "ends", new.alias("new")), "words-nodes")

    def pairs(*columns) -> DataFrame:
        found = both.select("id", "n", F.inline(F.arrays_zip(*columns)))
        return _joined_up(_joined_up(found, "start", same_start), "end", same_end)

    size = F.size("starts")
    skipped = pairs(F.slice("starts", 1, size - 1).alias("start"), F.slice("ends", 2, size - 1).alias("end"),
                    F.col("new").alias("new"))
    whole = pairs(F.col("starts").alias("start"), F.col("ends").alias("end"))
    near = skipped.select("start", "end", F.col("id").alias("near"), F.col("n").alias("near_n"), "new")
    replaced = skipped.join(near, ["start", "end"]).filter("id != near").select("id", "n", "near", "near_n")
    longer = whole.join(near.filter("new"), ["start", "end"]).select("id", "n", "near", "near_n")
    shorter = longer.select(F.col("near").alias("id"), F.col("near_n").alias("n"), F.col("id").alias("near"),
                            F.col("n").alias("near_n"))
    return forward.select("id", "word", "n"), replaced.union(saved(longer, "words-inserted")).union(shorter)


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of every word in ``words`` (word, n).

    ``form`` is the most frequent word one letter away (the first in code-point order of equally
    frequent ones) if it occurs at least ``times`` as often, ``form_n`` its count, ``root`` the
    last word reached by following forms, and ``n_near`` the number of words one letter away.
    """
    rows, pairs = words_one_letter_apart(words)
    best = pairs.groupBy("id").agg(F.count("*").alias("n_near"), F.max(F.struct("near_n", -F.col("near"))).alias("best"))
    near = saved(rows.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.near_n") >= times * F.col("n"), -F.col("best.col2")).alias("form_id")), "words-near")
    up = near.filter("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    # Counts grow by ``times`` with every step, which bounds their number; each round doubles the steps made.
    most = near.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times)))) + 1):
        further = up.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        up = saved(up.join(further, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id")),
                   "words-roots")
    names = near.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = up.join(near.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").drop("root_id")
    return (near.join(names, "form_id", "left").join(roots, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
