"""Quality rules on repeated text inside a document, from a suffix array over its words.

The longest common prefix of neighbours in the suffix array gives, for every
word, the longest passage from there that the document holds elsewhere too.
The spans of these passages are exactly those of all maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, table, texts
from orrery.llm.words import hash_words

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


class Windows:
    """Fingerprints of all windows of a sequence, from sums of weighted values modulo two primes."""

    PRIMES = (2_147_483_629, 2_147_483_647)

    def __init__(self, values: np.ndarray):
        self.sums, self.powers = [], []
        values = values.astype(np.uint64)
        for prime, base in zip(self.PRIMES, (1_000_003, 998_244_353)):
            powers = np.ones(len(values) + 1, np.uint32)
            done = 1
            while done < len(powers):
                more = powers[:len(powers) - done][:done]
                powers[done:done + len(more)] = more.astype(np.uint64) * pow(base, done, prime) % prime
                done += len(more)
            sums = (values % prime + 1) * powers[:-1] % prime
            np.cumsum(sums, out=sums)
            self.sums.append(np.r_[0, sums % prime].astype(np.uint32))
            self.powers.append(powers)

    def same(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether the windows of ``size`` values from ``a`` and from ``b`` are equal, for each pair."""
        low, high = np.minimum(a, b), np.maximum(a, b)
        equal = np.ones(len(a), bool)
        for prime, sums, powers in zip(self.PRIMES, self.sums, self.powers):
            part = lambda at: (sums[at + size].astype(np.uint64) + prime - sums[at]) % prime
            equal &= part(low) * powers[high - low] % prime == part(high)
        return equal


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on stand elsewhere in the same text too.

    ``words`` holds the word hashes of texts one after the other, text i at
    ``first[i]:first[i+1]``.  The suffix array comes from prefix doubling: ranks by 1, 2, 4, …
    words, where only suffixes that still tie are sorted again.  Neighbours are then compared by
    fingerprints of their windows, so memory stays in proportion to the words.
    """
    if not len(words):
        return np.zeros(0, np.int64)
    small = np.int32  # a slice holds fewer words than that
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes), dtype=small), sizes)
    place = np.arange(len(words), dtype=small) + text  # each text ends with a sign of its own
    n = len(words) + len(sizes)
    order = np.lexsort((words, text)).astype(small)
    new = np.r_[True, (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])]
    del text
    rank = np.empty(n, small)
    rank[first[1:] + np.arange(len(sizes))] = len(words) + np.arange(len(sizes))

    def parts(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the group of each row starts, and whether it has more rows."""
        starts = np.flatnonzero(new).astype(small)
        many = np.diff(starts, append=small(len(new)))
        return np.repeat(starts, many), np.repeat(many > 1, many)

    start, more = parts(new)
    rank[place[order]] = start
    tied = place[order][more]
    del order, start, more, new
    first_words, step = Windows(rank), 1
    while len(tied):
        order = np.lexsort((rank[tied + small(step)], rank[tied])).astype(small)
        tied = tied[order]
        del order
        own, after = rank[tied], rank[tied + small(step)]
        fresh = np.r_[True, own[1:] != own[:-1]]
        new = fresh | np.r_[True, after[1:] != after[:-1]]
        del after
        start, more = parts(new)
        rank[tied] = own + start - parts(fresh)[0]
        tied = tied[more]
        step *= 2
    suffixes = np.argsort(rank, kind="stable").astype(small)
    del rank
    near = np.flatnonzero(first_words.same(suffixes[:-1], suffixes[1:], 1))
    a, b = suffixes[near], suffixes[near + 1]
    del suffixes, near
    common = np.zeros(len(a), small)
    # Each pass halves the step; texts end with signs of their own, so no passage runs over an end.
    while step:
        for at in range(0, len(a), 1 << 20):
            x, y, found = (v[at:at + (1 << 20)] for v in (a, b, common))
            fits = np.flatnonzero(np.maximum(x, y) + found + step <= n)
            same = first_words.same(x[fits] + found[fits], y[fits] + found[fits], step)
            found[fits[same]] += small(step)
        step >>= 1
    longest = np.zeros(n, small)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[place].astype(np.int64)


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words."""
    at = np.flatnonzero(longest >= least)
    depth = np.zeros(len(longest) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + longest[at], -1)
    return np.cumsum(depth[:-1]) > 0


def repetition_rules(docs: DataFrame, least_words: int = 10, most_covered: float = 0.5,
                     most_words: int = 100) -> DataFrame:
    """Measure the repetition in each text and judge it.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words in three-word windows that
    the text holds twice), covered_words (words in repeated passages of ``least_words`` words
    or more), longest_repeat, base_failed (under 50 words, or over half of them in repeated
    windows) and kept.  A text is kept if the base rules hold, passages cover at most
    ``most_covered`` of its words and none is longer than ``most_words``.  A null text has no words.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "covered_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1 << 20):
            data = batch.column(1).to_pylist()
            words = hash_words(data)
            longest = longest_repeats(words.hash, words.first)
            letters = np.frombuffer(words.data, np.uint8)
            points = np.r_[0, np.cumsum((letters & 0xC0) != 0x80)]
            bounds = np.cumsum([0, *(len(t) + 1 for t in data)])
            per_text = lambda x: (s := np.r_[0, np.cumsum(x)])[words.first[1:]] - s[words.first[:-1]]
            symbols = np.r_[0, np.cumsum(IS_SYMBOL[letters])]
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in data]
            top = [int(longest[a:b].max(initial=0)) for a, b in zip(words.first, words.first[1:])]
            yield pa.record_batch([batch.column(0), *(pa.array(np.asarray(c, np.int64)) for c in (
                np.diff(words.first), per_text(points[words.end] - points[words.start]),
                symbols[bounds[1:]] - symbols[bounds[:-1]], [len(x) - len(set(x)) for x in lines],
                per_text(covered(longest, 3)), per_text(covered(longest, least_words)), top))], names=names)

    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))
    found = rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (
        F.col("covered_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= most_words))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdicts for the whole ``documents`` table."""
    return repetition_rules(table(spark, folder, "documents"))
