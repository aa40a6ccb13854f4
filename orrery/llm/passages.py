"""Removal of passages that an earlier document holds too.

Recurring windows of words are confirmed over the whole corpus by counts of
hashes.  Documents are dealt to shards of bounded size; each shard compiles an
Aho-Corasick automaton of the recurring phrases that concern it and streams its
documents through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.common import free_worker, in_slices, table
from orrery.llm.words import Words, hash_words, window_hashes

#: Words of the short runs that stand for the windows around them.
RUN = 5


def _anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words the smallest hash of the short runs in it.

    Equal windows have equal anchors, and neighbouring windows mostly share one.
    """
    runs = window_hashes(hashes, min(RUN, size))
    least, span, want = runs, 1, size - min(RUN, size) + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the first word, text number and anchor of every window inside one text."""
    anchors = _anchors(words.hash, size)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[:len(anchors)] == text[size - 1:]) if len(anchors) else np.empty(0, np.int64)
    return inside, text[inside], anchors[inside]


def _texts(column) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _locate(words: Words, ids: np.ndarray, size: int, phrases: np.ndarray, owners: np.ndarray,
            most_phrases: int = 1 << 17) -> np.ndarray:
    """Which words lie in a phrase whose smallest document id is below that of their own text.

    ``phrases`` holds sorted window hashes and ``owners`` those ids.  Each word is spelt as one of
    256 letters, which keeps automata small and quick.  The letters of a phrase are read where one text
    has it; the automaton then finds every place in all texts that is spelt so, and these
    places are compared with the hashes of the phrases.  An automaton takes at most
    ``most_phrases`` phrases, so its memory is bounded however much recurs.
    """
    gone = np.zeros(len(words.hash) + 1, np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    hashes = window_hashes(words.hash, size).view(np.int64)
    if not len(hashes) or not len(phrases):
        return gone[:-1] > 0
    # The letter 0 behind each text stands in no phrase.
    place = np.arange(len(text)) + text
    letters = np.zeros(len(text) + len(words.first), "<u4")
    letters[place] = (words.hash >> np.uint64(56)) + np.uint64(1)
    spelt = letters.tobytes().decode("utf-32-le")
    at = np.minimum(np.searchsorted(phrases, hashes), len(phrases) - 1)
    known = np.flatnonzero((phrases[at] == hashes) & (text[:len(hashes)] == text[size - 1:]))
    examples = place[known[np.unique(at[known], return_index=True)[1]]].tolist()
    hits = [np.empty(0, np.int64)]
    for low in range(0, len(examples), most_phrases):
        automaton = ahocorasick.Automaton()
        for start in examples[low:low + most_phrases]:
            automaton.add_word(spelt[start:start + size], 0)
        automaton.make_automaton()
        hits.append(np.fromiter(chain.from_iterable(automaton.iter(spelt)), np.int64)[::2])
    # Phrases of two automata may be spelt alike.
    begin = np.searchsorted(place, np.unique(np.concatenate(hits)) - size + 1)
    begin = begin[(phrases[at[begin]] == hashes[begin]) & (owners[at[begin]] < ids[text[begin]])]
    gone[begin] += 1
    gone[begin + size] -= 1
    return np.cumsum(gone[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 13, more: tuple[str, ...] = (),
                             layout: bool = False, shard_bytes: int = 4 << 20) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that an earlier document holds too.

    Earlier means a smaller doc_id.  Windows are judged on the texts as they came.  Returns
    doc_id, n_words, n_removed and kept (the words left, joined by one blank) for every row, and
    the columns named in ``more``.  With ``layout``, kept is the text as it stood without the removed
    words.  A null text has no words; rows without a doc_id stay whole and
    remove nothing elsewhere; rows that share a doc_id remove nothing from each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.struct(F.lit(0).alias("-"), *more).alias("more"))
    volume = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-volume // shard_bytes))
    # Both grouped steps below read these rows as they are, so that Spark shuffles the texts once.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)))
    named = dealt.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("shard", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in in_slices(batches, 2 << 20):
            _, text, found = _windows(hash_words(_texts(batch.column(1))), window)
            order = np.lexsort((found, text))
            text, found = text[order], found[order]
            new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])][:len(found)]
            yield pa.record_batch([_signed(found[new]), batch.column(0).take(pa.array(text[new]))],
                                  names=["anchor", "shard"])

    spread = named.mapInArrow(anchors, "anchor long, shard long")
    recurring = spread.groupBy("anchor").count().filter("count > 1").select("anchor")
    near = spread.join(recurring, "anchor", "left_semi").distinct()

    def candidates(texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Windows with a recurring anchor, with the smallest document of the shard and the span to its largest."""
        found = []
        texts = texts.filter(pc.and_(pc.is_valid(texts.column("doc_id")), pc.is_valid(texts.column("text"))))
        wanted = marks.column("anchor").to_numpy()
        for batch in in_slices(texts.to_batches() if len(wanted) else [], 4 << 20):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            words = hash_words(_texts(batch.column("text")))
            at, text, anchor = _windows(words, window)
            fits = np.isin(anchor.view(np.int64), wanted)
            hashes = window_hashes(words.hash, window)[at[fits]].view(np.int64) if fits.any() else at[:0]
            found.append((hashes, ids[text[fits]]))
        hashes, ids = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        edge = np.r_[True, hashes[1:] != hashes[:-1], True] if len(hashes) else np.zeros(1, bool)
        first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
        number = texts.column("shard")[0].as_py() if len(texts) else 0
        return pa.table({"shard": np.full(len(first), number, np.int64), "phrase": hashes[first],
                         "low": ids[first], "span": ids[last] - ids[first]})

    held = dealt.groupBy("shard").cogroup(near.groupBy("shard")).applyInArrow(
        candidates, "shard long, phrase long, low long, span long")
    # In the order of their smallest document, the first shard of a phrase names its owner.
    owner = F.first("low").over(Window.partitionBy("phrase").orderBy("low"))
    confirmed = (held.withColumn("owner", owner).filter("owner < low + span")
                 .select("shard", "phrase", "owner"))

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        phrases, owners = marks.column("phrase").to_numpy(), marks.column("owner").to_numpy()
        order = np.argsort(phrases)
        ids = np.array([np.iinfo(np.int64).min if i is None else i for i in texts.column("doc_id").to_pylist()])
        words = hash_words(_texts(texts.column("text")))
        gone = _locate(words, ids, window, phrases[order], owners[order])
        kept = []
        bounds = np.cumsum([0, *(len(t) + 1 for t in _texts(texts.column("text")))]).tolist()
        for a, b, left, right in zip(words.first.tolist(), words.first[1:].tolist(), bounds, bounds[1:]):
            edge = np.flatnonzero(np.diff(gone[a:b].view(np.int8), prepend=0)) + a
            cuts = [left, *words.start[edge].tolist(), right - 1]
            stay = [words.data[s:e] for s, e in zip(cuts[::2], cuts[1::2])]
            kept.append(b"".join(stay) if layout else b" ".join(b" ".join(stay).split()))
        removed = np.r_[0, np.cumsum(gone)]
        return pa.table([texts.column("doc_id"), pa.array(np.diff(words.first)),
                         pa.array(removed[words.first[1:]] - removed[words.first[:-1]]),
                         pa.array(kept, pa.binary()).cast(pa.string()), texts.column("more")],
                        names=["doc_id", "n_words", "n_removed", "kept", "more"])

    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit("").alias("kept"), "more").schema
    cleaned = dealt.groupBy("shard").cogroup(confirmed.groupBy("shard")).applyInArrow(remove, schema)
    return cleaned.select("doc_id", "n_words", "n_removed", "kept", *(f"more.{c}" for c in more))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of every row of ``documents``, as counts and a digest."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
