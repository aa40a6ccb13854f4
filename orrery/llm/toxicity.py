"""Toxicity of texts from a weighted word list, matched by Aho-Corasick.

Letters that only look different are folded first.  Weights, and phrases that
excuse a listed word, come from labelled texts; the sum of the weights found is
normalised by the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import free_worker, in_slices, table, texts

#: Look-alike letters, digits and signs, and the Latin letters that they stand for.
LOOKS_LIKE = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j",
              "ѕ": "s", "к": "k", "м": "m", "т": "t", "н": "h", "в": "b", "ԁ": "d", "ո": "n", "ɡ": "g",
              "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
              "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOKS_LIKE)
WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced by the letters that they stand for."""
    return text.lower().translate(FOLD)


def stems(text: str, least: int = 4, most: int = 9) -> set[str]:
    """The words of a text, whole and cut to ``least`` … ``most`` letters."""
    words = set(WORD.findall(fold(text)))
    return {w for w in words if len(w) >= least} | {w[:k] for k in range(least, most + 1) for w in words
                                                     if len(w) > k}


class Lexicon:
    """Listed word beginnings with their weights, excused phrases, and the scale of the scores."""

    def __init__(self, weights: dict[str, float], excused: frozenset[str] = frozenset(),
                 scale: tuple[float, float] = (0.0, 1.0)):
        self.weights, self.excused, self.scale = weights, excused, scale

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def matches(self, text: str) -> Iterator[tuple[str, str]]:
        """Listed beginnings in a folded text, each with the phrase of the words around it."""
        if not self.weights:
            return
        if "automaton" not in self.__dict__:
            self.automaton = ahocorasick.Automaton()
            for stem in self.weights:
                self.automaton.add_word(stem, stem)
            self.automaton.make_automaton()
        longest: dict[int, str] = {}
        for end, stem in self.automaton.iter(text):
            start = end - len(stem) + 1
            if not start or not text[start - 1].isalnum():
                longest[start] = stem
        for start, stem in longest.items():
            before = WORD.findall(text[max(0, start - 60):start])[-1:]
            after = WORD.findall(text[start:start + 120])[:2]
            yield stem, " ".join(before + after)

    def load(self, text: str) -> float:
        """The weight found in a text for its length: the root of the length keeps single words
        in long texts visible and long texts from gathering weight by chance."""
        text = fold(text)
        total = sum(self.weights[s] for s, phrase in self.matches(text) if phrase not in self.excused)
        return total / (1 + len(text) / 5000) ** 0.5

    def score(self, text: str) -> float:
        base, slope = self.scale
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, base + slope * self.load(text)))))


def _fit_scale(loads: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the labels on the loads, slightly held back."""
    x = np.column_stack([np.ones(len(loads)), loads])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + np.diag([1e-6, 1e-2])
        change = np.linalg.solve(curve, x.T @ (labels - p) - np.array([0, 1e-2]) * beta)
        beta += change
        if np.abs(change).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_lexicon(docs: DataFrame, labels: DataFrame, most_texts: int = 16_000,
                least_texts: int = 4, min_weight: float = 3.0) -> Lexicon:
    """Learn a lexicon from labelled texts: ``labels`` has doc_id and toxic (1 or 0).

    At most ``most_texts`` labelled texts are used, half of each label where there are
    enough, taken in the order of a hash of their id.  A stem is listed if at least
    ``least_texts`` toxic texts have it in different phrases and its log odds reach
    ``min_weight``; of stems that begin alike the shortest stands for all.  Phrases around listed words that occur
    in clean texts but in no toxic one are excused.  The words and phrases that reach the driver come
    from the sample alone.  Labels that repeat a doc_id count once, as toxic if one of them is.
    """
    rated = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    part = lambda label: (rated.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                          .limit(most_texts // 2))
    # Bounded by most_texts rows of two numbers.
    chosen = F.broadcast(part(0).union(part(1)))
    sample = texts(docs).join(chosen, "doc_id").select("text", F.col("toxic").cast("long"))
    sample = sample.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        found, n = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                found[toxic].update(stems(text))
                n[toxic] += 1
        found[0][""], found[1][""] = n
        keys = list(found[0].keys() | found[1].keys())
        yield pa.record_batch([pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64())
                                                              for c in found)], names=["stem", "clean", "toxic"])

    try:
        counts = (sample.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem")
                  .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist())
        total = counts.filter("stem = ''").first()
        if not total or not total["toxic"] or not total["clean"]:
            return Lexicon({})
        odds = (F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1.0))
                - F.log((F.col("clean") + 0.5) / (total["clean"] + 1.0)))
        best = (counts.filter(F.col("toxic") >= least_texts).withColumn("weight", odds)
                .filter(F.col("weight") >= min_weight).orderBy("stem").collect())
        counts.unpersist()
        known = {r["stem"]: r for r in best}

        def found(lexicon: Lexicon) -> DataFrame:
            """Listed words in the sample, each with its phrase and the label of its text."""
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rows = {(s, p, t) for text, t in zip(*(c.to_pylist() for c in batch.columns))
                            for s, p in lexicon.matches(fold(text))}
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("stem", "phrase", "toxic"), r)) for r in rows],
                        pa.schema([("stem", pa.string()), ("phrase", pa.string()), ("toxic", pa.int64())]))

            return sample.mapInArrow(run, "stem string, phrase string, toxic long")

        # Copies of one toxic text repeat all its words in the same phrases; a toxic word has many.
        phrases = {r["stem"]: r["n"] for r in found(Lexicon(dict.fromkeys(known, 0.0))).filter("toxic = 1")
                   .groupBy("stem").agg(F.countDistinct("phrase").alias("n")).collect()}
        begins = Counter()
        for stem, n in phrases.items():
            for k in range(4, len(stem) + 1):
                begins[stem[:k]] += n
        strong = [s for s in known if begins[s] >= max(least_texts, 0.8 * known[s]["toxic"])]
        weights: dict[str, float] = {}
        for stem in sorted(strong, key=lambda s: (len(s), s)):
            if not any(stem[:k] in weights for k in range(4, len(stem))):
                weights[stem] = float(known[stem]["weight"])
        for stem in list(weights):  # the whole word instead of its beginning where only that occurs
            while longer := [s for s in strong if s[:-1] == stem
                             and (known[s]["toxic"] >= 0.95 * known[stem]["toxic"]
                                  or known[s]["toxic"] >= 0.5 * known[stem]["toxic"]
                                  and known[s]["weight"] >= known[stem]["weight"] + 1)]:
                del weights[stem]
                stem = max(longer, key=lambda s: known[s]["toxic"])
                weights[stem] = float(known[stem]["weight"])
        excused = (found(Lexicon(weights)).groupBy("phrase")
                   .agg(F.max("toxic").alias("toxic"), F.count("*").alias("n"))
                   .filter("toxic = 0 AND n > 1").orderBy("phrase").collect())
        lexicon = Lexicon(weights, frozenset(r["phrase"] for r in excused))

        def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [lexicon.load(t) for t in batch.column(0).to_pylist()]
                yield pa.record_batch([pa.array(found, pa.float64()), batch.column(1)], names=["load", "toxic"])

        rows = sample.mapInArrow(loads, "load double, toxic long").collect()
        # Both labels count as they do among all labelled texts.
        share = {r["toxic"]: r["n"] for r in rated.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        x, y = (np.array([r[k] for r in rows], float) for k in ("load", "toxic"))
        base, slope = _fit_scale(x, y)
        base += math.log(share[1] / share[0]) - math.log(max(y.sum(), 1) / max((1 - y).sum(), 1))
        return Lexicon(weights, lexicon.excused, (base, slope))
    finally:
        sample.unpersist()


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in in_slices(batches, 2 << 20):
            scores = [lexicon.score(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in in_slices(batches, 2 << 20):
            yield batch.filter(pa.array([lexicon.score(t or "") < least for t in batch.column(at).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id="doc_id"):
    """True for the third of the ids whose labels only serve to test."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table with a lexicon learnt from two thirds of ``labels``."""
    docs = table(spark, folder, "documents")
    lexicon = fit_lexicon(docs, table(spark, folder, "labels").filter(~held_out()))
    return score_texts(docs, lexicon).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
