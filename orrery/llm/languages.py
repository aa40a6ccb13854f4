"""Languages of texts: multinomial naive Bayes over hashed character n-grams.

N-grams of one to four letters, a blank at either end of a word included, are counted for
every language by all tasks and summed by Spark.  The matrix of log-probabilities (languages
x buckets) is small and travels to every task, which scores texts in batches.

Nothing is cut: a text of any length is worked through in blocks.  Rows without a language
teach nothing; without any labelled text every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import free_worker, in_slices, table, texts
from orrery.llm.toxicity import held_out

BUCKETS = 1 << 15
SIZES = (1, 2, 3, 4)
BLANK = 32
UNKNOWN = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else BLANK for c in map(chr, range(0x110000))], np.uint32)


def gram_blocks(batch: list[str], block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The n-grams of all texts, a block of characters at a time.

    Yields the texts that the block touches, where each begins in it, and per n-gram size the
    bucket of the n-gram that starts at each character (``BUCKETS`` where none does).
    """
    codes = np.frombuffer("".join(f" {t} " for t in batch).encode("utf-32-le"), np.uint32)
    first = np.cumsum([0, *(len(t) + 2 for t in batch)])
    for at in range(0, len(codes), block):
        size = min(block, len(codes) - at)
        chars = np.append(letters()[codes[at:at + size + SIZES[-1] - 1]], np.full(SIZES[-1], BLANK, np.uint32))
        blank, found = chars == BLANK, []
        inner = np.zeros(size, bool)
        for n in SIZES:
            if n > 2:
                inner = inner | blank[n - 2:n - 2 + size]
            hashes = np.full(size, n, np.uint32)
            for i in range(n):
                hashes = (hashes ^ chars[i:i + size]) * np.uint32(0x9E3779B1)
                hashes ^= hashes >> np.uint32(15)
            # An n-gram lies in one word with its blanks: none inside, and not blanks alone.
            no_gram = inner | (blank[:size] & blank[n - 1:n - 1 + size] if n <= 2 else False)
            found.append(np.where(no_gram, BUCKETS, hashes % np.uint32(BUCKETS)).astype(np.int32))
        touched = np.arange(np.searchsorted(first, at, "right") - 1, np.searchsorted(first, at + size))
        yield touched, np.maximum(first[touched] - at, 0), found


class LanguageModel:
    """Languages, their log-probabilities for every bucket, and the logarithms of their shares."""

    def __init__(self, names: list[str], counts: np.ndarray, docs: np.ndarray, smoothing: float = 0.1):
        self.names = names
        rates = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * BUCKETS)
        self.matrix = np.zeros((len(names), BUCKETS + 1), np.float32)
        self.matrix[:, :BUCKETS] = np.log(rates)
        self.shares = np.log(docs / docs.sum())

    def predict(self, batch: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability.

        Every letter stands in n-grams of four sizes, which are no independent witnesses, so
        the sum of the log-probabilities is divided by four.
        """
        if not self.names:
            return [UNKNOWN] * len(batch), np.zeros(len(batch))
        sums, grams = np.zeros((len(self.names), len(batch))), np.zeros(len(batch), np.int64)
        for touched, start, found in gram_blocks(batch):
            grams[touched] += np.add.reduceat((found[0] < BUCKETS).astype(np.int64), start)
            for buckets in found:
                for sum_, row in zip(sums, self.matrix):
                    sum_[touched] += np.add.reduceat(row[buckets], start, dtype=np.float64)
        logs = sums / len(SIZES) + self.shares[:, None]
        best = logs.argmax(0)
        chance = 1 / np.exp(logs - logs.max(0)).sum(0)
        return ([self.names[b] if n else UNKNOWN for b, n in zip(best, grams)], np.where(grams > 0, chance, 0.0))


def fit_languages(docs: DataFrame, most_languages: int = 200) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) with a language.

    The model must fit into every task, so more than ``most_languages`` different values of
    ``lang`` are an error: such a column doesn't name languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    shares = labelled.groupBy("lang").count().orderBy("lang").limit(most_languages + 1).collect()
    if len(shares) > most_languages:
        raise ValueError(f"more than {most_languages} different languages")
    names = [r["lang"] for r in shares]
    number = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        counts = np.zeros((len(names), BUCKETS + 1), np.int64)
        for batch in in_slices(batches, 2 << 20):
            langs, found = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                for _, _, sizes in gram_blocks([t for t, own in zip(found, langs) if own == lang]):
                    for buckets in sizes:
                        counts[number[lang]] += np.bincount(buckets, minlength=BUCKETS + 1)
        for i, row in enumerate(counts[:, :BUCKETS]):
            at = np.flatnonzero(row)
            yield pa.record_batch([pa.array(np.full(len(at), i, np.int32)), pa.array(at.astype(np.int32)),
                                   pa.array(row[at])], names=["language", "bucket", "n"])

    total = np.zeros((len(names), BUCKETS))
    if names:
        # At most most_languages x BUCKETS rows.
        sums = (labelled.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket")
                .agg(F.sum("n").alias("n")).toArrow())
        total[sums["language"].to_numpy(), sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return LanguageModel(names, total, np.array([r["count"] for r in shares], float))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in in_slices(batches, 2 << 20):
            names, scores = model.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the whole ``documents`` table, learnt from two thirds of its labels."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
