"""BPE encoding that reuses the ids of passages which documents share.

Texts are cut at content-defined places, so a shared passage gives the same
chunks wherever it stands.  A chunk is encoded once and reused; then each join
is checked by encoding the words on both sides of it together, and chunks whose
join disagrees are merged and encoded anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, table, texts, worker_state
from orrery.llm.tokens import WordEncoder, tokenizer_file, word_encoder

MIX = np.uint64(0x9E3779B97F4A7C15)


def content_cuts(data: bytes, mean_words: int = 128) -> list[int]:
    """Blanks at which to cut: those where a hash rolled over the eight bytes before them is small.

    Only blanks between two other visible bytes count, so a cut never splits white space.
    """
    if len(data) < 10:
        return []
    letters = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(letters[8:-1] == 32) + 8
    at = at[(letters[at - 1] > 32) & (letters[at + 1] > 32)]
    window = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return at[(window[at - 8] * MIX) < np.uint64((1 << 64) // mean_words)].tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; ``most_chunks`` bounds the table of known chunks."""

    def __init__(self, words: WordEncoder, most_chunks: int = 50_000, mean_words: int = 128):
        self.words, self.most, self.mean_words = words, most_chunks, mean_words
        self.known: dict[bytes, bytes] = {}

    def _agree(self, joins: list[tuple[bytes, bytes]]) -> list[bool]:
        """Whether the words before and after each join have the same ids together as apart."""
        if not joins:
            return []
        apart = self.words.ids([w for join in joins for w in join])
        both = self.words.tokenizer.encode_batch_fast([(a + b).decode() for a, b in joins],
                                                      add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() == a + b
                for x, a, b in zip(both, apart[::2], apart[1::2])]

    def ids(self, data: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        chunks = []
        for text in data:
            cuts = [0, *content_cuts(text, self.mean_words), len(text)]
            chunks.append([text[a:b] for a, b in zip(cuts, cuts[1:])])
        joins = [(a[a.rfind(b" ") :] if b" " in a else a, b[: b.find(b" ", 1)] if b" " in b[1:] else b)
                 for parts in chunks for a, b in zip(parts, parts[1:])]
        agree = iter(self._agree(joins))
        for at, parts in enumerate(chunks):
            merged = parts[:1]
            for part in parts[1:]:
                if next(agree):
                    merged.append(part)
                else:
                    merged[-1] += part
            chunks[at] = merged
        new = [*{c for parts in chunks for c in parts} - self.known.keys()]
        if len(self.known) + len(new) > self.most:
            self.known = {c: i for parts in chunks for c in parts if (i := self.known.get(c)) is not None}
        self.known.update(zip(new, self.words.ids(new)))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in chunks]


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded``, the text that the ids stand for.

    ``tokenizer`` is the path of a tokenizers file.  Ids and decoded text equal those of
    the tokenizers library on the whole text without added special tokens; a null text is
    an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state().setdefault("chunks", {})
        if tokenizer not in known:
            known[tokenizer] = ChunkEncoder(word_encoder(tokenizer))
        encoder, library = known[tokenizer], known[tokenizer].words.tokenizer
        tokens = {i: t for t, i in library.get_vocab().items()}
        for batch in in_slices(batches, 4 << 20):
            packed = encoder.ids(batch.column(1).to_pylist())
            values = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            lists = [np.frombuffer(p, "<u4").tolist() for p in packed]
            if library.decoder is None:
                decoded = [" ".join(map(tokens.__getitem__, x)) for x in lists]
            else:
                decoded = library.decode_batch(lists, skip_special_tokens=False)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, values),
                                   pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for all ``documents``."""
    coded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
