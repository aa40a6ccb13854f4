"""Near-duplicate texts by SimHash fingerprints.

Fingerprints within three bits of each other are found through deletion
variants: each half of the 64 bits is indexed once per bit with that bit left
out.  Of two fingerprints that differ in at most three bits, one half differs
in at most one, so both share a variant of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import free_worker, in_slices, saved, table, texts
from orrery.llm.components import connected_components

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
TO_LOWER = bytes.maketrans(UPPER, LOWER)
HALF = np.uint64(0xFFFFFFFF)


def simhash(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words."""
    words = text.encode().translate(TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed=42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    stops = (ends[shingle - 1:] - 1).tolist()
    starts = [0, *ends[:-shingle].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in in_slices(batches, 2 << 20):
            prints = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))],
                                  names=["doc_id", "fp"])

    return texts(docs).mapInArrow(run, "doc_id long, fp long")


def _variants(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all deletion variants and the fingerprint behind each."""
    keys = []
    for half, value in enumerate((prints & HALF, prints >> np.uint64(32))):
        for bit in range(32):
            tag = np.uint64((half * 32 + bit) << 32)
            keys.append(tag | (value & ~np.uint64(1 << bit)))
    return np.concatenate(keys), np.tile(prints, 64)


def links_within(prints: np.ndarray, most: int) -> np.ndarray:
    """Links that connect whatever distinct fingerprints lie within ``most`` bits, as index pairs.

    Each step compares the group with one of its members, so memory stays
    linear; members that are already linked to the first one need no further
    link among themselves, but are still compared with the rest.
    """
    found = []
    label = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= most) + i + 1
        near = near[label[near] != label[i]]
        if len(near):
            near = near[np.unique(label[near], return_index=True)[1]]
            found.append(np.column_stack([np.full(len(near), i), near]))
            label[np.isin(label, label[near])] = label[i]
        if i % 64 == 0 and (label == label[0]).all():
            break
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def fingerprint_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``most`` (up to 3) bits.

    Rows with one variant key are compared in the order of that key, so a task
    holds one key's distinct fingerprints at a time.
    """
    if not 0 <= most <= 3:
        raise ValueError("halves with one wildcard find distances of at most 3")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                keys, owner = _variants(part.view(np.uint64))
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(owner.view(np.int64))],
                                      names=["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_k, held_f = np.empty(0, np.int64), np.empty(0, np.uint64)

        def groups(keys, prints):
            new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            size = np.diff(new)
            pairs = new[:-1][size == 2]
            a, b = prints[pairs], prints[pairs + 1] if len(pairs) else prints[pairs]
            near = np.bitwise_count(a ^ b) <= most
            out = [np.column_stack([a[near], b[near]])]
            for at in np.flatnonzero(size > 2):
                group = prints[new[at]:new[at + 1]]
                out.append(group[links_within(group, most)].reshape(-1, 2))
            links = np.concatenate(out).view(np.int64)
            return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                keys = np.r_[held_k, batch.column(0).to_numpy()]
                prints = np.r_[held_f, batch.column(1).to_numpy().view(np.uint64)]
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield groups(keys[:cut], prints[:cut])
                held_k, held_f = keys[cut:], prints[cut:]
        if len(held_k):
            yield groups(held_k, held_f)

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select("fp").distinct().mapInArrow(spread, "key long, fp long")
            .repartition(parts, "key").sortWithinPartitions("key")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """Group the texts whose fingerprints differ in at most ``most`` bits, also through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group, for every row; texts without words share the fingerprint
    zero.  Rows without a doc_id are left out, as nothing can name them.
    """
    prints = saved(fingerprints(docs.filter("doc_id IS NOT NULL"), shingle), "simhash")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = saved(fingerprint_links(prints, most), "simhash-links")
    linked = connected_components(links)
    named = first.join(linked, first.fp == linked.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    roots = named.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = named.join(roots, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(table(spark, folder, "documents"))
