"""Token ids, decoding and packing against the tokenizers library."""

import zlib

import numpy as np
import pytest

from orrery.llm.chunk_reuse import ChunkEncoder, encode_and_decode
from orrery.llm.packing import pack_documents, plan_patterns
from orrery.llm.tokens import WordEncoder, load_tokenizer, tokenizer_file

ODD = ["", " ", "\n", "a", " a", "a ", "a  b", "a\n\nb", "a \n b", "\ta\t", "don't we'll 'S", "x<|endoftext|>y z",
       "\x1c a\x1cb!\x1c!", "ΑΣ ΟΔΟΣ σ", "日本 語 １２ ３", "a b　c   d", "é é ́x", "ſ K ǆ", "ab" * 3000, None]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name, words):
    path = tokenizer_file(name)
    library, texts = load_tokenizer(path), [t or "" for t in ODD] + [words(i, 900) for i in range(5)] * 2
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    data = [t.encode() for t in texts]
    for encoder in (WordEncoder(path, most_words=40), ChunkEncoder(WordEncoder(path), most_chunks=9, mean_words=16)):
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.ids(data)] == want


def test_decoding_equals_the_library(make_docs, words):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*ODD, words(3, 500), words(3, 500)]
    library = load_tokenizer(path)
    for r in encode_and_decode(make_docs(texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_every_token_has_one_place(make_docs, words):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD, *(words(i, 5 + 13 * i) for i in range(60)), words(99, 3000)]
    rows = pack_documents(make_docs(texts), path, length=256, step=8).collect()
    library, found, sequences = load_tokenizer(path), {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        pieces = sorted(found[i], key=lambda r: r.start)
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        assert [x for p in pieces for x in p.ids] == ids and {p.doc_tokens for p in pieces} == {len(ids)}
        assert [p.start for p in pieces] == [256 * k for k in range(len(pieces))]
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert sum(r.length for r in rows) > 0.9 * 256 * len(sequences)


def test_no_documents(make_docs):
    assert pack_documents(make_docs([]), tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_patterns_place_every_piece_near_the_bound():
    demand = {s: 10 + (s * 37) % 91 for s in range(1, 65)}
    plan = plan_patterns(demand, 64)
    assert all(sum(s * n for s, n in p.items()) <= 64 for _, p in plan)
    assert {s: sum(t * p.get(s, 0) for t, p in plan) for s in demand} == demand
    assert sum(t for t, _ in plan) <= 1.03 * sum(s * n for s, n in demand.items()) / 64 + 2
