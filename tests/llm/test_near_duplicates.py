"""SimHash groups against a comparison of all pairs, and the parts below them."""

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from orrery.llm.components import connected_components
from orrery.llm.simhash import links_within, near_duplicates, simhash


def plain_simhash(text: str, n: int = 3) -> int:
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    if not w:
        return 0
    grams = [" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))]
    h = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("text", ["", " \n", "one", "One two", "a b c", "a b c d a b c d", "Äb É x y z ß w"])
def test_simhash_follows_its_definition(text):
    assert simhash(text) == plain_simhash(text)


def test_groups_equal_those_of_all_pairs(make_docs, words):
    base = words(1, 400)
    texts = [base, base.replace(" ", "  ", 3), base + " end", None, "", "one", "ONE", *(words(i, 60) for i in range(2, 30))]
    texts += [" ".join(base.split()[i:]) for i in range(1, 12)]
    docs = make_docs([*enumerate(texts), (None, "no id")])
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_simhash(t or "") for t in texts]
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(enumerate(prints))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 3


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_links_connect_what_is_near():
    r = np.random.default_rng(0)
    prints = np.unique(np.array([5 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in r.integers(0, 60, (200, 2))], np.uint64))
    links = links_within(prints, 3)
    assert len(links) == len(prints) - 1
    assert (np.bitwise_count(prints[links[:, 0]] ^ prints[links[:, 1]]) <= 3).all()


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(201, 200), (200, 201), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys([*range(50, 60), 100], 50), 200: 200, 201: 200}


def test_texts_under_a_repeated_id_are_kept_by_group(spark, make_docs, words):
    a, b, c = words(1, 80), words(2, 80), words(3, 80)
    docs = make_docs([(5, a), (5, b), (5, b), (7, a), (3, c), (9, c), (None, a)])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, a), (5, b), (3, c), (0, a)])
