"""Words one letter apart against a comparison of all pairs."""

import random

import pytest

from orrery.llm.spelling import count_words, spelling_variants, words_one_letter_apart


def apart(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def counts():
    r = random.Random(5)
    words = {"".join(r.choices("abé", k=r.randint(1, 6))) for _ in range(260)} | {"aaaa", "aaaaa", "a", "b", "ÿ"}
    return {w: r.choice([2, 3, 30, 30, 400, 5000]) for w in words}


def test_pairs_equal_all_comparisons(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    ids, pairs = words_one_letter_apart(words)
    name = {r.id: r.word for r in ids.collect()}
    found = [(name[r.id], name[r.near]) for r in pairs.collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in counts for b in counts if apart(a, b)}


def test_forms_and_roots(spark, counts):
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = {a: [b for b in counts if apart(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}
    assert len(rows) == len(counts)
    for r in rows:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n_near, r.n) == (form.get(r.word), root, len(near[r.word]), counts[r.word])
        assert r.form_n == counts.get(r.form)


def test_words_of_odd_texts(spark, make_docs):
    long = "ab" * 30_000
    docs = make_docs([(1, f"Lantern LANTERN lanTern's {long}"), (1, f"ÉTOILES étoiles Étoiles {long}x {long}"), (2, None),
                      (3, ""), (None, "lanterm lanterm short short"), (4, "123 " * 5000 + "lantern_lantern")])
    words = count_words(docs)
    # Only A-Z are lower-cased, so É and é differ.
    assert {(r.word, r.n) for r in words.collect()} == {
        ("lantern", 5), ("lanterm", 2), ("Étoiles", 2), (long, 2)}
    got = {r.word: (r.form, r.n_near) for r in spelling_variants(count_words(docs, least_count=1), times=2).collect()}
    assert got["lanterm"] == ("lantern", 1) and got[long + "x"] == (long, 1) and got["étoiles"] == ("Étoiles", 1)


def test_no_words(spark, make_docs):
    assert spelling_variants(count_words(make_docs([]))).count() == 0
    assert spelling_variants(count_words(make_docs(["a b", None]))).count() == 0
