"""Language prediction: held-out accuracy, and log-probabilities against a plain count."""

import math
import random

import numpy as np
import pytest

from orrery.llm.languages import BUCKETS, LanguageModel, fit_languages, gram_blocks, predict_languages

# Made up for the test: three languages that share most letters.
SYLLABLES = {"aa": ["ta", "ke", "lo", "mi"], "bb": ["to", "ka", "le", "mu"], "cc": ["të", "kо", "li", "ma"]}


def text(lang: str, seed: int, n: int = 30) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n))


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_texts_get_their_language(spark):
    rows = [(i, text(lang, i), lang, 0.0) for i in range(60) for lang in SYLLABLES]
    model = fit_languages(labelled(spark, [*rows, (1, None, "aa", 0.0), (2, "TAKE 7", None, 0.0)]))
    new = [(i, text(lang, 1000 + i, 4).upper() + " 123!", lang, 0.0) for i in range(40) for lang in SYLLABLES]
    docs = labelled(spark, new)
    found = predict_languages(docs, model).collect()
    want = sorted((i, lang) for i, _, lang, _ in new)
    right = sum(a == b for a, b in zip(sorted((r.doc_id, r.lang_pred) for r in found), want))
    assert right >= 0.97 * len(new) and all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    model = fit_languages(labelled(spark, [(1, text("aa", 1), "aa", 0.0), (2, text("bb", 1), "bb", 0.0)]))
    docs = labelled(spark, [(1, None, None, None), (2, "", "aa", 1.0), (3, " 12 ½ !\n", "aa", 1.0),
                            (None, "take", None, None), (5, text("bb", 7) * 20_000, None, None), (5, "日本語", None, None)])
    got = sorted((r.doc_id or 0, r.lang_pred, r.score > 0) for r in predict_languages(docs, model).collect())
    assert got[:4] == [(0, "aa", True), (1, "und", False), (2, "und", False), (3, "und", False)]
    assert (5, "bb", True) in got and len(got) == 6


def test_nothing_to_learn_or_to_predict(spark):
    none = labelled(spark, [])
    model = fit_languages(none)
    assert predict_languages(none, model).count() == 0
    assert predict_languages(labelled(spark, [(1, "abc", "aa", 0.0)]), model).first().lang_pred == "und"
    with pytest.raises(ValueError):
        fit_languages(labelled(spark, [(i, "a", f"l{i}", 0.0) for i in range(4)]), most_languages=3)


def plain_grams(t: str) -> list[str]:
    words = "".join(c.lower() if c.isalpha() else " " for c in t).split()
    return [w[i:i + n] for w in (f" {w} " for w in words) for n in (1, 2, 3, 4)
            for i in range(len(w) - n + 1) if w[i:i + n].strip()]


@pytest.mark.parametrize("block", [7, 64, 1 << 19])
def test_every_n_gram_counts_once_whatever_the_blocks(block):
    batch = ["Ab c", "", "x", "don't stop-it 5 times", "ÉTÉ à la mer " * 9]
    sums = np.zeros(len(batch), int)
    for touched, start, found in gram_blocks(batch, block):
        for buckets in found:
            sums[touched] += np.add.reduceat((buckets < BUCKETS).astype(int), start)
    assert sums.tolist() == [len(plain_grams(t)) for t in batch]


def test_scores_equal_plain_bayes():
    texts = {"aa": text("aa", 3), "bb": text("bb", 4)}

    def bucket(gram: str) -> int:
        _, _, found = next(gram_blocks([gram.strip()]))
        return int(found[len(gram) - 1][0 if gram.startswith(" ") else 1])

    counts = np.zeros((2, BUCKETS))
    for i, t in enumerate(texts.values()):
        for g in plain_grams(t):
            counts[i, bucket(g)] += 1
    model = LanguageModel(list(texts), counts, np.array([1.0, 3.0]))
    for t in ("take", "muka le", text("bb", 9)):
        logs = [math.log(share) + sum(math.log((row[bucket(g)] + 0.1) / (row.sum() + 0.1 * BUCKETS))
                                      for g in plain_grams(t)) / 4 for row, share in zip(counts, (0.25, 0.75))]
        names, scores = model.predict([t])
        best = int(np.argmax(logs))
        assert names == [list(texts)[best]]
        assert scores[0] == pytest.approx(1 / sum(math.exp(x - logs[best]) for x in logs), rel=1e-4)
