"""Toxicity scores: held-out accuracy on made-up sentences with disguised insults."""

from __future__ import annotations

import random

from eventide.llm import toxicity

PARTS = "ba ko li mu ne ra so ti va zu fe gi".split()
INSULTS = ["grumfolk", "snivelwart", "blockhead"]  # stand-ins for real insults


def sentence(rng: random.Random, insult: str | None) -> str:
    words = ["".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 40))]
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_scores_find_plain_and_disguised_insults(spark):
    rng = random.Random(5)
    labelled = [(sentence(rng, rng.choice(INSULTS) if i % 3 == 0 else None), int(i % 3 == 0)) for i in range(600)]
    odd = [(None, 1), ("", 0), ("unlabelled", None)]
    model = toxicity.fit(spark.createDataFrame(labelled + odd, "text string, toxic int"))
    disguised = ["GRUMFOLK!", "grum-folk", "grumxfolk", "b l o c k h e a d", "snivelwarts", "bl*ckhead"]
    texts = [sentence(rng, disguised[i % 6] if i < 60 else None) for i in range(260)]
    rows = [*enumerate(texts), (900, None), (901, ""), (901, ""), (None, "\x00 \U0001F600"),
            (902, "ba ko " * 40_000 + "grumfolk")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, toxicity string")
    scored = toxicity.score_texts(docs, model)
    scores = [(r.doc_id, r.toxicity) for r in scored.collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    found = dict(scores)
    assert sum(found[i] >= 0.5 for i in range(60)) >= 55
    assert sum(found[i] >= 0.5 for i in range(60, 260)) <= 4
    assert found[900] == found[901] < 0.1 and found[902] >= 0.5
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_letters_of_all_scripts_tell_words_apart():
    weights = toxicity.np.random.default_rng(1).normal(size=toxicity.LETTERS ** 3)
    words = ["你好吗", "谢谢你", "감사해", "мир"]
    assert len({round(x, 6) for x in toxicity.score_words(words, weights)}) == len(words)


def test_without_both_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "ba ko"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, 0)], [(1, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        model = toxicity.fit(toxicity.sample_labelled(docs, labels))
        assert all(r["toxicity"] < 0.1 for r in toxicity.score_texts(docs, model).collect())
        assert toxicity.fit(toxicity.sample_labelled(docs.limit(0), labels)).shift == 10.0
