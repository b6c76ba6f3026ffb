"""The trie's scores against a plain bigram model, and Elias-Fano sequences against arrays."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from math import log10

import numpy as np
import pytest

from eventide.llm import ngram_trie


def test_elias_fano_gives_back_sequences():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 5), (1000, 10), (1000, 2 ** 45)):
        values = np.sort(rng.integers(0, top, size, np.uint64))
        with tempfile.TemporaryFile() as file:
            packed = ngram_trie.EliasFano(values, file)
            assert (packed.get(np.arange(size)) == values).all()


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(2)
    vocabulary = [f"W{int(rng.paretovariate(0.7))}é" for _ in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), i % 4 == 0) for i in range(300)]
    rows += [(1000, None, False), (1001, "", True), (None, "a\x0bB b", None), (1002, "x " * 5000, False), (1002, "x", True)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, held_out boolean, n_tokens int")
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
    words, pairs, contexts, followers = Counter(), Counter(), Counter(), Counter()
    for _, text, held in rows:
        if not held:
            tokens = split(text)
            words.update(tokens)
            pairs.update(zip(["", *tokens], tokens))
    for (before, _), count in pairs.items():
        contexts[before] += count
        followers[before] += 1
    n, v, d = sum(words.values()), len(words), ngram_trie.DISCOUNT
    expect = Counter()
    for key, text, _ in rows:
        tokens = split(text)
        score = 0.0
        for before, word in zip(["", *tokens], tokens):
            chance = (words[word] - d) / n if words[word] else d * v / n
            if contexts[before]:
                chance = (max(pairs[before, word] - d, 0) + d * followers[before] * chance) / contexts[before]
            score += log10(chance)
        base = sum(log10((words[w] + 1) / (n + v + 1)) for w in tokens)
        expect[key, len(tokens), sum(w in words for w in tokens), n, round(base, 6)] = score
    found = ngram_trie.score_with_trie(df.repartition(3).checkpoint()).collect()
    assert len(found) == len(rows)
    for r in found:
        score = expect[r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)]
        assert r.score == pytest.approx(score, abs=0.02 * r.n_tokens) and score < 0
    assert ngram_trie.score_with_trie(df.limit(0)).count() == 0
