"""Quality rules against plain Python counts, with texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from eventide.llm.quality import apply_rules

WORD = r"[^\x20\x09-\x0D]+"
NOTICE = "Subscribe to our letter 2024 and get all news of the week by mail"
SCHEMA = "doc_id long, source string, text string, kept string"


def story(n: int, words: int = 60) -> str:
    """Invented prose in which every word is different."""
    return "\n".join(" ".join(f"w{n}x{i}" for i in range(k, min(k + 12, words))) for k in range(0, words, 12))


def plain_counts(text: str | None) -> tuple:
    found = re.findall(WORD, text or "")
    windows = list(zip(found, found[1:], found[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def result(spark, rows, **options):
    return {r["doc_id"]: r for r in apply_rules(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_counts_equal_plain_python(spark):
    texts = [None, "", " \t\n\x0b\x0c\r ", "a", "a b c", "a a a a", "a b c a b c d", "x\nx\n\n \nx y\nx y", "# a|b <c> 5%\r\n&",
             "né né né né 漢字 漢字 漢字 🙂", "  lead\ttrail  ", story(1), " ".join("p q r s".split() * 4000)]
    got = result(spark, [(i, "h", t, None) for i, t in enumerate(texts)])
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text)
        n, repeat = r["n_words"], r["n_repeat_words"]
        assert r["base_failed"] == (n < 50 or 100 * repeat > 50 * n)


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    notices = [" ".join(x + part for x in NOTICE.split()) for part in "abcd"]
    rows = [(i, "news", "\n ".join([story(i), *notices]).replace("2024", str(2000 + i)), "x") for i in range(4)]
    rows += [(10, "news", "\n".join([story(10, 20), *notices]), "x"), (11, "blog", story(11) + "\n" + NOTICE, "x")]
    rows += [(20 + i, None, story(99), "x") for i in range(9)]  # copies count once
    got = result(spark, rows, most_texts=3)
    per_host = defaultdict(set)
    for _, host, text, _ in rows:
        for line in text.split("\n"):
            per_host[host, re.sub("[0-9]", "0", line.strip().lower())].add(text)
    for i, host, text, _ in rows:
        kept = [x for x in text.split("\n") if len(per_host[host, re.sub("[0-9]", "0", x.strip().lower())]) <= 3]
        words = len(re.findall(WORD, "\n".join(kept)))
        r = got[i]
        assert r["clean_text"] == "\n".join(kept)
        assert r["removed_words"] == r["n_words"] - words
        assert r["kept"] == (not r["base_failed"] and 2 * words >= r["n_words"])
    assert not got[10]["kept"] and not got[10]["base_failed"] and got[11]["kept"] and got[20]["kept"]


def test_empty_table_and_repeated_ids(spark):
    assert not result(spark, [])
    docs = spark.createDataFrame([(None, None, story(1), "x"), (None, None, None, "x"), (None, None, None, "x")], SCHEMA)
    assert sorted(r["n_words"] for r in apply_rules(docs).collect()) == [0, 0, 60]


def test_no_python_in_the_plan(spark):
    frame = apply_rules(spark.createDataFrame([(1, "h", "a", "x")], SCHEMA))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert not any(x in plan for x in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("text", ["a b c " * 20_000])
def test_very_long_repetitive_text(spark, text):
    assert result(spark, [(1, "h", text, None)])[1]["n_repeat_words"] == 60_000
