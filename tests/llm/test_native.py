"""Fingerprints, licences, line templates and benchmark leaks against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from eventide.llm import decontamination, fingerprints, licences, line_templates

PARTS = "ba ko li mu ne ra so ti va zu".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(words))


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_fingerprints_estimate_weighted_overlap(spark):
    rng = random.Random(3)
    rows = {7 * i: prose(rng, rng.randint(1, 400)) for i in range(160)}
    rows |= {7: None, 14: "", 21: "é", 28: "tie " * 90, 35: "tie " * 90}
    df = spark.createDataFrame([(k, t, 1) for k, t in rows.items()], "doc_id long, text string, place int")
    found = {r.doc_id: r for r in fingerprints.compare_edited(df.repartition(3)).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True)
    errors = []
    for key, after in zip(order, order[1:] + order[:1]):
        text, following, r = rows[key] or "", rows[after] or "", found[key]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for estimate, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = shingles(text), shingles(other)
            errors.append(abs(estimate - sum((a & b).values()) / sum((a | b).values())))
    assert sum(errors) / len(errors) < 0.05
    assert found[28].samples == found[35].samples and found[7].samples == found[14].samples
    odd = spark.createDataFrame([(None, "a b"), (None, None), (5, "x"), (5, "x")], "doc_id long, text string")
    assert fingerprints.compare_edited(odd).count() == 4
    assert fingerprints.compare_edited(odd.limit(0)).count() == 0


def test_licences_follow_ordered_sentences(spark):
    notice = licences.SENTENCES
    rows = [(1, f"Intro.\n{notice['mit-short']}\nMore", ["MIT"]),
            (2, "# " + notice["apache-grant"].replace("may not", "may\n# not") + "\n# " + notice["apache-copy"],
             ["Apache-2.0"]),
            (3, notice["bsd-grant"] + "\n" + notice["bsd-endorse"], ["BSD-3-Clause"]),
            (4, notice["bsd-grant"] + "\nother text", ["BSD-2-Clause"]),
            (5, "The MIT License is short.", []), (6, None, []), (7, "", []), (7, "", []),
            (8, notice["cc-by"].upper() + " " + notice["gpl3-short"], ["CC-BY-4.0", "GPL-3.0-only"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, licences array<string>")
    expect = Counter((k, *names) for k, _, names in rows)
    found = licences.recognise_licences(df.drop("licences").withColumn("licences", df.doc_id)).collect()
    assert expect == Counter((r.doc_id, *r.licences) for r in found)
    assert licences.recognise_licences(df.limit(0)).count() == 0


def test_recurring_lines_stay_once(spark):
    rng = random.Random(4)
    own = [prose(rng, 30) for _ in range(40)]
    long = prose(rng, 70)
    rows = [(i, f"{own[i]}\nPage {i} of 99 was printed on day {i * 3} here\n{long if i % 2 else 'short line'}")
            for i in range(40)]
    rows += [(100 + i, "an exact copy stays\n" + own[0]) for i in range(5)] + [(200, None), (201, ""), (201, "")]
    df = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, dropped_lines int")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(df).collect()}
    for i in range(40):
        lines = found[i].split("\n")
        assert lines[0] == own[i]
        assert any("printed" in x for x in lines) == (i == 0)
        assert (long in lines) == (i == 1) and ("short line" in lines) == (i % 2 == 0)
    assert all(found[k] == t for k, t in rows if k >= 100)
    assert line_templates.drop_recurring_lines(df).count() == len(rows)
    assert line_templates.drop_recurring_lines(df.limit(0)).count() == 0


def test_leaks_are_found_as_written_and_with_new_values(spark):
    rng = random.Random(6)
    item = "A train leaves at 7 and drives 120 km to reach Anna before 7 so how fast does it drive on the way"
    plain = prose(rng, 25)
    bench = spark.createDataFrame([(1, item), (2, plain), (3, "too short"), (4, None), (2, plain)],
                                  "item_id long, text string")
    changed = item.replace("7", "9").replace("120 km", "3.5 miles").replace("Anna", "Bert")
    broken = item.replace("at 7", "at 9")
    rows = [(1, f"{prose(rng, 50)}. {item}. {prose(rng, 50)}"), (2, f"{prose(rng, 9)}.\n{changed}"), (3, broken),
            (4, f"x\n{plain.upper()}!\ny"), (5, prose(rng, 3000)), (6, None), (7, ""), (8, item), (8, item), (None, item)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1): 0, (2, 1): 4, (4, 2): 0, (8, 1): 0, (None, 1): 0}
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_and_equations_are_found_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Solve 3x + 4y = 12 and 5x - 2y = 8"), (2, "What is the capital of France?"),
                                   (3, "?"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Homework: solve 3x + 4y = 12 and 5x - 2y = 8. Good luck"), (2, "Ask: what is the capital of France? Paris"),
        (3, "Solve 7x + 9y = 15 and 6x - 3y = 4"), (4, "What is the capital of Spain?"), (5, ""), (6, None),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.share, r.changed_slots) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1, 1.0, 0), (2, 2, 1.0, 0)}


def test_leaks_are_found_after_other_variants(spark):
    item = "a train leaves at 7 and drives 120 km to reach the coast before 9 so how fast does it drive on the way"
    part = item.replace("120", "80")[:70]
    longer = item.replace("the coast", "the very far coast")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"{part}. {item}"), (2, f"{part}. Some other words stand here. {longer}"), (3, item.replace("120", "80")),
            (4, " ".join(item.replace("120", str(n)) for n in range(200, 240)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.changed_slots for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {1: 0, 2: 0, 3: 1, 4: 1}


def test_rows_of_numbers_recur_only_as_they_are(spark):
    rows = [(i, " ".join(str(i * 10 + k) for k in range(6)) + "\n1 2 3 4 5 6") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(df).collect()}
    assert found == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}


def test_short_lines_recur_in_many_texts_and_long_ones_in_two(spark):
    rng = random.Random(8)
    long, medium = prose(rng, 60), prose(rng, 12)
    rows = [(i, f"{prose(rng, 20)}\nAll rights reserved.\nPage {i}") for i in range(30)]
    rows += [(50 + i, f"{prose(rng, 20)}\n{long}\n{medium}") for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n")[1:] for r in line_templates.drop_recurring_lines(df).collect()}
    assert found == {i: [*["All rights reserved."] * (i == 0), f"Page {i}"] for i in range(30)} | {
        50: [long, medium], 51: [medium]}


def test_a_leaf_holds_several_templates(spark):
    rng = random.Random(9)
    word = lambda: prose(rng, 1) + "x"
    kinds = [lambda: f"You are reading the {word()} edition of our paper today",
             lambda: f"You are reading old letters that {word()} wrote to {word()}",
             lambda: "You are reading " + " ".join(word() for _ in range(7))]
    rows = [(i, f"{prose(rng, 20)}\n{kinds[min(i % 8, 2)]()}") for i in range(64)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in line_templates.drop_recurring_lines(df).where("dropped_lines = 1").collect()}
    assert found == {i for i in range(2, 64) if i % 8 < 2}


def test_every_known_licence_sentence_is_found(spark):
    df = spark.createDataFrame([(k, f"Intro.\n{t}\nMore") for k, t in licences.SENTENCES.items()], "id string, text string")
    found = {r.id: r for r in licences.recognise_licences(df).collect()}
    assert all(r.licence_sentences == [k] for k, r in found.items())
    assert found["gpl-grant"].licences == ["GPL-3.0-or-later"] and found["spdx-mit"].licences == ["MIT"]


def test_licences_on_a_line_and_wrapped_are_found_together(spark):
    wrapped = licences.SENTENCES["bsd-grant"].replace(" with or ", "\n * with or ")
    rows = [(1, f"Released under the MIT License\nOther text\n * {wrapped}\n"),
            (2, licences.SENTENCES["mpl2-notice"] + " " + licences.SENTENCES["isc-grant"]),
            (3, "// SPDX-License-Identifier: LGPL-2.1-or-later\r\nint x;")]
    found = licences.recognise_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {
        1: ["BSD-2-Clause", "MIT"], 2: ["ISC", "MPL-2.0"], 3: ["LGPL-2.1-or-later"]}
    assert {x for _, ids in licences.RULES for x in ids} == set(licences.SENTENCES)


def test_recurring_lines_keep_columns_of_any_name(spark):
    names = ["doc_id", "text", "text_id", "_text_id", "_places", "row", "keeper"]
    line = "This notice stands below each of the pages here"
    docs = spark.createDataFrame([(i, f"Own text {'abcd'[i]} of one page only\n{line}", *"vwxyz") for i in range(4)], names)
    kept = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert docs.columns + ["dropped_lines"] == list(kept[0].asDict())
    assert all(tuple(r)[2:7] == tuple("vwxyz") for r in kept.values())
    assert [kept[i]["dropped_lines"] for i in range(4)] == [0, 1, 1, 1]


def test_bsd_licence_that_names_an_organisation(spark):
    grant = licences.SENTENCES["bsd-grant"]
    endorse = licences.SENTENCES["bsd-endorse"]
    named = [endorse, endorse.replace("the copyright holder", "Example University, Berkeley"),
             endorse.replace("the copyright holder", "the\nExample Project").replace("nor the", "nor\nthe")]
    docs = spark.createDataFrame([(i, f"{grant}\n{x}") for i, x in enumerate([*named, ""])], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.recognise_licences(docs).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: ["BSD-3-Clause"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"]}
