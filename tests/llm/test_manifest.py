"""The manifest against a plain tree over the same rows, which are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from eventide.llm import jobs
from eventide.llm.manifest import address, build_manifest, prove, root_of, tree_nodes

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string"


def digest(values) -> str:
    return sha256("".join(values).encode()).hexdigest()


def leaf_of(values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its place in each run with the whole run."""
    nodes, under, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append((i - run[0], [nodes[k] for k in run]))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest(nodes[i] for i in run) for run in runs]
    return nodes[0], paths


def expected(rows) -> dict:
    parts = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        parts.setdefault(r[2], []).append(r)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([leaf_of(r[:5]) for r in parts[p]]) for p in names}
    root, tops = plain_tree([trees[p][0] for p in names])
    out = {}
    for name, top in zip(names, tops):
        for r, path in zip(parts[name], trees[name][1]):
            claim = leaf_of([*r[:4], r[5]])
            for at, run in [*path, *top]:
                claim = digest([*run[:at], claim, *run[at + 1:]])
            proof = digest(x for at, run in [*path, *top] for k, x in enumerate(run) if k != at)
            out[r[0]] = (leaf_of(r[:5]), trees[name][0], root, proof, claim, claim == root)
    return out


def rows_of(sizes: dict) -> list[tuple]:
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            text = [None, "", "Ab é", f"Text {i}"][i % 4]
            rows.append((i * 7919 % 100_003, None if i % 5 else "web", lang, i if i % 3 else None, text,
                         text.lower() if text and i % 3 == 0 else text))
            i += 1
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 1, "en": 8, "fr": 9}, {"en": 600, "de": 65, "é": 64, None: 1},
                                   {f"l{i}": 1 + i % 3 for i in range(70)}])
@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, monkeypatch, sizes, levels):
    real = build_manifest
    monkeypatch.setattr(jobs.manifest, "build_manifest", lambda *a: real(*a, levels=levels))
    rows = rows_of(sizes)
    got = {r[0]: tuple(r[1:]) for r in jobs.proved_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)


def test_layout_gives_each_node_a_place_and_keeps_subtrees_together():
    for levels in range(1, 6):
        places = [address(d, np.arange(8 ** d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(tree_nodes(levels)))
    # With four levels, every lower half is a root directly followed by its children.
    tops, below = address(2, np.arange(64), 4), address(3, np.arange(512), 4).reshape(64, 8)
    assert (below == tops[:, None] + 1 + np.arange(8)).all()


def test_repeated_and_null_keys_and_an_empty_table(spark, scratch):
    rows = [(i, part, digest(x)) for i, part, x in ((None, "p", "a"), (None, "p", "a"), (1, "p", "b"), (1, None, "c"))]
    frames = [spark.createDataFrame(x, "id long, part string, leaf string") for x in (rows, rows[::-1], rows[:0])]
    first, second, empty = [build_manifest(x, ["id"], f"file:{scratch}/{i}") for i, x in enumerate(frames)]
    assert root_of(first) == root_of(second) and root_of(empty) is None
    assert [r["folded_root"] for r in prove(first).collect()] == [root_of(first)] * 4
    assert prove(empty).count() == 0
