"""Manifests against a plain tree of digests, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, tree int, at string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row[0], row[3], row[2], row[4], row[1]]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each leaf what stands before and after its way up."""
    steps, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for i, place in enumerate(at):
            run, own = runs[place // 3], place % 3
            steps[i].append(("".join(run[:own]), "".join(run[own + 1 :])))
        at, level = [place // 3 for place in at], [sha(*run) for run in runs]
    return level[0], steps


def plain(rows) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0], plain_leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[name], key=lambda x: (x[0], x[1] or 0, x[2]))]) for name in names]
    root, above = plain_tree([top for top, _ in trees])
    found = []
    for name, (top, steps), up in zip(names, trees, above):
        for (_, doc_id, leaf), own in zip(sorted(groups[name], key=lambda x: (x[0], x[1] or 0, x[2])), steps):
            found.append((doc_id, leaf, top, root, tuple(own + up)))
    return found


def key(row):
    return tuple((v is not None, v) if not isinstance(v, tuple) else v for v in row)


def manifest(spark, rows):
    docs = spark.createDataFrame([(*r, "r", i, "a") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    return merkle.with_proofs(docs.withColumn("leaf", merkle.row_digest(*[F.col(c) for c in merkle.COLUMNS])))


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 1000, f"text {i}\n", "en", "web", i) for i in range(1000)]
    made += [(2000 + i, "é😀" * i, None, source, None) for i, source in enumerate([None, None, "", "a", "Z", "é", "b", "b", "b", "b", "c c", "d", "e"])]
    return made + [(None, None, None, "web", None), (5, "text", "en", "web", 1), (5, "text", "en", "web", 1), (9999, "long " * 100000, "en", "b", 1)]


@pytest.mark.parametrize("digits", [1, 2, 6])
def test_manifest_matches_a_plain_tree(spark, rows, monkeypatch, digits):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", digits)
    rows = rows if digits > 1 else rows[-60:]
    got = manifest(spark, rows)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "tree", "at", "leaf", "subroot", "root", "steps"]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got.collect()]
    assert sorted(found, key=key) == sorted(plain(rows), key=key)


def test_a_changed_row_does_not_fold_to_the_root(spark, rows):
    got = manifest(spark, rows[:40])
    folds = got.select((merkle.folded(F.col("leaf"), F.col("steps")) == F.col("root")).alias("own"), (merkle.folded(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).alias("other"))
    assert [tuple(r) for r in folds.distinct().collect()] == [(True, False)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4])
def test_small_tables(spark, rows, size):
    assert sorted(r.root for r in manifest(spark, rows[:size]).collect()) == sorted(r[3] for r in plain(rows[:size]))if size else manifest(spark, []).count() == 0
