"""Fingerprints against the likeness of word counts, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import sampling


def fingerprints(spark, texts, samples=sampling.SAMPLES):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "id int, text string, word string, samples int").repartition(3)
    return {r.id: r.samples for r in sampling.fingerprints(docs, ["id"], samples=samples).collect()}


def jaccard(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_words_are_counted(spark):
    texts = ["a b a\tc a", "", None, " \n", "one", "é\x1f é\x1f É", "very long " * 50000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {}
    for row in sampling.word_counts(docs, ["id"], "text").collect():
        got.setdefault(row.id, []).append(row.times)
    assert {i: sorted(times) for i, times in got.items()} == {0: [1, 1, 3], 1: [1], 2: [1], 3: [1], 4: [1], 5: [1, 2], 6: [1, 50000, 50000]}


def test_likeness_follows_the_weighted_jaccard_similarity(spark):
    rng = random.Random(3)
    errors = []
    for repeats in (1, 4):
        pairs = []
        for i in range(40):
            words = [f"{i}-{rng.randint(0, 60)}" for _ in range(80 * repeats)]
            other = words[: rng.randint(0, len(words))] + [f"{i}-{rng.randint(0, 90)}" for _ in range(20)]
            pairs.append((" ".join(words), " ".join(other)))
        found = fingerprints(spark, [text for pair in pairs for text in pair], samples=64)
        for i, pair in enumerate(pairs):
            same = sum(x == y for x, y in zip(found[2 * i], found[2 * i + 1])) / 64
            errors.append(same - jaccard(*pair))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.09  # independent samples: 0.06


@pytest.mark.parametrize("samples", [1, 7, 48])
def test_equal_counts_have_equal_fingerprints(spark, samples):
    found = fingerprints(spark, ["a b c b", "b c\n b a ", "", None, "x", "x x x"], samples)
    assert {len(s) for s in found.values()} == {samples}
    assert found[0] == found[1] and found[2] == found[3]


def test_columns_and_text_form(spark):
    docs = spark.createDataFrame([(1, 2, "a b"), (1, 2, "a b"), (1, None, "c")], "__key0 int, word int, samples string")
    got = sampling.fingerprints(docs, ["__key0", "word"], "samples").select("*", sampling.as_text(F.col("samples")).alias("t"), sampling.likeness(F.col("samples"), F.col("samples")).alias("l"))
    assert got.columns == ["__key0", "word", "samples", "t", "l"]
    assert sorted((len(r.t), r.l) for r in got.collect()) == [(4 * sampling.SAMPLES, 1.0)] * 2
    assert sampling.fingerprints(docs.limit(0), ["word"], "samples").count() == 0
