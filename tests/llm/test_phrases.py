"""Phrase mining against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, times int"


def plain(rows, support, longest, top, covered_percent):
    """The same result from counters over all phrases."""
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= support]
        scored = []
        for p in often:
            inside = [q for q in often if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * f[q] >= covered_percent * f[p] for q in inside):
                continue
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "The", "of", "é", "a\xa0b", "new", "york", "city", "hall", "x", "😀", "ÀB", "\x1cq"]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\v", "!?"]
    made = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60)))
        made.append((i, text + "New York City hall" * (i % 3), rng.choice(["en", "en", "fr", None, "und"])))
    copies = [made[5]] * 20 + [(1000 + i, "same old words again", "en") for i in range(40)]
    return made + copies + [(None, "the of", "en"), (2000, None, "en"), (2001, "", None), (2002, "very long words " * 20000, "de")]


@pytest.mark.parametrize("support,longest,shards,top,covered", [(30, 4, 6, 2000, 80), (4, 3, 3, 7, 50), (9, 5, 1, 2000, 100)])
def test_collocations_match_plain_counts(spark, rows, support, longest, shards, top, covered):
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(3)
    got = phrases.collocations(docs, support, longest, shards, top, covered)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, support, longest, top, covered)


def test_groups_of_words_stay_small(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases.word_groups, "__defaults__", (7,))
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows if r[0] != 2002], SCHEMA)
    got = phrases.collocations(docs)
    assert sorted(map(tuple, got.collect())) == plain([r for r in rows if r[0] != 2002], 30, 4, 2000, 80)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
