"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. The vector of a
three-letter sequence binds its letters' vectors, each rotated by its place, and
a text is the sum of its sequences. A language's prototype sums its training
texts; a new text gets the language of the nearest prototype by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
# Texts are encoded together up to these limits, which bound the memory of a task.
TEXTS_AT_ONCE = 512
LETTERS_AT_ONCE = 2_000_000
UNKNOWN = "und"


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of +1/-1 per code point, derived from the code point alone; 0 stands for a word's edge."""
    x = letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


_IS_LETTER: np.ndarray | None = None


def is_letter(points: np.ndarray) -> np.ndarray:
    global _IS_LETTER
    if _IS_LETTER is None:
        _IS_LETTER = np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    return _IS_LETTER[points]


def letters_of(text: str) -> np.ndarray:
    """Lower-case code points with one 0 for each run of other characters and at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(is_letter(points), points, 0)
    return points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]


def encode(texts: list[np.ndarray]) -> np.ndarray:
    """One vector per text from its letters; texts without any letter get zeros."""
    points, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letters, codes = np.unique(points, return_inverse=True) if len(points) < 1000 else compact(points, 0x110000)
    a, b, c, owner = codes[:-2], codes[1:-1], codes[2:], owner[:-2]
    edge = codes[0]  # texts begin with an edge, and two edges in a row only stand between texts
    inside = ~((b == edge) & ((a == edge) | (c == edge)))
    n = len(letters)
    grams = (a[inside].astype(np.int64) * n + b[inside]) * n + c[inside]
    kinds, places = compact(grams, n**3) if n**3 <= 1 << 24 else np.unique(grams, return_inverse=True)
    vectors, out = letter_vectors(letters), np.zeros((len(texts), DIMENSIONS), np.float32)
    order = np.argsort(places, kind="stable") if len(kinds) > 16384 else None
    for start in range(0, len(kinds), 16384):  # rare scripts can have very many sequences
        part = kinds[start : start + 16384]
        if order is None:
            mine, which = places, owner[inside]
        else:
            low, high = np.searchsorted(places[order], (start, start + 16384))
            mine, which = places[order[low:high]] - start, owner[inside][order[low:high]]
        counts = np.bincount(which * len(part) + mine, minlength=len(texts) * len(part)).reshape(len(texts), -1)
        bound = np.roll(vectors, 2, axis=1)[part // n**2] * np.roll(vectors, 1, axis=1)[part // n % n] * vectors[part % n]
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def compact(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below ``limit`` in order, and the place of each value among them."""
    seen = np.zeros(limit, bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    places = np.zeros(limit, np.int32)
    places[distinct] = np.arange(len(distinct))
    return distinct, places[values]


def encoded(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Unit vectors of consecutive texts in blocks of bounded size, with the position of each block's first text."""
    block, first, size = [], 0, 0
    for i, text in enumerate(texts):
        letters = letters_of(text or "")
        if block and (len(block) >= TEXTS_AT_ONCE or size + len(letters) > LETTERS_AT_ONCE):
            yield first, unit(encode(block))
            block, first, size = [], i, 0
        block.append(letters)
        size += len(letters)
    if block:
        yield first, unit(encode(block))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype per distinct non-null ``lang`` of ``labelled`` (``text``, ``lang``).

    Tasks send one vector per language; only the prototypes reach the driver.
    """

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for first, vectors in encoded(texts):
                block = np.array(langs[first : first + len(vectors)], object)
                for lang in set(block):
                    sums[lang] = sums.get(lang, 0) + vectors[block == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "total": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        )

    sums = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(bundle, "lang string, total array<double>")
    totals = sums.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in totals.collect():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return prototypes


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``(lang_pred, score)`` of a text: the nearest prototype and its cosine, cut off below 0.

    A null text, or one without a letter, is ``und`` with score 0. Ties go to the first language in order.
    """
    names = sorted(prototypes)
    matrix = unit(np.array([prototypes[n] for n in names]).reshape(-1, DIMENSIONS)).T.astype(np.float32)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, vectors in encoded(texts.to_pylist()):
            known = vectors.any(axis=1) & bool(names)
            cosines = vectors @ matrix if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return predict(text)
