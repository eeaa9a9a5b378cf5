"""Benchmark passages that leaked into documents, verbatim or reworded.

Benchmark passages span a low-dimensional space of word use (TF-IDF and a
randomised singular value decomposition). Stretches of documents are placed in
the same space, and those close to a passage by cosine become candidates. So do
places that share a few neighbouring words with a passage: the words of a passage
that leaked into very many documents are common ones, and the rarer words around
it can hide it from the cosine. A candidate counts once the passage's words also
follow in order and its answer is there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"\w+")
RANK = 128
# Words are hashed to this many features, which bounds what is sent to the tasks.
FEATURES = 1 << 15
# Benchmark items are searched for in blocks of this size, each in one pass over all documents.
ITEMS_AT_ONCE = 2000
STEP = 16
# With up to 15% of its words replaced, a passage keeps a run of this many.
RUN = 5
TEXTS_AT_ONCE = 500
MIN_COSINE = 0.5
MIN_ORDERED = 0.6
VERBATIM = 0.85


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_places(words: list[str]) -> dict[str, int]:
    """For every word the places where it stands, as bits."""
    places: dict[str, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[str, int], length: int, other: list[str], least: float = 0) -> int:
    """How many of the ``length`` words with these ``places`` also follow in order in ``other``; 0 if under ``least``."""
    shared = list(filter(None, map(places.get, other)))
    # In whatever order, no more words can be common than have a counterpart.
    if reduce(or_, set(shared), 0).bit_count() < least:
        return 0
    full = row = (1 << length) - 1
    for at in shared:
        hit = row & at
        row = ((row + hit) | (row - hit)) & full
    found = length - row.bit_count()
    return found if found >= least else 0


@dataclass
class Passages:
    """A block of benchmark items with what a task needs to recognise them."""

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    feature: dict[str, int]
    basis: np.ndarray  # a row per feature: idf times its place in the latent space
    places: np.ndarray  # a unit row per item
    runs: np.ndarray  # sorted hashes of the items' runs of neighbouring words
    run_places: np.ndarray  # for each of them the item and where in it the run begins


def term_counts(words: list[str], feature: dict[str, int], idf: np.ndarray) -> np.ndarray:
    row = np.zeros(len(idf), np.float32)
    for word, n in Counter(words).items():
        if word in feature:
            row[feature[word]] += n
    return row * idf


def run_hashes(features: np.ndarray) -> np.ndarray:
    """A hash of every ``RUN`` neighbours."""
    n = max(0, len(features) - RUN + 1)
    total = np.zeros(n, np.uint64)
    for i in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + features[i : i + n].astype(np.uint64) + np.uint64(1)
    return total


def latent_space(items: DataFrame, feature: dict[str, int], idf: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis (features x rank) of the items' TF-IDF rows.

    Randomised decomposition in two passes: tasks multiply their rows with a
    random matrix to find the span, then project the rows into it to turn the
    span towards the main directions. Matrices that tasks return have at most
    ``FEATURES`` rows and ``rank`` columns.
    """

    def summed(right: np.ndarray, square: bool) -> np.ndarray:
        def partial(batches):
            total = 0
            for batch in batches:
                rows = np.array([term_counts(words_of(t), feature, idf) for t in batch.column(0).to_pylist()]).reshape(-1, len(idf))
                low = rows @ right
                total = total + (low.T @ low if square else rows.T @ low)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_pydict({"m": [np.asarray(total, np.float32).tobytes()]})

        parts = items.select("text").mapInArrow(partial, "m binary").toLocalIterator()
        return sum(np.frombuffer(p.m, np.float32).astype(np.float64).reshape(-1, right.shape[1]) for p in parts)

    random = np.random.default_rng(0).standard_normal((len(idf), rank)).astype(np.float32)
    span, _ = np.linalg.qr(summed(random, square=False))
    _, turn = np.linalg.eigh(summed(span.astype(np.float32), square=True))
    return (span @ turn[:, ::-1]).astype(np.float32)


def item_blocks(items: DataFrame) -> Iterator[list]:
    block = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            yield block
            block = []
    if block:
        yield block


def hashed(word: str) -> int:
    """FNV-1a, the same in every process."""
    h = 0x811C9DC5
    for byte in word.encode("utf-8", "surrogatepass"):
        h = (h ^ byte) * 0x01000193 & 0xFFFFFFFF
    return h % FEATURES


def prepare(docs: DataFrame, block: list) -> Passages | None:
    """Weigh the block's words by their document frequency over all of ``docs`` and place its items in the latent space."""
    words = [words_of(row.text) for row in block]
    buckets = {word: hashed(word) for word in sorted({w for item in words for w in item})}
    used = {bucket: i for i, bucket in enumerate(sorted(set(buckets.values())))}
    feature = {word: used[bucket] for word, bucket in buckets.items()}
    if not feature:
        return None

    def frequencies(batches):
        counts, n = np.zeros(len(used) + 1, np.int64), 0
        known = feature.keys()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n += 1
                counts[list({feature[w] for w in known & set(words_of(text))})] += 1
        counts[-1] = n
        yield pa.RecordBatch.from_pydict({"feature": np.arange(len(counts)), "n": counts})

    seen = docs.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(used) + 1)
    for row in seen:
        counts[row.feature] = row.n
    idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)
    spark = docs.sparkSession
    items = spark.createDataFrame([(row.text,) for row in block], "text string")
    basis = latent_space(items, feature, idf, min(RANK, len(idf)))
    places = np.array([term_counts(w, feature, idf) for w in words]) @ basis
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    answers = [words_of(row.answer) if row.answer else w[-max(1, len(w) // 4) :] for row, w in zip(block, words)]
    hashes = [run_hashes(np.array([feature[w] for w in item], np.int64)) for item in words]
    runs = np.concatenate(hashes)
    run_places = np.array([(item, i) for item, found in enumerate(hashes) for i in range(len(found))], np.int64).reshape(-1, 2)
    by = np.argsort(runs, kind="stable")
    return Passages([row.item_id for row in block], words, answers, feature, idf[:, None] * basis, places.astype(np.float32), runs[by], run_places[by])


def shared_runs(at: np.ndarray, features: np.ndarray, passages: Passages) -> np.ndarray:
    """``(item, start)`` wherever known words at the places ``at`` share a run with an item; the item as a whole would start there."""
    hashes = run_hashes(features)
    near = np.flatnonzero(at[RUN - 1 :] - at[: len(hashes)] == RUN - 1) if len(hashes) else np.empty(0, np.int64)
    low = np.searchsorted(passages.runs, hashes[near])
    hit = low < len(passages.runs)
    hit[hit] = passages.runs[low[hit]] == hashes[near[hit]]
    near, low = near[hit], low[hit]
    n = np.searchsorted(passages.runs, hashes[near], "right") - low
    which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    item, place = passages.run_places[which].T
    return np.unique(np.stack([item, np.repeat(at[near], n) - place], axis=1), axis=0)


def leaks_in(texts: list[str | None], passages: Passages) -> Iterator[tuple[int, int, float, float, bool]]:
    """``(text, item, cosine, ordered share, answer found)`` of every passage that the texts hold."""
    words = [words_of(text) for text in texts]
    # All texts lie on one line, with gaps that no stretch spans.
    lengths = [2 * STEP]
    while lengths[-1] < 2 * max(map(len, passages.words)):
        lengths.append(2 * lengths[-1])
    gap = 2 * lengths[-1]
    offsets = np.cumsum([0, *((len(w) // gap + 2) * gap for w in words)])
    sizes = np.array([len(w) for w in words])
    features = np.fromiter(map(passages.feature.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
    known = np.flatnonzero(features >= 0)
    if not len(known):
        return
    at, features = (np.arange(len(features)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes))[known], features[known]
    # Stretches begin and end at multiples of STEP, so the words between two of them are added up first.
    steps, begin = np.unique(at // STEP, return_index=True)
    sums = np.zeros((len(steps) + 1, passages.basis.shape[1]))
    for first in range(0, len(steps), 2048):
        edges = begin[first : first + 2049]
        last = edges[-1] if len(edges) > 2048 else len(at)
        sums[first + 1 : first + 2049] = np.add.reduceat(passages.basis[features[edges[0] : last]], edges[:2048] - edges[0], axis=0)
    np.cumsum(sums, axis=0, out=sums)
    found = []
    for length in lengths:  # half-overlapping stretches: each passage fits closely into one of them
        half = length // 2
        cells = np.unique(steps * STEP // half)
        starts = np.union1d(cells - 1, cells) * half
        low, high = np.searchsorted(steps, starts // STEP), np.searchsorted(steps, (starts + length) // STEP)
        for first in range(0, len(starts), 4096):
            part = slice(first, first + 4096)
            stretch = (sums[high[part]] - sums[low[part]]).astype(np.float32)
            stretch /= np.maximum(np.linalg.norm(stretch, axis=1, keepdims=True), 1e-9)
            cosines = stretch @ passages.places.T
            which, item = np.nonzero(cosines >= MIN_COSINE)
            text = np.searchsorted(offsets, steps[low[part]] * STEP, "right")[which] - 1
            found.append((text, item, cosines[which, item], starts[part][which], np.full(len(which), length)))
    text, item, cosine, start, length = map(np.concatenate, zip(*found))
    # Of the stretches near each other, the closest to the item stands for all.
    order = np.lexsort((length, start, cosine, start // gap, item, text))
    key = np.stack([text, item, start // gap])[:, order]
    closest = order[np.any(np.diff(key, append=-1), axis=0)]
    candidates = list(zip(*(column[closest].tolist() for column in (text, item, cosine, start, length))))
    for item, start in shared_runs(at, features, passages).tolist():
        size = len(passages.words[item])
        low, high = np.searchsorted(at, (start, start + size))
        stretch = passages.basis[features[low:high]].sum(axis=0)
        cosine = float(stretch @ passages.places[item] / max(np.linalg.norm(stretch), 1e-9))
        candidates.append((int(np.searchsorted(offsets, at[low], "right")) - 1, item, cosine, start, size))
    item_places, answer_places = ([word_places(w) for w in part] for part in (passages.words, passages.answers))
    best: dict[tuple[int, int], tuple[float, float, bool]] = {}
    for text, item, cosine, start, length in candidates:
        size, answer, start = len(passages.words[item]), len(passages.answers[item]), start - int(offsets[text])
        near = words[text][max(0, start - size) : start + length + size]
        ordered = common_subsequence(item_places[item], size, near, least=MIN_ORDERED * size) / size
        if not ordered:
            continue
        answered = common_subsequence(answer_places[item], answer, near) * 2 >= answer
        if ordered >= VERBATIM or (ordered >= MIN_ORDERED and answered):
            best[text, item] = max(best.get((text, item), (0.0, 0.0, False)), (ordered, cosine, answered))
    for (text, item), (ordered, cosine, answered) in sorted(best.items()):
        yield text, item, cosine, ordered, answered


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``cosine``, ``ordered_share``, ``answer_found``.

    ``benchmark`` has ``item_id``, ``text`` and may have ``answer``; without one,
    the last quarter of the passage stands in for it. Null or empty texts and
    items match nothing; repeated documents and items each have their own rows.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer"))
    kind = items.schema["item_id"].dataType
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], *T._parse_datatype_string("cosine double, ordered_share double, answer_found boolean").fields])
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        passages = prepare(docs, block)
        if passages is None:
            continue

        def search(batches, passages=passages):
            for batch in batches:
                texts = batch.column(1).to_pylist()
                rows = [
                    (first + i, passages.ids[item], *rest)
                    for first in range(0, len(texts), TEXTS_AT_ONCE)
                    for i, item, *rest in leaks_in(texts[first : first + TEXTS_AT_ONCE], passages)
                ]
                which, ids, *rest = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which, pa.int64())), pa.array(ids, to_arrow(kind)), *map(pa.array, rest, (pa.float64(), pa.float64(), pa.bool_()))],
                    names=schema.names,
                )

        result = result.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def to_arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    ids = find_leaks(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(ids, F.xxhash64("doc_id", "text") == F.col("__leaked"), "left_anti")
