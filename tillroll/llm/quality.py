"""Which documents are worth keeping: simple counts, and a line model that tells content from boilerplate.

The line model is a linear-chain conditional random field: every line has a few
yes/no traits, neighbouring lines tend to share their label, and the best label
sequence of a document is found by Viterbi decoding. A document stays if enough
of its words stand in content lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import split_words, text_bytes, word_hashes

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50
MIN_CONTENT = 0.5
# The model is fitted on this many judged documents at most, and on this many lines of each.
TRAINING_DOCUMENTS = 1000
TRAINING_LINES = 24
TRAITS = 12
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word sequence found at least twice in the text."""
    if len(words) < 4:
        return 0
    h = word_hashes(words)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:] * np.uint64(0x165667B19E3779F9)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice, covered = counts[which] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeats of earlier lines, and repeated words."""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def line_traits(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Traits and word count of each line that has a word."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    traits, sizes, seen = np.zeros((len(lines), TRAITS), np.float32), np.zeros(len(lines)), set()
    for i, line in enumerate(lines):
        words, n = line.split(), len(line)
        letters = re.sub(r"[\W\d_]", "", line)
        marks = sum(map(line.count, SYMBOLS))
        traits[i] = (
            1,
            n < 20,
            line.rstrip(WHITE)[-1] in ".?!:;\"”",
            marks * 20 > n,
            marks * 50 > n,
            line.count("!") * 20 > n,
            sum(map(str.isupper, letters)) * 2 > len(letters),
            len(letters) * 2 < n,
            len(words) > 9 and len(set(words)) * 2 < len(words),
            line in seen,
            " | " in line,
            "http" in line or "©" in line or "Licen" in line,
        )
        sizes[i] = len(words)
        seen.add(line)
    return traits, sizes


@dataclass
class LineModel:
    """Scores of the two labels (0 boilerplate, 1 content): per trait for the line, per pair for neighbours."""

    emit: np.ndarray
    step: np.ndarray

    def labels(self, traits: np.ndarray) -> np.ndarray:
        """The best label sequence (Viterbi); ties go to content."""
        scores = (traits @ self.emit).tolist()
        if not scores:
            return np.zeros(0, bool)
        (a, b), (c, d) = self.step.tolist()
        low, high, back = *scores[0], []
        for x, y in scores[1:]:
            back.append((high + c >= low + a, high + d >= low + b))
            low, high = max(low + a, high + c) + x, max(low + b, high + d) + y
        path = [high >= low]
        for step in reversed(back):
            path.append(step[path[-1]])
        return np.array(path[::-1])


def fit_line_model(documents: list[np.ndarray], good: np.ndarray, rounds: int = 2, steps: int = 80) -> LineModel:
    """Maximum-likelihood training on documents judged as a whole.

    All lines start with their document's judgement. After each round, lines of
    bad documents are labelled anew by the model, since such documents may hold
    good lines too; the lines of good documents stay content.
    """
    longest = max(map(len, documents))
    x = np.zeros((len(documents), longest, TRAITS))
    real = np.zeros((len(documents), longest), bool)
    for i, traits in enumerate(documents):
        x[i, : len(traits)], real[i, : len(traits)] = traits, True
    y = np.repeat(good.astype(int)[:, None], longest, axis=1)
    model = LineModel(np.zeros((TRAITS, 2)), np.zeros((2, 2)))
    # Both kinds of documents weigh the same, whatever their share of the sample.
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    for round_ in range(rounds):
        for _ in range(steps):
            emit, step = gradient(model, x, y, real, weight)
            model.emit += 2.0 * (emit - 1e-3 * model.emit)
            model.step += 0.5 * (step - 1e-2 * model.step)
        if round_ < rounds - 1:
            for i in np.flatnonzero(~good):
                labels = model.labels(documents[i])
                y[i, : len(labels)] = labels if not labels.all() else 0
    return model


def gradient(model: LineModel, x: np.ndarray, y: np.ndarray, real: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected traits and label pairs under the model (forward-backward over all documents at once)."""
    scores, n = x @ model.emit, x.shape[1]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, n):
        new = np.logaddexp(ahead[:, t - 1, :1] + model.step[0], ahead[:, t - 1, 1:] + model.step[1]) + scores[:, t]
        ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
    for t in range(n - 2, -1, -1):
        later = scores[:, t + 1] + behind[:, t + 1]
        new = np.logaddexp(model.step[:, 0] + later[:, :1], model.step[:, 1] + later[:, 1:])
        behind[:, t] = np.where(real[:, t + 1, None], new, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    share = real * (weight / np.maximum(1, real.sum(axis=1)))[:, None]
    expected = np.exp(ahead + behind - total[:, None, None])
    emit = np.einsum("dlt,dly,dl->ty", x, np.eye(2)[y] - expected, share)
    pair = ahead[:, :-1, :, None] + model.step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
    both = np.where(real[:, 1:, None, None], np.exp(np.minimum(pair, 0)), 0)
    seen = np.eye(2)[y[:, :-1], :, None] * np.eye(2)[y[:, 1:]][:, :, None, :]
    return emit, np.einsum("dlab,dl->ab", seen - both, share[:, 1:])


def training_window(text: str) -> np.ndarray:
    """Traits of ``TRAINING_LINES`` neighbouring lines from anywhere in the text; the text's hash says where."""
    traits, _ = line_traits(text)
    places = max(1, len(traits) - TRAINING_LINES + 1)
    start = int(word_hashes([text_bytes(text)])[0]) % places
    return traits[start : start + TRAINING_LINES]


def train_line_model(docs: DataFrame, judged: DataFrame) -> LineModel:
    """Fit the line model on a bounded sample of ``judged`` (``doc_id``, ``quality`` 0 or 1), evenly from both judgements.

    Without both judgements every line counts as content.
    """
    half = TRAINING_DOCUMENTS // 2
    clear = judged.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    picked = [clear.where(F.col("low") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for q in (0, 1)]

    @F.arrow_udf("array<float>")
    def traits(texts: pa.Array) -> pa.Array:
        return pa.array([training_window(t.as_py() or "").ravel().tolist() for t in texts], pa.list_(pa.float32()))

    # An id that stands on several rows gives its first text, so the sample is as large as what was picked.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").groupBy("doc_id", "low").agg(F.min("text").alias("text"))
    sample = texts.select("doc_id", "low", traits(F.col("text")).alias("traits")).orderBy("doc_id")
    rows = [(np.array(r.traits).reshape(-1, TRAITS), r.low == 1) for r in sample.collect() if r.traits]
    good = np.array([g for _, g in rows], bool)
    if not len(rows) or good.all() or not good.any():
        return LineModel(np.zeros((TRAITS, 2)), np.zeros((2, 2)))
    return fit_line_model([t for t, _ in rows], good)


def assess(text: Column, model: LineModel) -> Column:
    """The text's counts and ``content_share``: the share of its words in lines that the model labels content."""
    names = [part.split()[0] for part in COUNTS.split(", ")]

    @F.arrow_udf(f"{COUNTS}, content_share double")
    def compute(texts: pa.Array) -> pa.Array:
        counts, shares = [], []
        for t in texts:
            value = t.as_py() or ""
            counts.append(text_counts(value))
            traits, sizes = line_traits(value)
            shares.append(float(sizes[model.labels(traits)].sum() / sizes.sum()) if sizes.sum() else 0.0)
        columns = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * len(names)
        return pa.StructArray.from_arrays([*columns, pa.array(shares, pa.float64())], names=[*names, "content_share"])

    return compute(text)


def judge_quality(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``content_share`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts that are short or mostly repeat themselves fail outright, null and empty ones among them.
    Repeated rows and ids get a verdict each; the line model sees one text per id.
    """
    result = docs.select("doc_id", assess(F.col("text"), train_line_model(docs, judged)).alias("a")).select("doc_id", "a.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return result.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= MIN_CONTENT))
