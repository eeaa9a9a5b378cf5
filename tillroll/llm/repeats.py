"""Passages that repeat across documents, found exactly.

A passage is a fixed number of neighbouring units: words, or bytes. Comparing
every passage with every other would move the corpus many times over, so it is
done by ranks of growing length. First, each passage is filed under the smallest
hash among its short sequences. Neighbouring passages mostly share that sequence,
so only a few ranks per text are sorted, and those that occur once drop out.
Then the passages filed under a recurring rank are compared in full. A phrase
that very many texts share gives one rank to all the different passages around
it; these are filed once more, each under a hash of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import split_words, text_bytes, word_hashes

# Documents are dealt into parts of about this many bytes; one part is in a task's memory at a time.
PART_BYTES = 8_000_000
# A rank given by more places than this is split into its passages.
MANY = 2000
UNITS_AT_ONCE = 1_000_000
LAST = (1 << 63) - 1
RUNS = pa.schema([*((name, pa.int64()) for name in ("rank", "doc", "row", "first", "last")), ("body", pa.binary())])


@dataclass(frozen=True)
class Unit:
    """How texts are cut, and how long passages are.

    ``repeats_within`` tells whether a passage also counts as repeated when it stands earlier in the same document.
    """

    length: int
    short: int
    words: bool
    repeats_within: bool

    def cut(self, text: str | None):
        return split_words(text) if self.words else text_bytes(text)

    def hashes(self, units) -> np.ndarray:
        return word_hashes(units) if self.words else np.frombuffer(units, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)


WORDS = Unit(length=13, short=5, words=True, repeats_within=False)
BYTES = Unit(length=100, short=24, words=False, repeats_within=True)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` neighbours, built from runs of doubling length."""
    out, have, at = None, hashes, 0
    size = 1
    while length:
        if length & 1:
            out = have if out is None else mixed(out[: len(have) - at], have[at:]) if len(have) > at else have[:0]
            at += size
        length >>= 1
        if length:
            have = mixed(have[:-size], have[size:]) if len(have) > size else have[:0]
            size *= 2
    return out


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = min(len(a), len(b))
    x = (a[:n] ^ (a[:n] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b[:n]
    x ^= x >> np.uint64(32)
    return x * np.uint64(0x94D049BB133111EB)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def ranks(hashes: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every passage (the smallest hash of its short sequences), and the ranks once per place that gives them."""
    if len(hashes) < unit.length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    short, width = sequence_hashes(hashes, unit.short), unit.length - unit.short + 1
    rank = smallest(short, width)
    # A sequence gives a rank if it is the smallest of some passage around it.
    edge = np.zeros(width - 1, np.uint64)
    around = ~smallest(~np.concatenate([edge, rank, edge]), width)
    return rank, short[around == short]


def single_passages(runs: list[tuple[int, int, int, np.ndarray]], unit: Unit) -> tuple[np.ndarray, ...]:
    """Two hashes, document, row and place of every passage in the ``runs`` (document, row, place, unit hashes)."""
    found, part, size = [], [], 0
    for i, run in enumerate(runs):
        part.append(run)
        size += len(run[3])
        if size < UNITS_AT_ONCE and i + 1 < len(runs):
            continue
        doc, row, first, hashes = zip(*part)
        sizes, units = np.array([len(h) for h in hashes]), np.concatenate(hashes)
        n = sizes - unit.length + 1
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = inside + np.repeat(np.cumsum(sizes) - sizes, n)
        both = (sequence_hashes(h, unit.length)[at] for h in (units, mixed(units, ~units)))
        found.append((*both, *(np.repeat(np.array(c, np.int64), n) for c in (doc, row)), np.repeat(first, n) + inside))
        part, size = [], 0
    return tuple(map(np.concatenate, zip(*found)))


def split_runs(runs: list[tuple[int, int, int, np.ndarray]], unit: Unit) -> list[pa.Table]:
    """The passages of ``runs``, each under its own hash; those that stand earlier among them are settled here."""
    if not runs:
        return []
    columns = single_passages(runs, unit)
    order = np.lexsort(columns[::-1])
    rank, check, doc, row, at = (c[order] for c in columns)
    new = np.append(True, (rank[1:] != rank[:-1]) | (check[1:] != check[:-1]))
    repeated = doc[np.flatnonzero(new)][np.cumsum(new) - 1] < doc
    if unit.repeats_within:
        repeated[1:] |= ~new[1:] & (row[1:] == row[:-1])
    unsettled = ~repeated
    ends = np.arange(unsettled.sum() + 1, dtype=np.int32) * 8
    body = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(check[unsettled].tobytes())])
    sent = pa.table([rank[unsettled].view(np.int64), doc[unsettled], row[unsettled], at[unsettled], at[unsettled] + 1, body], schema=RUNS)
    by = np.lexsort((at[repeated], row[repeated]))
    doc, row, at = (c[repeated][by] for c in (doc, row, at))
    begin = np.flatnonzero((np.diff(row, prepend=0) != 0) | (np.diff(at, prepend=-2) != 1))
    last = at[np.append(begin[1:], len(at))[: len(begin)] - 1] + 1
    return [sent, pa.table([row[begin], doc[begin], row[begin], at[begin], last, pa.nulls(len(begin), pa.binary())], schema=RUNS)]


def parted(docs: DataFrame) -> tuple[DataFrame, int]:
    """The texts with their part and a hash that tells their rows apart, and the number of parts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // PART_BYTES) + 1
    row = F.xxhash64("doc_id", "text")
    return docs.select(F.pmod(row, F.lit(parts)).cast("int").alias("part"), "doc_id", "text", row.alias("row")), parts


def recurring_runs(texts: DataFrame, unit: Unit) -> DataFrame:
    """The passages that may repeat, as runs of neighbours under the rank they share; runs without a ``body`` are known to repeat."""
    def file_ranks(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt: dict[int, list[np.ndarray]] = {}
            for part, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                dealt.setdefault(part, []).append(ranks(unit.hashes(unit.cut(text.as_py())), unit)[1])
            for part, found in dealt.items():
                rank, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"rank": rank.view(np.int64), "part": np.full(len(rank), part, np.int32), "n": n.astype(np.int32)})

    filed = texts.select("part", "text").mapInArrow(file_ranks, "rank long, part int, n int")
    recurring = filed.select("rank", "part", F.sum("n").over(Window.partitionBy("rank")).alias("n")).where("n > 1").select("rank", "part", (F.col("n") > MANY).alias("many"))

    def compare_locally(mine: pa.Table, known: pa.Table) -> pa.Table:
        """The passages of a part under recurring ranks, each distinct run once; later copies are settled here."""
        recur, at = np.unique(known["rank"].to_numpy().view(np.uint64), return_index=True)
        many = known["many"].to_numpy()[at]
        rows = {row: (LAST if doc is None else doc, text) for row, doc, text in zip(mine["row"].to_pylist(), mine["doc_id"].to_pylist(), mine["text"])}
        seen: dict[tuple[int, bytes], int] = {}
        out: list[tuple] = []
        split: list[tuple[int, int, int, np.ndarray]] = []
        for row, (doc, text) in sorted(rows.items(), key=lambda item: (item[1][0], item[0])) if len(recur) else ():
            units = unit.cut(text.as_py())
            hashes = unit.hashes(units)
            rank, _ = ranks(hashes, unit)
            if not len(rank):
                continue
            place = np.minimum(np.searchsorted(recur, rank), len(recur) - 1)
            kept = recur[place] == rank
            new = np.flatnonzero(np.append(True, (rank[1:] != rank[:-1])))
            ends = np.append(new[1:], len(rank))
            whole = sequence_hashes(hashes, unit.length) if unit.words else None
            for start, end in zip(new[kept[new]].tolist(), ends[kept[new]].tolist()):
                body = whole[start:end].tobytes() if unit.words else units[start : end + unit.length - 1]
                key = (int(rank[start].view(np.int64)), body)
                first = seen.setdefault(key, doc)
                # A copy needs no comparison any more; it travels under its row, so that copies do not pile up.
                if first < doc:
                    out.append((row, doc, row, start, end, None))
                elif many[place[start]]:
                    split.append((doc, row, start, hashes[start : end + unit.length - 1].copy()))
                else:
                    out.append((key[0], doc, row, start, end, body))
        columns = list(zip(*out)) or [()] * 6
        return pa.concat_tables([pa.table([pa.array(c, kind) for c, kind in zip(columns, RUNS.types)], schema=RUNS), *split_runs(split, unit)])

    return texts.groupBy("part").cogroup(recurring.groupBy("part")).applyInArrow(compare_locally, "rank long, doc long, row long, first long, last long, body binary")


def find_repeats(docs: DataFrame, unit: Unit, finish: Callable, schema: str) -> DataFrame:
    """Mark every unit of every text that an earlier passage covers, and hand text and marks to ``finish``.

    ``docs`` needs ``doc_id`` and ``text``. A passage is repeated if it also
    starts in a document with a smaller id. Null ids come after all others and
    not before each other; rows that share an id do not repeat each other.
    ``finish(text, covered)`` returns the result columns after ``doc_id``.

    Documents travel once, to the part they belong to. A very common passage is
    sent once per part, not per document.
    """
    texts, parts = parted(docs)
    runs = recurring_runs(texts, unit)
    step, size = (8, 8) if unit.words else (1, unit.length)

    def compare(batches) -> Iterator[pa.RecordBatch]:
        """Runs arrive by rank and document order; a passage is repeated if an earlier document had it."""
        rank, owner, seen, own = None, None, {}, set()
        for batch in batches:
            out = []
            for r, doc, row, first, last, body in zip(*(c.to_pylist() for c in batch.columns)):
                if body is None:
                    out.append((row, first, last))
                    continue
                if r != rank:
                    rank, owner, seen = r, None, {}
                if row != owner:
                    owner, own = row, set()
                begun = None
                for i in range(last - first):
                    passage = body[i * step : i * step + size]
                    repeated = seen.setdefault(passage, doc) < doc
                    if unit.repeats_within and not repeated:
                        repeated = passage in own
                        own.add(passage)
                    if repeated and begun is None:
                        begun = first + i
                    elif not repeated and begun is not None:
                        out.append((row, begun, first + i))
                        begun = None
                if begun is not None:
                    out.append((row, begun, last))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "first", "last"])

    repeated = (
        runs.repartition("rank").sortWithinPartitions("rank", "doc", "row", "first").mapInArrow(compare, "row long, first long, last long")
    ).withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))

    def conclude(mine: pa.Table, found: pa.Table) -> pa.Table:
        spans: dict[int, list[tuple[int, int]]] = {}
        for row, first, last in zip(found["row"].to_pylist(), found["first"].to_pylist(), found["last"].to_pylist()):
            spans.setdefault(row, []).append((first, last))
        results = []
        for row, text in zip(mine["row"].to_pylist(), mine["text"]):
            units = unit.cut(text.as_py())
            covered = np.zeros(len(units) + 1, np.int32)
            for first, last in spans.get(row, ()):
                covered[first] += 1
                covered[last + unit.length - 1] -= 1
            results.append(finish(units, np.cumsum(covered[:-1]) > 0))
        return pa.table([mine["doc_id"], *map(pa.array, zip(*results))], names=[part.split()[0] for part in f"doc_id long, {schema}".split(", ")])

    return texts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(conclude, f"doc_id long, {schema}")


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the digest of the words left when passages of 13 words from earlier documents go."""

    def finish(words: list[bytes], covered: np.ndarray) -> tuple[int, int, str]:
        kept = b" ".join(word for word, gone in zip(words, covered.tolist()) if not gone)
        return len(words), int(covered.sum()), hashlib.sha256(kept).hexdigest()

    return find_repeats(docs, WORDS, finish, "n_words long, n_removed long, kept_sha256 string")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the digest of the bytes left when 100-byte strings seen earlier go."""

    def finish(text: bytes, covered: np.ndarray) -> tuple[int, int, int, str]:
        spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        return len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()

    return find_repeats(docs, BYTES, finish, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
