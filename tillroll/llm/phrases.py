"""Phrases whose words stand together much more often than apart.

Most phrases of a corpus occur once or twice, so counting all of them at once
would shuffle several times the corpus. The documents are therefore dealt into a
few shards that are mined one after the other. A phrase with ``support``
occurrences in all has at least ``support / shards`` of them in some shard, so
nothing is missed by keeping what each shard has that often. The union of these
phrases is then counted exactly over all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import saved, shuffles_removed, text_bytes, word_hashes

SUPPORT = 30
LONGEST = 4
SHARDS = 6
TOP = 2000
COVERED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

# Phrases end at these characters.
ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", b"\n" * 10)
# Candidates are marked in a table of this many bits (8 MB), whatever their number; a wrongly marked phrase is counted and dropped.
MARK_BITS = 26
WORDS_AT_ONCE = 1_000_000


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of every stretch between two phrase ends, ``A`` to ``Z`` in lower case."""
    for piece in text_bytes(text).lower().translate(ENDS).split(b"\n"):
        if words := piece.split():
            yield words


def word_groups(batches: Iterator[pa.RecordBatch], size: int = WORDS_AT_ONCE) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words of many pieces at a time, with the words left in their piece and the hash of their language.

    A group grows beyond ``size`` only by its last piece, however long a document is.
    """
    words, lengths, seeds = [], [], []
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            seed = word_hashes([text_bytes(lang.as_py())])[0]
            for piece in pieces(text.as_py()):
                words += piece
                lengths.append(len(piece))
                seeds.append(seed)
                if len(words) >= size:
                    yield words, *per_word(lengths, seeds)
                    words, lengths, seeds = [], [], []
    if words:
        yield words, *per_word(lengths, seeds)


def per_word(lengths: list[int], seeds: list[np.uint64]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array(lengths)
    ends = np.cumsum(sizes)
    return np.repeat(ends, sizes) - np.arange(ends[-1]), np.repeat(np.array(seeds, np.uint64), sizes)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spot = keys >> np.uint64(64 - MARK_BITS)
    return (marks[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_keys(
    words: list[bytes], left: np.ndarray, seeds: np.ndarray, longest: int, marks: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: where its phrases begin, and a 64-bit key of each from its language and words.

    With ``marks``, phrases of three words and more come only if all pairs of neighbours in them are marked.
    """
    hashes, keys, at = word_hashes(words), seeds, np.arange(len(words))
    for length in range(1, longest + 1):
        fits = left[at] >= length
        if marks is not None and length > 2:
            fits &= pairs[at + length - 2]
        at, keys = at[fits], keys[fits]
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[at + length - 1]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        yield length, at, keys
        if marks is not None and length == 2:
            pairs, known = np.zeros(len(words), bool), marked(marks, keys)
            at, keys = at[known], keys[known]
            pairs[at] = True


def count_keys(lengths: range, marks=None) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, left, seeds in word_groups(batches):
            for length, _, keys in phrase_keys(words, left, seeds, lengths[-1], marks and marks.value):
                if length in lengths:
                    found, times = np.unique(keys, return_counts=True)
                    yield pa.record_batch({"key": found.view(np.int64), "times": times})

    return count


def count_marked(marks, longest: int) -> Callable:
    """Counts of the marked phrases as text, and per language the number of all words under a null phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            langs = {int(word_hashes([text_bytes(name)])[0]): name for name in set(names)}
            for words, left, seeds in word_groups(iter([batch])):
                found, times = np.unique(seeds, return_counts=True)
                yield pa.record_batch({"lang": pa.array([langs[int(s)] for s in found], pa.string()), "phrase": pa.nulls(len(found), pa.string()), "times": times})
                for length, at, keys in phrase_keys(words, left, seeds, longest, marks.value):
                    kept = marked(marks.value, keys)
                    _, first, times = np.unique(keys[kept], return_index=True, return_counts=True)
                    starts = at[kept][first]
                    yield pa.record_batch(
                        {
                            "lang": pa.array([langs[int(s)] for s in seeds[starts]], pa.string()),
                            "phrase": pa.array([b" ".join(words[i : i + length]) for i in starts.tolist()], pa.binary()).cast(pa.string()),
                            "times": times,
                        }
                    )

    return count


def locally_frequent(texts: DataFrame, support: int, longest: int, shards: int) -> np.ndarray:
    """Marks for every phrase that some shard of ``texts`` has at least ``support / shards`` times.

    Words and pairs come first: a longer phrase can only be as frequent if all its pairs are.
    """
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    spot = F.shiftrightunsigned("key", 64 - MARK_BITS) + 1
    for lengths in filter(len, (range(1, 3), range(3, longest + 1))):
        known = texts.sparkSession.sparkContext.broadcast(marks.copy()) if lengths[0] > 2 else None
        for shard in range(shards):
            with shuffles_removed(texts.sparkSession):
                part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(shards)) == shard)
                counts = part.select("text", "lang").mapInArrow(count_keys(lengths, known), "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
                frequent = counts.where(F.col("times") * shards >= support)
                tables = frequent.groupBy(F.bitmap_bucket_number(spot).alias("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
                for row in tables.collect():
                    bits = np.frombuffer(row.bits, np.uint8)
                    marks[(row.place - 1) * len(bits) : row.place * len(bits)] |= bits
    return marks


def count_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of every phrase up to ``longest`` words with ``support`` occurrences in its language.

    The row of each language with a null ``phrase`` counts all its words.
    """
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    marks = texts.sparkSession.sparkContext.broadcast(locally_frequent(texts, support, longest, shards))
    counts = texts.select("text", "lang").mapInArrow(count_marked(marks, longest), "lang string, phrase string, times long")
    return saved(counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("phrase").isNull() | (F.col("times") >= support)))


def joined(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame,
    support: int = SUPPORT,
    longest: int = LONGEST,
    shards: int = SHARDS,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``doc_id``, ``text``, ``lang``) by how firmly they hold together.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts at the weakest cut), ``n`` (all words of the language) and ``score``: two
    million times ``a / (l + r)``, rounded down. Phrases of which a longer one holds
    ``covered_percent`` of the occurrences are left out.

    Texts count in full, repeated rows each time. Null texts have no words, a null
    language is ``und``, and ties go to the more frequent phrase, then to the first
    in byte order.
    """
    counts = count_phrases(docs, support, longest, shards)
    single = counts.where(F.col("phrase").isNotNull())
    phrases = single.select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined("words", 1, F.col("k")).alias("first"), joined("words", F.col("k") + 1, F.size("words")).alias("rest"))
    part = lambda name, times: single.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.greatest(F.size("words") - 1, F.lit(2)))).alias("length")).where(F.col("length") < F.size("words"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", joined("words", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    exact = lambda name: F.col(name).cast("decimal(20, 0)")
    covered = around.withColumnRenamed("longer", "__longer")
    free = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("__longer").isNull() | (exact("__longer") * 100 < exact("a") * covered_percent)
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
