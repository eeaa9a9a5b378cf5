"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shared import saved, split_words, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority over the hashes of the text's word shingles; 0 without words."""
    words = split_words(text_bytes(text).lower().decode("utf-8", "surrogatepass"))
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return compute(text)


def ball_masks(max_bits: int, segments: int = SEGMENTS) -> list[int]:
    """Bit changes that lead from a fingerprint to the keys it is posted under.

    Of two fingerprints within ``max_bits``, each can change half of the differing
    bits (rounded up) and meet the other at the same key. The changes are
    enumerated segment by segment.
    """
    width, radius = 64 // segments, (max_bits + 1) // 2
    balls = [
        [sum(1 << (s * width + bit) for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        for s in range(segments)
    ]
    masks = {0}
    for ball in balls:
        masks = {m | change for m in masks for change in ball if (m | change).bit_count() <= radius}
    return sorted(masks)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect any two distinct ``print`` values within ``max_bits`` bits.

    Multi-index hashing: every fingerprint is posted under the members of a small
    Hamming ball around it. At most as many fingerprints as the ball has members
    meet at one key, however large a group of near copies is; each is linked with
    the smallest of them after its full distance is checked. An odd ``max_bits``
    lets fingerprints meet that are one bit too far apart, so those keys list all
    their fingerprints and compare them.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in ball_masks(max_bits)])
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("print").distinct().repartition(partitions, "print")  # few bytes, but many postings each
    posted = distinct.select("print", F.explode(masks).alias("mask")).select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("key"))
    if max_bits % 2 == 0:
        links = posted.select(F.min("print").over(Window.partitionBy("key")).alias("a"), F.col("print").alias("b")).where("a != b")
    else:
        links = posted.select("key", F.col("print").alias("a")).join(posted.select("key", F.col("print").alias("b")), "key").where("a < b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print``, ``text_hash``, ``root`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``root`` names the connected group and ``component_id`` is its smallest id
    (null if all its ids are null). Null and empty texts share the fingerprint 0.
    """
    marked = saved(docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("print"), F.xxhash64("text").alias("text_hash")))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("low_id"))
    roots = connected_components(near_fingerprints(distinct, max_bits))
    grouped = saved(distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "low_id", F.coalesce("root", "print").alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("low_id").alias("component_id"))
    return marked.join(grouped.join(lowest, "root").select("print", "root", "component_id"), "print")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest id, null ids last."""
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    kept = near_duplicates(docs, shingle_words, max_bits).groupBy("root").agg(F.min(order).alias("k")).select("k.doc_id", "k.text_hash").distinct()
    kept = kept.select(F.xxhash64("doc_id", "text_hash").alias("__key"))
    marked = docs.withColumn("__key", F.xxhash64("doc_id", F.xxhash64("text")))
    # Rows that repeat both id and text are copies too.
    first = F.row_number().over(Window.partitionBy("__key").orderBy(F.lit(0)))
    return marked.join(kept, "__key", "left_semi").withColumn("__first", first).where("__first = 1").drop("__key", "__first")
