"""What a shard of the language model is told, and how it unpacks the answers one bucket at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm.backoff import END, RELIABLE, BackoffModel, Shard, add_up, in_order, in_shards, packed, packed_keys, send, unpacked


def test_answers_stay_packed_in_the_order_of_lengths_and_buckets():
    n = [packed(np.arange(size)) for size in (1, 2, 3)]
    sums = [packed(np.zeros(size * (RELIABLE + 2), np.int64)) for size in (1, 2, 3)]
    rows = pa.table({"length": [1, 0, 1], "bucket": [2, 0, 1], "n": n, "sums": sums})
    assert in_order(rows) == [[(n[1], sums[1])], [(n[2], sums[2]), (n[0], sums[0])]]


def test_an_answer_fills_the_sequences_in_their_order_and_must_be_whole():
    vocabulary = np.append(np.array([3, 5], np.uint64), END)
    shard = Shard(packed(np.array([3])), packed(np.array([True])), packed_keys(vocabulary), packed(np.array([0, 1, 2], np.uint32)))
    s = shard.sequences(0, [], None)
    answer = [(packed(np.arange(first, last) << 1), packed(np.full((RELIABLE + 2) * (last - first), last))) for first, last in ((0, 3), (3, len(s.keys)))]
    n, sums, only = shard.answered(s, answer, None, 1.0)
    assert n.tolist() == list(range(len(s.keys))) and not only.any()
    assert sums[0].tolist() == [3, 3, 3, *[len(s.keys)] * (len(s.keys) - 3)]
    with pytest.raises(ValueError, match="were answered"):
        shard.answered(s, answer[:1], None, 1.0)


def test_a_shard_is_told_in_full_only_of_contexts_from_which_it_backs_off(spark):
    docs, model = spark.createDataFrame([(1, "a b a c"), (2, "a b")], "doc_id long, text string"), BackoffModel(2, 1, 8, 4)

    def likely(learn):
        """The likelihoods told with contexts of one word."""
        shards = in_shards(docs, learn, [])
        words = add_up(send(shards, None, 0, model, 0, 1), True).where("shard is not null")
        pairs = add_up(send(shards, words.withColumn("length", F.lit(0)), 1, model, 0, 1), True).where("shard is not null")
        return np.concatenate([unpacked(row.sums, np.int64).reshape(RELIABLE + 2, -1)[-1] for row in pairs.collect()])

    assert not likely(F.lit(True)).any()
    # Only the end after "b" is not seen in the first document.
    assert np.count_nonzero(likely(F.col("doc_id") == 1)) == 1
