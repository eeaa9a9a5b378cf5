"""Text to subword pieces and back, without loss.

A text is cut into the sequence of vocabulary pieces with the highest total
log-probability (unigram segmentation: Viterbi over the piece trie). White space
becomes part of the pieces as a marker, and what no piece covers is spelled in
byte pieces, so that decoding gives back the exact text.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as formats

VOCABULARY = "piece_bpe_32k.model"
MARKER = "▁"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def unigram_model(path: str) -> bytes:
    """The vocabulary file at ``path`` as a unigram model with byte fallback.

    A vocabulary that only ranks its pieces gets log-probabilities by Zipf's law.
    """
    model = formats.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type != formats.TrainerSpec.UNIGRAM:
        ordinary = [p for p in model.pieces if p.type == formats.ModelProto.SentencePiece.NORMAL]
        total = math.log(sum(1 / (rank + 1) for rank in range(len(ordinary))))
        for rank, piece in enumerate(sorted(ordinary, key=lambda p: -p.score)):
            piece.score = -math.log(rank + 1) - total
        model.trainer_spec.model_type = formats.TrainerSpec.UNIGRAM
    # The leading space is added and removed here, so that parts of a text can be encoded on their own.
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


class Pieces:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.marker = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in MARKER.encode()]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text. A marker character that the text itself contains is spelled in bytes."""
        first, *rest = f" {text}".split(MARKER)
        ids = [self.processor.encode(first)]
        for part in rest:
            ids += [self.marker, self.processor.encode(part)]
        return np.concatenate([np.array(part, np.int32) for part in ids])

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)[1:]


def encode_pieces(text: Column, model: bytes) -> Column:
    """``(ids, exact)`` per text: its piece ids, and whether decoding them gives the text back.

    A null text has null ids and counts as exact.
    """

    @F.arrow_udf("ids array<int>, exact boolean")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, found, exact = Pieces(model), [], []
        for text in texts.to_pylist():
            ids = pieces.processor.encode("") if text is None else pieces.encode(text)
            found.append(np.asarray(ids, np.int32))
            exact.append(text is None or pieces.decode(ids.tolist()) == text)
        offsets = np.append(0, np.cumsum([len(ids) for ids in found])).astype(np.int32)
        values = np.concatenate([np.empty(0, np.int32), *found])
        lists = pa.ListArray.from_arrays(offsets, values, mask=texts.is_null())
        return pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], names=["ids", "exact"])

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces, values, ends = Pieces(model), lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        known = lists.is_valid().to_pylist()
        return pa.array([pieces.decode(values[a:b].tolist()) if k else None for a, b, k in zip(ends, ends[1:], known)], pa.string())

    return decode(ids)


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``exact`` (decoding gives the text back) for every row of ``docs``."""
    model = unigram_model(vocabulary or default_vocabulary())
    encoded = docs.select("doc_id", encode_pieces(F.col("text"), model).alias("e")).select("doc_id", "e.ids", "e.exact")
    n = F.when(F.col("ids").isNull(), 0).otherwise(F.size("ids"))
    return encoded.select("doc_id", n.cast("long").alias("n_pieces"), "ids", "exact")
