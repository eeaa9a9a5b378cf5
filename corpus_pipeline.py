"""From raw documents to token sequences for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those to
go on with, in the same columns; the last one returns their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, language, pieces, pii, simhash
from tillroll.llm.shared import read_documents
from tillroll.session import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter, whatever their length."""
    prototypes = language.learn_languages(docs)
    found = language.language_of(F.col("text"), prototypes)["lang_pred"]
    return docs.where(found != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by labels."""
    return pii.redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the texts into vocabulary pieces."""
    return pieces.tokenize(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``, each written and read again below the checkpoint folder."""
    folder, docs = f"{checkpoint_root(spark)}/tillroll/corpus-{uuid.uuid4().hex}", read_documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
