"""Scheduled corpus jobs: each applies one operator to the whole ``documents`` table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import backoff, decontaminate, language, phrases, pieces, pii, quality, repeats, secrets, simhash
from tillroll.llm.shared import id_remainder, read_documents


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Credential spans per document, for removal before training."""
    return secrets.secret_digest(secrets.find_secrets(read_documents(spark, root)))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, root).withColumn("held_out", id_remainder("doc_id", 3) == 1)
    prototypes = language.learn_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language.language_of(F.col("text"), prototypes).alias("p")).select("doc_id", "held_out", "p.*")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 13 words from earlier documents are removed."""
    return repeats.remove_repeated_words(read_documents(spark, root))


def repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that stand earlier are removed."""
    return repeats.remove_repeated_bytes(read_documents(spark, root))


def model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a backoff model of the others; one in seven is held out of the training."""
    docs = read_documents(spark, root).withColumn("held_out", id_remainder("doc_id", 7) == 2)
    return backoff.learn_and_score(docs, ~F.col("held_out"), "held_out", keep_model=False)[0]


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_documents(spark, root), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data spans per document."""
    return pii.personal_data_digest(pii.find_personal_data(read_documents(spark, root)))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the evaluation benchmark, with the passage."""
    return decontaminate.find_leaks(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenize_job(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return pieces.tokenize(read_documents(spark, root))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the verdict on every document; the line model is fitted on the labelled ones."""
    return quality.judge_quality(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words hold together most firmly."""
    return phrases.collocations(read_documents(spark, root))
