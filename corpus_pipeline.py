"""Cleaning a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and is written as a table, so a
run can be taken up after any stage. Run it with ``run(spark, tables_dir)``, where the folder
holds ``documents.parquet`` and ``benchmark.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import decontamination, language, line_chunks, near_duplicates, pieces
from jobsift.session import stored
from jobsift.sources.tables import read_table

# A text without a clear language is no use for training.
LEAST_LANGUAGE_SCORE = 0.5


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that is known from the documents' own labels."""
    found = language.identify_languages(docs, language.learn_languages(docs), keep=docs.columns)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; what is left empty goes."""
    cut = line_chunks.without_repeated_chunks(docs).where("removed = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_tokens(pieces.encode_texts(docs, model_file), model_file)


STAGES = [
    ("language", with_known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
