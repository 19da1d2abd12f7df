"""The corpus operators applied to the tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each function takes (spark, tables_dir), runs one operator over whole tables and returns
its result by document or page id.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import decontamination, fingerprints, language, line_chunks, near_duplicates, packing, pieces, quality, ranking, toxicity, url_filter, warc
from jobsift.session import work_folder
from jobsift.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").select("doc_id", F.col(column).alias("label"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    trees = language.learn_languages(docs.where(~_held_out(3, 1)))
    found = language.identify_languages(docs, trees)
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a text is toxic, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = _labels(spark, tables_dir, "toxic").where(~_held_out(4, 2))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return _judged(scored, _held_out(4, 2))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a text is of good quality, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    labels = _labels(spark, tables_dir, "quality").where(~_held_out(5, 0))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return _judged(scored, _held_out(5, 0))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


# Host, path and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def verdict_on_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def fingerprints_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and how alike they are."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = pieces.encode_texts(read_table(spark, tables_dir, "documents"), model_file)
    return pieces.decode_tokens(tokens, model_file)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a web archive and read back from it."""
    folder = f"{work_folder(spark, 'archive')}/warc"
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_records(spark, folder)
    return warc.archived_pages(records, warc.reassemble(records))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has."""
    return line_chunks.without_repeated_chunks(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "removed"
    )


# Tokens of a training sequence.
SEQUENCE = 1024


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of ``SEQUENCE`` tokens, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file, SEQUENCE)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(digests, SEQUENCE)


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return ranking.rank_documents(docs, items)
