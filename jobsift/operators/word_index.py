"""An inverted index with word positions, stored once and searched without the texts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.session import stored
from jobsift.sinks.parquet import read_current, replace_postings

WORD = r"[\p{L}\p{Nd}]+"
# Words are spread over so many folders; a search reads those of its own words.
FOLDERS = 64


def _folder_of(word):
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(files: DataFrame, folder: str, text_col: str = "value") -> None:
    """Store the words of ``files`` (path and text) below ``folder``: their places, and each file's size."""
    # Each word is stored with its file's number, as paths are far longer than words. The numbers differ
    # from run to run, so they are stored with the texts before both tables are made.
    numbered = stored(files.select(F.monotonically_increasing_id().alias("file"), "path", F.col(text_col).alias("text")), "numbered_files")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    replace_postings(numbered.select("file", "path", F.size(words).alias("words")), f"{folder}/files")
    places = numbered.select("file", F.posexplode(words).alias("place", "word")).withColumn("word", F.lower("word"))
    places = places.withColumn("part", _folder_of("word"))
    # A frequent word is split over several tasks; each writes its rows in order of word.
    replace_postings(places.hint("rebalance", "part").sortWithinPartitions("part", "word"), f"{folder}/places", ["part"])


def phrase_counts(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase, path, words, times``: where the words of each phrase follow one another; phrases by number from 0.

    ``words`` is the size of the file.
    """
    wanted = spark.createDataFrame([(i, p) for i, p in enumerate(phrases)], "phrase int, text string")
    wanted = wanted.select("phrase", F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("nth", "word"))
    wanted = wanted.withColumn("part", _folder_of("word"))
    rows = wanted.collect()
    size = wanted.groupBy("phrase").agg(F.count("*").alias("size"))
    places = read_current(spark, f"{folder}/places")
    places = places.where(F.col("part").isin({r["part"] for r in rows}) & F.col("word").isin({r["word"] for r in rows}))
    met = places.join(F.broadcast(wanted.drop("part")), "word").select("phrase", "file", (F.col("place") - F.col("nth")).alias("start"))
    whole = met.groupBy("phrase", "file", "start").agg(F.count("*").alias("size")).join(F.broadcast(size), ["phrase", "size"])
    times = whole.groupBy("phrase", "file").agg(F.count("*").alias("times"))
    return times.join(read_current(spark, f"{folder}/files"), "file").select("phrase", "path", "words", "times")


def rank_files(spark: SparkSession, folder: str, searches: Mapping[int, Sequence[str]], top: int = 20) -> DataFrame:
    """``search, rank, path, score`` of the ``top`` most relevant files for each search, a list of phrases.

    A phrase counts for more the fewer files have it, the more often it occurs, and the shorter the file.
    """
    phrases = [(search, phrase) for search, own in searches.items() for phrase in own]
    n_files, mean = read_current(spark, f"{folder}/files").agg(F.count("*"), F.avg("words")).first()
    found = phrase_counts(spark, folder, [phrase for _, phrase in phrases])
    having = found.groupBy("phrase").agg(F.count("*").alias("having"))
    search_of = spark.createDataFrame([(i, search) for i, (search, _) in enumerate(phrases)], "phrase int, search int")
    rare = F.log(1 + (n_files - F.col("having") + 0.5) / (F.col("having") + 0.5))
    often = 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("words") / (mean or 1)))
    scores = (
        found.join(F.broadcast(having), "phrase")
        .join(F.broadcast(search_of), "phrase")
        .groupBy("search", "path")
        .agg(F.round(F.sum(rare * often), 6).alias("score"))
    )
    best = Window.partitionBy("search").orderBy(F.desc("score"), "path")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("search", "rank", "path", "score")
