"""Related job classes, by the words that their requirement texts have in common."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import stored


def word_weights(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key, word, weight``: occurrences in the distinct texts of each key times how rare the word is.

    Words are runs of ASCII letters in lower case. A word that all keys use weighs nothing and is left out.
    """
    # Letters are lowered one by one: other signs could turn into ASCII letters.
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z]+"), F.lit(0))
    words = texts.select(key, text).distinct().select(key, F.explode(runs).alias("word"))
    counts = stored(words.groupBy(key, F.lower("word").alias("word")).agg(F.count("*").alias("times")), "word_counts")
    keys = counts.select(key).distinct().count()
    users = counts.groupBy("word").agg(F.count("*").alias("users")).where(F.col("users") < keys)
    return counts.join(users, "word").select(key, "word", (F.col("times") * F.log(F.lit(keys) / F.col("users"))).alias("weight"))


def most_alike(texts: DataFrame, key: str, text: str, top: int = 5) -> DataFrame:
    """``key, rank, similar_key, similarity``: for each key the ``top`` others with the most similar texts.

    Similarity is the cosine of two keys' word weights. Keys meet only under words that both use, and
    each two of them once. Keys without a similar one give no row.
    """
    weights = word_weights(texts, key, text)
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    vectors = stored(weights.join(norms, key).select(F.col(key).alias("k"), "word", (F.col("weight") / F.col("norm")).alias("w")), "word_vectors")
    pairs = vectors.alias("a").join(vectors.alias("b"), "word").where("a.k < b.k")
    alike = pairs.groupBy(F.col("a.k").alias("a"), F.col("b.k").alias("b")).agg(F.sum(F.col("a.w") * F.col("b.w")).alias("similarity"))
    both = F.array(F.struct(F.col("a").alias(key), F.col("b").alias(f"similar_{key}")), F.struct(F.col("b").alias(key), F.col("a").alias(f"similar_{key}")))
    best = Window.partitionBy(key).orderBy(F.desc("similarity"), f"similar_{key}")
    ranked = alike.where("similarity > 0").select("similarity", F.inline(both)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select(key, "rank", f"similar_{key}", "similarity")
