"""Groups of class codes linked by shared job titles, directly or through a chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import normalize_title
from jobsift.operators.components import connected_components
from jobsift.session import stored


def class_title_edges(postings: DataFrame) -> DataFrame:
    """Distinct (classcode, normalised title) pairs with a non-empty title."""
    return (
        postings.select("classcode", normalize_title("file_name").alias("title"))
        .where(F.col("classcode").isNotNull() & F.col("title").isNotNull() & (F.col("title") != ""))
        .distinct()
    )


def connected_codes(postings: DataFrame) -> DataFrame:
    """One row per distinct non-NULL classcode: group_code (least code) and group_size."""
    edges = stored(class_title_edges(postings), "class_titles")
    least = edges.groupBy("title").agg(F.min("classcode").alias("least"))
    groups = connected_components(edges.join(least, "title"), "classcode", "least")
    codes = postings.where(F.col("classcode").isNotNull()).select("classcode").distinct()
    labels = codes.join(groups.withColumnRenamed("node", "classcode"), "classcode", "left").select(
        "classcode", F.coalesce("component", "classcode").alias("group_code")
    )
    sizes = labels.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_code").select("classcode", "group_code", "group_size")
