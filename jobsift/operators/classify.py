"""Job-type classification: learn job_type from JSON records, predict it for bulletins.

Only the record feed states a job type. Both feeds share the text sections (title,
requirements, notes, duties, selection), so a bag-of-words model trained on the records'
sections is applied to the same sections extracted from the bulletins. Everything is a
Spark ML pipeline: tokenising, feature hashing and TF-IDF are distributed, and the
multinomial logistic regression is fitted with distributed gradient aggregation.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

SECTIONS = ("file_name", "req", "notes", "duties", "selection")


def section_text(df: DataFrame) -> DataFrame:
    """Add ``text``: the shared text sections joined by spaces."""
    return df.withColumn("text", F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in SECTIONS]))


def job_type_pipeline(num_features: int = 1 << 16, reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="job_type", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
        ]
    )


def fit_job_type(records: DataFrame) -> PipelineModel:
    """Fit on parsed records that state a job_type."""
    # Cached: the IDF and every optimiser iteration scan the training rows.
    train = section_text(records.where(F.col("job_type").isNotNull())).select("job_type", "text").cache()
    try:
        return job_type_pipeline().fit(train)
    finally:
        train.unpersist()


def predict_job_type(model: PipelineModel, postings: DataFrame, keep=("path", "modified_at")) -> DataFrame:
    """``keep`` columns, the predicted job_type and the model's probability for it."""
    labels = model.stages[0].labels
    # The label indexer needs a job_type column; unlabeled rows carry NULL.
    unlabeled = section_text(postings).withColumn("job_type", F.lit(None).cast("string"))
    scored = model.transform(unlabeled).drop("job_type")
    to_label = IndexToString(inputCol="prediction", outputCol="job_type", labels=labels)
    out = to_label.transform(scored)
    return out.select(
        *keep, "job_type", F.array_max(vector_to_array("probability")).alias("confidence")
    )
