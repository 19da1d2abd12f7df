"""Live match of both feeds: bulletins and record files that announce the same job opening.

Two streaming queries follow each other. The first takes each landed file once and appends the
openings that it announces to a table of narrow rows. The second reads this table and joins the
openings of both feeds with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions import fields
from jobsift.functions.text import flatten, is_hidden
from jobsift.schema import RECORD_SCHEMA
from jobsift.streaming.monitors import start_append
from jobsift.streaming.state import keep_first

OPENING_SCHEMA = "feed string, path string, modified_at timestamp, classcode string, start_date date"
BULLETIN, RECORD = "bulletin", "record"


def landed_openings(bulletins: DataFrame, record_landings: DataFrame) -> DataFrame:
    """The distinct openings (class code and opening date, both known) of each file's first landing.

    Both inputs are streams of landings. Hidden names and empty files are skipped.
    """
    flat = bulletins.withColumn("flat", flatten("value"))
    text = flat.select(
        F.lit(BULLETIN).alias("feed"), "path", "modified_at", F.length("value").alias("length"),
        F.array(fields.class_code(F.col("flat"))).alias("codes"), F.array(fields.start_date(F.col("flat"))).alias("dates"),
    )
    parsed = record_landings.withColumn("records", F.from_json("body", T.ArrayType(RECORD_SCHEMA)))
    json = parsed.select(
        F.lit(RECORD).alias("feed"), "path", "modified_at", F.length("body").alias("length"),
        F.col("records.classcode").alias("codes"), F.col("records.start_date").alias("dates"),
    )
    files = keep_first(text.unionByName(json).where(~is_hidden("path")), ["feed", "path"], ["modified_at"])
    pairs = F.array_distinct(F.arrays_zip("codes", "dates"))
    openings = files.where("length > 0").select("feed", "path", "modified_at", F.explode(pairs).alias("opening"))
    found = openings.select("feed", "path", "modified_at", "opening.codes", "opening.dates").dropna()
    return found.withColumnsRenamed({"codes": "classcode", "dates": "start_date"})


def feed_matches(openings: DataFrame, days: int = 30, lateness: str = "30 days") -> DataFrame:
    """Each bulletin with each record file of the same opening that landed at most ``days`` apart.

    ``openings`` is a stream of ``OPENING_SCHEMA``. An opening waits in checkpointed state for files
    of the other feed, in whichever batch they come, and leaves it when the watermark shows that
    none can match any more. A file that arrives more than ``lateness`` after newer ones is left out.
    """

    def side(feed: str) -> DataFrame:
        own = openings.where(F.col("feed") == feed).withColumnsRenamed({"path": f"{feed}_path", "modified_at": f"{feed}_landed"})
        return own.drop("feed").withWatermark(f"{feed}_landed", lateness)

    b, r = side(BULLETIN).alias("b"), side(RECORD).alias("r")
    # In hours, because a day of a time zone may have 23 or 25 of them.
    span = F.make_interval(hours=F.lit(24 * days))
    same = (F.col("b.classcode") == F.col("r.classcode")) & (F.col("b.start_date") == F.col("r.start_date"))
    near = F.col("record_landed").between(F.col("bulletin_landed") - span, F.col("bulletin_landed") + span)
    return b.join(r, same & near).select(
        "bulletin_path", "record_path", "b.classcode", "b.start_date", "bulletin_landed", "record_landed"
    )


def start_openings(bulletins: DataFrame, record_landings: DataFrame, folder: str, **options) -> StreamingQuery:
    """Append the openings of new files to ``<folder>/openings``; ``options`` as in ``start_append``."""
    found = landed_openings(bulletins, record_landings)
    return start_append(found, f"{folder}/openings_checkpoint", f"{folder}/openings", **options)


def start_matches(spark, folder: str, **options) -> StreamingQuery:
    """Append the matches of new openings to ``<folder>/matches``; ``options`` as in ``start_append``."""
    openings = spark.readStream.schema(OPENING_SCHEMA).parquet(f"{folder}/openings")
    return start_append(feed_matches(openings), f"{folder}/matches_checkpoint", f"{folder}/matches", **options)
