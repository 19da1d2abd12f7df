"""Jobs over the landing tables ``bulletin_files`` and ``record_files``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import classify, drift, extract, landing, openings, records, similarity, versions, word_index
from jobsift.operators.files import HEAD, content_head, current_files, first_landed_files
from jobsift.schema import POSTING_COLUMNS
from jobsift.sinks import parquet as sinks
from jobsift.session import work_folder
from jobsift.sources.tables import read_table


def _bulletins(spark, tables_dir):
    return read_table(spark, tables_dir, "bulletin_files")


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "record_files")


def profile_bulletin_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.profile_texts(_bulletins(spark, tables_dir))


def extraction_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting field: how many bulletin rows produced a value, out of all rows."""
    postings = extract.structure_bulletins(_bulletins(spark, tables_dir), keep=())
    counts = postings.agg(
        F.count(F.lit(1)).alias("total"), *[F.count(c).alias(c) for c in POSTING_COLUMNS]
    )
    stack = F.expr(
        "stack({n}, {items}) as (field, filled)".format(
            n=len(POSTING_COLUMNS), items=", ".join(f"'{c}', `{c}`" for c in POSTING_COLUMNS)
        )
    )
    return counts.select(stack, "total")


def edited_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = landing.edited_paths(_bulletins(spark, tables_dir), "bulletin_files", "value")
    json = landing.edited_paths(_records(spark, tables_dir), "record_files", "body")
    return text.unionByName(json)


def landing_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = landing.landing_volume(_bulletins(spark, tables_dir), "bulletin_files", "value")
    json = landing.landing_volume(_records(spark, tables_dir), "record_files", "body")
    return text.unionByName(json)


def dedupe_copied_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.copied_file_groups(_bulletins(spark, tables_dir))


SEARCH_PHRASE = "probationary period"


def search_bulletins(
    spark: SparkSession, tables_dir: str, phrase: str = SEARCH_PHRASE
) -> DataFrame:
    # Count hits on every landing first, so only (path, modified_at, hits) is shuffled.
    b = _bulletins(spark, tables_dir)
    hits = landing.search_texts(
        b.select("path", "modified_at", "value", content_head("value")), phrase, keep_all=True
    )
    return current_files(hits, HEAD).where(F.col("hits") > 0).select("path", "hits")


def near_duplicate_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = current_files(_bulletins(spark, tables_dir), "value")
    return similarity.near_duplicate_pairs(files, threshold=0.8)


def near_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record files under different paths whose requirements, notes and duties are nearly the same."""
    landings = _records(spark, tables_dir).unionByName(read_table(spark, tables_dir, "record_reposts"))
    parsed = records.parse_record_bodies(current_files(landings, "body"))
    return similarity.similar_sets(similarity.section_shingles(parsed, ["req", "notes", "duties"]), threshold=0.8)


def landing_bursts_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of first landings per class code, split by quiet gaps of more than 7 days."""
    # Extract on every landing first, so the per-path selection shuffles narrow rows.
    b = _bulletins(spark, tables_dir).withColumn(HEAD, F.substring("value", 1, 1))
    coded = extract.extract_fields(b, ["classcode"], keep=("path", "modified_at", HEAD))
    coded = first_landed_files(coded, HEAD).where(F.col("classcode").isNotNull())
    bursts = landing.gap_sessions(coded, "classcode", "modified_at", gap_seconds=7 * 86400)
    return bursts.select(
        "classcode",
        F.col("session_start").alias("burst_start"),
        F.col("session_end").alias("burst_end"),
        F.col("events").alias("files"),
    )


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(classcode, start_date) pairs announced in both feeds, with each feed's count."""
    b = _bulletins(spark, tables_dir).withColumn(HEAD, F.substring("value", 1, 1))
    coded = extract.extract_fields(b, ["classcode", "start_date"], keep=("path", "modified_at", HEAD))
    text = current_files(coded, HEAD)
    json_files = current_files(_records(spark, tables_dir), "body")
    json = records.parse_record_bodies(json_files, keep=())

    def counts(df, name):
        return (
            df.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
            .groupBy("classcode", "start_date")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return counts(text, "text_rows").join(counts(json, "json_rows"), ["classcode", "start_date"])


def validate_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = records.validate_record_bodies(_records(spark, tables_dir))
    return checked.select("path", "modified_at", "status", "missing_keys", "unknown_keys", "bad_fields")


def landed_postings(
    bulletins: DataFrame, record_landings: DataFrame, choose: Callable[[DataFrame, str], DataFrame], keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Postings of one landing of each file, as ``choose`` selects it, with ``keep`` columns."""
    # Structure every landing first: the per-path selection then shuffles postings,
    # not whole documents.
    staged = bulletins.withColumn(HEAD, F.substring("value", 1, 1))
    structured = extract.structure_bulletins(staged, keep=("path", "modified_at", HEAD))
    text = choose(structured, HEAD).select(*POSTING_COLUMNS, *keep)
    json = records.parse_record_bodies(choose(record_landings, "body"), keep=keep)
    return extract.union_feeds(text, extract.conform_records(json, keep=keep))


def backfill_postings(bulletins: DataFrame, record_landings: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Postings of the folders' current contents: latest version per path, skips applied."""
    return landed_postings(bulletins, record_landings, current_files, keep)


def backfill_bulletins_batch(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bounded rebuild: replace the content of ``folder`` with the current postings and read it back."""
    out = folder or work_folder(spark, "backfill")
    postings = backfill_postings(_bulletins(spark, tables_dir), _records(spark, tables_dir))
    sinks.replace_postings(postings, out)
    return sinks.read_current(spark, out)


def quarantine_split(record_landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined files with reason, accepted files) of the current record files."""
    files = current_files(record_landings, "body", keep_empty=True)
    checked = records.validate_record_bodies(files)
    reason = (
        F.when(F.col("status").isin("empty", "invalid", "several"), F.col("status"))
        .when(F.size("bad_fields") > 0, F.lit("bad_fields"))
    )
    flagged = checked.withColumn("reason", reason)
    quarantined = flagged.where(F.col("reason").isNotNull()).select(
        "path", "modified_at", "body", "reason"
    )
    accepted = flagged.where(F.col("reason").isNull()).select("path", "modified_at", "body")
    return quarantined, accepted


def quarantine_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write quarantined record files with their reason and accepted files' postings."""
    out = work_folder(spark, "quarantine")
    quarantined, accepted = quarantine_split(_records(spark, tables_dir))
    # Validate once; both outputs read the same materialised decisions.
    flagged = quarantined.unionByName(accepted.withColumn("reason", F.lit(None).cast("string")))
    flagged.write.mode("overwrite").parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = decisions.where(F.col("reason").isNull()).drop("reason")
    postings = extract.conform_records(records.parse_record_bodies(good))
    sinks.replace_postings(postings, f"{out}/postings")
    return spark.read.parquet(f"{out}/quarantine")


def classify_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a job-type model on the table ``job_records`` and label every bulletin row."""
    model = classify.fit_job_type(read_table(spark, tables_dir, "job_records"))
    bulletins = _bulletins(spark, tables_dir)
    postings = extract.structure_bulletins(bulletins, keep=("path", "modified_at"))
    return classify.predict_job_type(model, postings)


def consolidate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master posting table: one row per job opening, however often it was announced."""
    postings = backfill_postings(_bulletins(spark, tables_dir), _records(spark, tables_dir), keep=("path", "modified_at"))
    return openings.merge_announcements(postings)


def posting_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting field that changed when its file landed again."""
    return versions.posting_changes(_bulletins(spark, tables_dir), _records(spark, tables_dir))


def reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings that the archive lacks, has too often or has without a landed file."""
    ingested = landed_postings(_bulletins(spark, tables_dir), _records(spark, tables_dir), first_landed_files)
    return openings.count_differences(ingested, read_table(spark, tables_dir, "posting_archive"))


def record_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of the landed records by month, with what is new."""
    return drift.schema_drift(_records(spark, tables_dir))


def repair_postings_from_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bulletins' postings, completed from their file names."""
    staged = _bulletins(spark, tables_dir).withColumn(HEAD, F.substring("value", 1, 1))
    structured = extract.structure_bulletins(staged, keep=("path", "modified_at", HEAD))
    return extract.complete_from_names(current_files(structured, HEAD).select("path", *POSTING_COLUMNS))


def split_bulletin_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every section of the current bulletins under its heading."""
    return extract.split_sections(current_files(_bulletins(spark, tables_dir), "value"))


SEARCHES = {
    1: ["permit intake clerk"],
    2: ["probationary period", "seniority credit", "written test"],
    3: ["heavy lifting", "night", "overtime"],
}


def rank_bulletins_for_searches(
    spark: SparkSession, tables_dir: str, searches: Mapping[int, Sequence[str]] = SEARCHES, folder: str | None = None
) -> DataFrame:
    """Store the word index of the current bulletins in ``folder`` and answer ``searches`` from it."""
    index = folder or work_folder(spark, "word_index")
    word_index.write_index(current_files(_bulletins(spark, tables_dir), "value"), index)
    return word_index.rank_files(spark, index, searches)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.
# ---------------------------------------------------------------------------

# Unicode white space for RE2 patterns (RE2's \s is ASCII-only).
WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PROFILE_BULLETIN_FILES_SQL = f"""
SELECT path, modified_at, CAST(length(value) AS BIGINT) AS chars,
       CAST(CASE WHEN length(value) = 0 THEN 0
                 ELSE length(value) - length(replace(value, chr(10), '')) + 1 END AS BIGINT) AS lines,
       CAST((length(value) - length(replace(value, chr(13) || chr(10), ''))) // 2 AS BIGINT) AS crlf,
       CAST(length(value) - length(replace(value, chr(9), '')) AS BIGINT) AS tabs,
       CAST(length(regexp_replace(value, '[\\x00-\\x7F]', '', 'g')) AS BIGINT) AS non_ascii,
       regexp_full_match(value, '{WS}*') AS blank
FROM bulletin_files
"""

EDITED_FILES_REPORT_SQL = """
SELECT 'bulletin_files' AS source, path, count(DISTINCT value) AS versions, count(*) AS landings,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM bulletin_files GROUP BY path HAVING count(DISTINCT value) >= 2
UNION ALL
SELECT 'record_files', path, count(DISTINCT body), count(*), min(modified_at), max(modified_at)
FROM record_files GROUP BY path HAVING count(DISTINCT body) >= 2
"""

LANDING_VOLUME_BY_DAY_SQL = """
SELECT 'bulletin_files' AS source, CAST(timezone('UTC', modified_at) AS DATE) AS day,
       count(*) AS landings, count(DISTINCT path) AS distinct_paths,
       CAST(sum(length(value)) AS BIGINT) AS chars
FROM bulletin_files GROUP BY 1, 2
UNION ALL
SELECT 'record_files', CAST(timezone('UTC', modified_at) AS DATE), count(*), count(DISTINCT path),
       CAST(sum(length(body)) AS BIGINT)
FROM record_files GROUP BY 1, 2
"""

DEDUPE_COPIED_BULLETINS_SQL = """
WITH cur AS (
  SELECT * FROM bulletin_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
)
SELECT min(path) AS path, count(*) AS copies, max(modified_at) AS last_modified_at
FROM cur
WHERE NOT regexp_matches(path, '/[_.][^/]*$') AND length(value) > 0
GROUP BY value
"""

SEARCH_BULLETINS_SQL = f"""
WITH cur AS (
  SELECT * FROM bulletin_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
), h AS (
  SELECT path, CAST(len(regexp_extract_all(value, '(?i)probationary{WS}+period')) AS BIGINT) AS hits
  FROM cur WHERE NOT regexp_matches(path, '/[_.][^/]*$') AND length(value) > 0
)
SELECT path, hits FROM h WHERE hits > 0
"""
