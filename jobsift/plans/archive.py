"""Jobs over the posting archive: ``(spark, tables_dir) -> DataFrame``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import archive, graph, related
from jobsift.sinks import parquet as sinks
from jobsift.session import work_folder
from jobsift.sources.tables import read_table


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_archive")


def dedupe_posting_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.dedupe_rows(_archive(spark, tables_dir))


def class_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.class_title_conflicts(_archive(spark, tables_dir))


def fill_missing_class_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with lost class codes taken from postings of the same title."""
    return archive.fill_missing_codes(_archive(spark, tables_dir))


def latest_posting_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.latest_posting_per_class(_archive(spark, tables_dir))


def group_related_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_codes(_archive(spark, tables_dir))


def postings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.postings_per_month(_archive(spark, tables_dir))


def salary_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.salary_stats_by_class(_archive(spark, tables_dir))


def top_paying_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.top_paying_classes(_archive(spark, tables_dir), 20)


def salary_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.salary_percentiles(_archive(spark, tables_dir))


def distinct_classes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.distinct_classes_by_year(_archive(spark, tables_dir))


def application_channel_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.application_channel_share(_archive(spark, tables_dir))


def selection_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.selection_method_counts(_archive(spark, tables_dir))


def experience_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.experience_vocabulary(_archive(spark, tables_dir))


def repost_interval_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.repost_intervals(_archive(spark, tables_dir))


def monthly_salary_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.monthly_salary_moving_average(_archive(spark, tables_dir))


OPEN_ON = date(2017, 6, 30)


def open_postings_on_date(spark: SparkSession, tables_dir: str, day: date = OPEN_ON) -> DataFrame:
    return archive.open_on(_archive(spark, tables_dir), day)


def validate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.validation_counts(_archive(spark, tables_dir))


def top_requirement_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.requirement_terms(_archive(spark, tables_dir), 50)


def fill_missing_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with missing pay taken from what its class was paid when the posting opened."""
    return archive.fill_missing_pay(_archive(spark, tables_dir))


def similar_classes_by_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each class the five others whose requirement texts are most alike."""
    texts = _archive(spark, tables_dir).where("classcode is not null and req is not null")
    return related.most_alike(texts, "classcode", "req", 5)


def write_postings_by_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replace ``folder`` with the archive partitioned by start_year and read it back."""
    out = folder or work_folder(spark, "postings_by_year")
    sinks.write_by_start_year(_archive(spark, tables_dir), out)
    return sinks.read_current(spark, out)


def write_postings_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the archive as one committed batch to an empty folder and read it back."""
    out = work_folder(spark, "postings_append")
    sinks.append_postings(_archive(spark, tables_dir), out, batch_id=0)
    return sinks.read_postings(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.
# ---------------------------------------------------------------------------

# Unicode white space for RE2 patterns (RE2's \s is ASCII-only).
WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NORMALIZED_TITLE_SQL = (
    f"upper(regexp_replace(regexp_replace(file_name, '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g'))"
)

DEDUPE_POSTING_ARCHIVE_SQL = """
SELECT file_name, start_date, end_date, salary_start, salary_end, classcode, req, notes, duties,
       selection, experience_length, education_length, application_location, count(*) AS copies
FROM posting_archive
GROUP BY ALL
"""

CLASS_TITLE_CONFLICTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT classcode, {NORMALIZED_TITLE_SQL} AS title
  FROM posting_archive WHERE classcode IS NOT NULL AND file_name IS NOT NULL
)
SELECT classcode, list_sort(list(title)) AS titles, count(*) AS n_titles
FROM t WHERE title <> '' GROUP BY classcode HAVING count(*) >= 2
"""

LATEST_POSTING_PER_CLASS_SQL = """
WITH d AS (
  SELECT classcode, start_date, count(*) AS postings, max(salary_end) AS max_salary_end
  FROM posting_archive WHERE classcode IS NOT NULL AND start_date IS NOT NULL
  GROUP BY classcode, start_date
)
SELECT classcode, start_date AS latest_start_date, postings, max_salary_end
FROM d QUALIFY row_number() OVER (PARTITION BY classcode ORDER BY start_date DESC) = 1
"""

POSTINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS postings,
       count(salary_start) AS with_salary
FROM posting_archive WHERE start_date IS NOT NULL GROUP BY 1
"""

SALARY_STATS_BY_CLASS_SQL = """
SELECT classcode, count(*) AS postings, count(salary_start) AS with_salary,
       min(salary_start) AS min_start, max(salary_end) AS max_end, avg(salary_start) AS avg_start
FROM posting_archive GROUP BY classcode
"""

TOP_PAYING_CLASSES_SQL = """
WITH m AS (
  SELECT classcode, max(salary_end) AS max_salary_end FROM posting_archive
  WHERE classcode IS NOT NULL AND salary_end IS NOT NULL GROUP BY classcode
)
SELECT CAST(row_number() OVER (ORDER BY max_salary_end DESC, classcode) AS INTEGER) AS rank,
       classcode, max_salary_end
FROM m ORDER BY rank LIMIT 20
"""

APPLICATION_CHANNEL_SHARE_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(start_date) AS INTEGER) AS year,
         count(*) FILTER (WHERE application_location = 'Online') AS online,
         count(*) FILTER (WHERE application_location = 'Mail or In Person') AS mail,
         count(*) AS n
  FROM posting_archive GROUP BY 1
)
SELECT year, online, mail, n - online - mail AS other,
       CASE WHEN online + mail > 0 THEN online / (online + mail) END AS share_online
FROM c
"""

SELECTION_METHOD_COUNTS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid,
         string_split(substr(selection, 2, length(selection) - 2), ', ') AS labels
  FROM posting_archive
  WHERE selection LIKE '[%' AND selection LIKE '%]' AND length(selection) >= 2
), e AS (
  SELECT rid, unnest(labels) AS label FROM r
)
SELECT label, count(DISTINCT rid) AS postings, count(*) AS mentions
FROM e WHERE label <> '' GROUP BY label
"""

EXPERIENCE_VOCABULARY_SQL = """
SELECT experience_length, count(*) AS postings FROM posting_archive GROUP BY experience_length
"""

REPOST_INTERVAL_PER_CLASS_SQL = """
WITH d AS (
  SELECT classcode, start_date, count(*) AS postings FROM posting_archive
  WHERE classcode IS NOT NULL AND start_date IS NOT NULL GROUP BY classcode, start_date
)
SELECT classcode, start_date, postings,
       lag(start_date) OVER w AS previous_start_date,
       CAST(start_date - lag(start_date) OVER w AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY classcode ORDER BY start_date)
"""

MONTHLY_SALARY_MOVING_AVERAGE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, avg(salary_start) AS avg_start
  FROM posting_archive WHERE start_date IS NOT NULL AND salary_start IS NOT NULL GROUP BY 1
)
SELECT a.month, a.avg_start, avg(b.avg_start) AS moving_avg_3
FROM m a JOIN m b ON b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.month, a.avg_start
"""

OPEN_POSTINGS_ON_DATE_SQL = """
SELECT * FROM posting_archive
WHERE start_date <= DATE '2017-06-30' AND end_date >= DATE '2017-06-30'
"""

VALIDATE_POSTINGS_SQL = f"""
WITH c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE salary_start IS NOT NULL AND salary_end IS NOT NULL
                     AND salary_end < salary_start) AS salary_order,
    count(*) FILTER (WHERE (salary_start IS NULL) <> (salary_end IS NULL)) AS salary_half,
    count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL
                     AND end_date < start_date) AS date_order,
    count(*) FILTER (WHERE classcode IS NOT NULL
                     AND NOT regexp_full_match(classcode, '[0-9]+')) AS classcode_form,
    count(*) FILTER (WHERE file_name IS NULL
                     OR regexp_full_match(file_name, '{WS}*')) AS missing_title
  FROM posting_archive
)
SELECT rule, violations, rows FROM c
UNPIVOT (violations FOR rule IN (salary_order, salary_half, date_order, classcode_form,
                                 missing_title))
"""

TOP_REQUIREMENT_TERMS_SQL = """
WITH w AS (
  SELECT lower(unnest(regexp_extract_all(req, '[A-Za-z]+'))) AS word
  FROM posting_archive WHERE req IS NOT NULL
), c AS (SELECT word, count(*) AS occurrences FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word,
       occurrences
FROM c ORDER BY rank LIMIT 50
"""
