"""Each job with reference SQL returns exactly what the SQL returns (DuckDB)."""

import pytest

from compare import assert_same, duckdb_rows
from jobsift.plans import archive, landing

CASES = {
    "dedupe_posting_archive": (archive.dedupe_posting_archive, archive.DEDUPE_POSTING_ARCHIVE_SQL),
    "class_title_conflicts": (archive.class_title_conflicts, archive.CLASS_TITLE_CONFLICTS_SQL),
    "latest_posting_per_class": (archive.latest_posting_per_class, archive.LATEST_POSTING_PER_CLASS_SQL),
    "postings_per_month": (archive.postings_per_month, archive.POSTINGS_PER_MONTH_SQL),
    "salary_stats_by_class": (archive.salary_stats_by_class, archive.SALARY_STATS_BY_CLASS_SQL),
    "top_paying_classes": (archive.top_paying_classes, archive.TOP_PAYING_CLASSES_SQL),
    "application_channel_share_by_year": (
        archive.application_channel_share_by_year,
        archive.APPLICATION_CHANNEL_SHARE_BY_YEAR_SQL,
    ),
    "selection_method_counts": (archive.selection_method_counts, archive.SELECTION_METHOD_COUNTS_SQL),
    "experience_vocabulary": (archive.experience_vocabulary, archive.EXPERIENCE_VOCABULARY_SQL),
    "repost_interval_per_class": (archive.repost_interval_per_class, archive.REPOST_INTERVAL_PER_CLASS_SQL),
    "monthly_salary_moving_average": (
        archive.monthly_salary_moving_average,
        archive.MONTHLY_SALARY_MOVING_AVERAGE_SQL,
    ),
    "open_postings_on_date": (archive.open_postings_on_date, archive.OPEN_POSTINGS_ON_DATE_SQL),
    "validate_postings": (archive.validate_postings, archive.VALIDATE_POSTINGS_SQL),
    "top_requirement_terms": (archive.top_requirement_terms, archive.TOP_REQUIREMENT_TERMS_SQL),
    "profile_bulletin_files": (landing.profile_bulletin_files, landing.PROFILE_BULLETIN_FILES_SQL),
    "edited_files_report": (landing.edited_files_report, landing.EDITED_FILES_REPORT_SQL),
    "landing_volume_by_day": (landing.landing_volume_by_day, landing.LANDING_VOLUME_BY_DAY_SQL),
    "dedupe_copied_bulletins": (landing.dedupe_copied_bulletins, landing.DEDUPE_COPIED_BULLETINS_SQL),
    "search_bulletins": (landing.search_bulletins, landing.SEARCH_BULLETINS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir).collect(), duckdb_rows(sql, tables_dir))
