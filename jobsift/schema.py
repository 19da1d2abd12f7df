"""Schemas shared by the two feeds and the posting table."""

from pyspark.sql import types as T

# The 16 fields of a JSON job record, in the order the record feed declares them.
RECORD_FIELDS = [
    ("file_name", T.StringType()),
    ("position", T.StringType()),
    ("classcode", T.StringType()),
    ("salary_start", T.DoubleType()),
    ("salary_end", T.DoubleType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("req", T.StringType()),
    ("notes", T.StringType()),
    ("duties", T.StringType()),
    ("selection", T.StringType()),
    ("experience_length", T.StringType()),
    ("job_type", T.StringType()),
    ("education_length", T.StringType()),
    ("school_type", T.StringType()),
    ("application_location", T.StringType()),
]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
RECORD_KEYS = [n for n, _ in RECORD_FIELDS]

# The 13 posting columns, in output order; position, job_type and school_type are dropped.
POSTING_COLUMNS = [
    "file_name",
    "start_date",
    "end_date",
    "salary_start",
    "salary_end",
    "classcode",
    "req",
    "notes",
    "duties",
    "selection",
    "experience_length",
    "education_length",
    "application_location",
]

POSTING_SCHEMA = T.StructType(
    [T.StructField(n, dict(RECORD_FIELDS)[n], True) for n in POSTING_COLUMNS]
)

# Landing tables: one row per landing of a file.
BULLETIN_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
RECORD_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
