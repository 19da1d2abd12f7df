"""JSON record parsing matches Spark's multi-line file reader; validation classifies shapes."""

import itertools
import json
import re

import pytest
import regex
from pyspark.sql import functions as F
from jobsift.operators import similarity

# Invented record bodies covering every shape the record feed can land.
BODIES = {
    "object.json": json.dumps({"file_name": "CLERK", "classcode": "0042", "salary_start": 52000,
                               "start_date": "2016-02-05", "department": "x"}),
    "array.json": json.dumps([{"file_name": "A", "salary_end": 1.5}, {"file_name": "B"}]),
    "several.json": '{"file_name": "C"}\n{"file_name": "D"}',
    "truncated.json": '{"file_name": "E", "salary_start": 1',
    "blank.json": "  \n ",
    "badtypes.json": json.dumps({"file_name": "F", "salary_start": "52,000", "start_date": "02/05/2016",
                                 "end_date": "2016-02-30", "req": 7, "notes": None}),
    "scalar.json": "42",
}


def test_similar_sets_keep_bands_and_sets_off_the_driver(spark):
    rows = spark.createDataFrame([("a", [1, 2, 3, 4, 5]), ("b", [1, 2, 3, 4, 5, 6]), ("c", [7, 8])], "path string, sh array<long>")
    pairs = similarity.similar_sets(rows)
    assert [(r.path_a, r.path_b) for r in pairs.collect()] == [("a", "b")]
    plan = pairs._jdf.queryExecution().explainString(pairs._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    joins = re.findall(r"(\w+Join) \[(?:band|sa|sb)#\d+L?, ?(?:bkey)", plan)
    assert joins and set(joins) == {"SortMergeJoin"}
