"""Field extractors: hand-derived edge cases, a per-row Python statement of the rules on
whole tables, and plans free of Python evaluation and shuffles."""

import datetime

import pytest
from pyspark.sql import functions as F

import rules_python
from compare import assert_same
from jobsift.functions import fields
from jobsift.operators import extract
from jobsift.plans import extraction


def one(spark, text, builder):
    df = spark.createDataFrame([(text,)], "value string")
    return df.select(builder(F.col("value"))).first()[0]


def flat(c):
    return F.replace(F.replace(c, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


# Invented bulletin fragments with the values the rules give for them.
EDGE_CASES = [
    (fields.file_name, "\n\t CLERK \nbody", "CLERK ", False),
    (fields.file_name, "CLERK\r\nbody", "CLERK ", False),
    (fields.file_name, " \n ", "", False),
    (fields.class_code, "Class Code:\n0042", "0042", True),
    (fields.class_code, "Class Code:42", None, True),
    (fields.class_code, "Class Code: 7 x", "7", True),
    (fields.start_date, "Open date: 02-05-69", datetime.date(1969, 2, 5), True),
    (fields.start_date, "Open Date: 02-05-68", datetime.date(2068, 2, 5), True),
    (fields.start_date, "Open Date: 2-05-18", None, True),
    (fields.start_date, "Open Date: 13-45-18", None, True),
    (fields.end_date, "May 1, 2020, JUNE\t2, 2020, JULY 3, 2020", datetime.date(2020, 6, 2), True),
    (fields.end_date, "FEBRUARY 30, 2020", None, True),
    (fields.requirements, "REQUIREMENT/ MINIMUM QUALIFICATION a PROCESS NOTE b PROCESS NOTES", "a PROCESS NOTE b", True),
    (fields.requirements, "REQUIREMENTS a PROCESS NOTES", None, True),
    (fields.notes, "Note:\tlight duties only\nDUTIES", "light", True),
    (fields.notes, "NOTES:\nDUTIES", "", True),
    (fields.duties, "DUTIES:\r\na\r\nb\r\nREQUIREMENTS", "a  b", True),
    (fields.duties, "DUTIES\na\nREQUIREMENTS", None, True),
    (fields.selection, "Written Test . . 50% Oral Test . . 50%", "[Test, Test]", True),
    (fields.selection, "Written Test. . . 100%", None, True),
    (fields.experience_length, "six years of full-time or Ten years of full time", "Ten", True),
    (fields.experience_length, "Twenty-one years of full-time", "one", True),
    (fields.education_length, "Two years university", "Two", True),
    (fields.education_length, "two years of college", None, True),
    (fields.application_location, "APPLICATION WILL ONLY BE\nACCEPTED ONLINE", "Online", True),
    (fields.application_location, "Applications will only be\r\naccepted online", "Mail or In Person", True),
    (fields.application_location, None, None, True),
]


@pytest.mark.parametrize("builder,text,expected,on_flat", EDGE_CASES)
def test_edge_cases(spark, builder, text, expected, on_flat):
    assert one(spark, text, (lambda c: builder(flat(c))) if on_flat else builder) == expected


SALARY_CASES = [
    ("$10,000 to $90,000\nDock: $20,000 to $30,000", (10000.0, 30000.0)),
    ("$10,000.75 to $1,200,000.50", (10000.0, 1200000.0)),
    ("$10,000 for a janitor, else $12,000", (10000.0, 12000.0)),
    ("$10,000 flat, subject to change", (None, None)),
    ("$10,000 to $ 20,000", (None, None)),
    ("$500 to $900", (None, None)),
]


@pytest.mark.parametrize("text,expected", SALARY_CASES)
def test_salary(spark, text, expected):
    df = spark.createDataFrame([(text,)], "value string")
    start, end = fields.salary(flat(F.col("value")))
    assert tuple(df.select(start, end).first()) == expected


def test_long_text_with_one_amount_and_many_to(spark):
    text = "$10,000 " + "to " * 40000
    df = spark.createDataFrame([(text,)], "value string")
    start, end = fields.salary(F.col("value"))
    assert tuple(df.select(start, end).first()) == (None, None)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_structure_matches_python_rules(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = extraction.structure_bulletins(spark, tables_dir).collect()
    raw = spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect()
    cols = ["path", "modified_at", *rules_python.fields("").keys()]
    expected = []
    for r in raw:
        f = rules_python.fields(r.value)
        expected.append(tuple([r.path, r.modified_at, *f.values()]))
    assert_same([tuple(r[c] for c in cols) for r in got], expected)


def test_extract_fields_chooses_columns(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/bulletin_files.parquet")
    out = extract.extract_fields(df, ["salary", "classcode"])
    assert out.columns == ["path", "modified_at", "salary_start", "salary_end", "classcode"]
    with pytest.raises(ValueError):
        extract.extract_fields(df, ["nope"])


def test_extraction_plan_is_native_and_narrow(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/bulletin_files.parquet")
    plan = extract.structure_bulletins(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


# Tolerant rules -------------------------------------------------------------

TOLERANT = [
    (fields.deadline_date, "APPLICATION DEADLINE apply by june 3,  2019. SELECTION PROCESS MAY 1, 2020", datetime.date(2019, 6, 3)),
    (fields.deadline_date, "MAY 1, 2020 APPLICATION DEADLINE none", None),
    (fields.deadline_date, "APPLICATION DEADLINE February 30, 2020", None),
    (fields.open_date_tolerant, "Open date: 3/7/2018", datetime.date(2018, 3, 7)),
    (fields.open_date_tolerant, "OPEN DATE:1-2-99", datetime.date(1999, 1, 2)),
    (fields.open_date_tolerant, "Open Date: 2-30-18", None),
    (fields.experience_years, " Two", 2),
    (fields.experience_years, "1-2 years", 1),
    (fields.experience_years, "Not specified", None),
    (fields.experience_years, "tenure", None),
]


@pytest.mark.parametrize("builder,text,expected", TOLERANT)
def test_tolerant_rules(spark, builder, text, expected):
    assert one(spark, text, builder) == expected


def test_salary_tolerant(spark):
    df = spark.createDataFrame([("Pay $ 52,000 flat",), ("$40,000to$50,500.25",), ("none",)], "value string")
    low, high = fields.salary_tolerant(F.col("value"))
    assert [tuple(r) for r in df.select(low, high).collect()] == [
        (52000.0, 52000.0),
        (40000.0, 50500.0),
        (None, None),
    ]


def test_duties_by_lines(spark):
    text = "TITLE\n DUTIES \r\nFirst line\n\n  second  \nREQUIREMENTS\nx"
    assert one(spark, text, fields.duties_by_lines) == "First line second"
    assert one(spark, "DUTIES:\nREQUIREMENT 1", fields.duties_by_lines) == ""
    assert one(spark, "no heading", fields.duties_by_lines) is None


def test_selection_array(spark):
    value = one(spark, "Essay . . . Advisory Interview . . . 100%", fields.selection_words)
    assert value == ["Essay", "Interview"]


def test_title_keeps_white_space_only_before_more_text(spark):
    titles = {
        "CLERK  \nx": "CLERK  ", "CLERK  \n \n\t": "CLERK", "\n \r\n CLERK\r\n\nx": "CLERK\r", " CLERK  ": "CLERK",
        "CLERK": "CLERK", "CLERK\r  ": "CLERK", "A\rB\n": "A\rB", " \n ": "", "": "", None: None,
    }
    texts = spark.createDataFrame([(text,) for text in titles], "value string")
    got = {r.value: r.title for r in texts.select("value", fields.file_name("value").alias("title")).collect()}
    assert got == {text: title and title.replace("\r", " ") for text, title in titles.items()}
