"""The live match of both feeds against a match of all landed files at once."""

import datetime

import pytest
from jobsift.operators.files import first_landed_files
from jobsift.sources.tables import stream_landings
from jobsift.streaming import matches


def openings(postings):
    rows = postings.select("path", "modified_at", "classcode", "start_date").collect()
    return {tuple(r) for r in rows if r.classcode is not None and r.start_date is not None}


def test_matches_across_batches_and_dropped_state(spark, tmp_path):
    def at(day, second=0):
        return datetime.datetime(2016, 1, 1) + datetime.timedelta(days=day, seconds=second)

    def text(code):
        return f"CLERK\nClass Code: {code}\nOpen Date: 01-08-16\n"

    record = '{"classcode": "%s", "start_date": "2016-01-08"}'
    # Made up for the test: landings of both feeds in each batch.
    batches = [
        ([("a.txt", at(0), text(1)), ("_b.txt", at(0), text(1)), ("c.txt", at(0), "")], [("x.json", at(0), record % 2)]),
        ([("d.txt", at(30), text(2)), ("a.txt", at(29), text(2))], [("y.json", at(30), f"[{record % 1}, {record % 1}]")]),
        ([("e.txt", at(30, 1), text(2))], [("z.json", at(30, 1), record % 1), ("bad.json", at(31), "{")]),
        ([("f.txt", at(400), text(3))], [("w.json", at(400), record % 4)]),
        ([("g.txt", at(401), text(5))], [("v.json", at(401), record % 3)]),
    ]
    found = []
    for texts, bodies in batches:
        for rows, name, column in ((texts, "bulletin_files", "value"), (bodies, "record_files", "body")):
            df = spark.createDataFrame(rows, f"path string, modified_at timestamp, {column} string")
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        landings = [stream_landings(spark, str(tmp_path), n) for n in ("bulletin_files", "record_files")]
        matches.start_openings(*landings, f"{tmp_path}/out").awaitTermination()
        query = matches.start_matches(spark, f"{tmp_path}/out")
        query.awaitTermination()
        waiting = query.lastProgress.stateOperators[0].numRowsTotal
        found.append(sorted((r.bulletin_path, r.record_path) for r in spark.read.parquet(f"{tmp_path}/out/matches").collect()))
    first = [("a.txt", "y.json"), ("d.txt", "x.json")]
    assert found == [[], first, first, first, [*first, ("f.txt", "v.json")]]
    # Only the openings of the last two batches can still find a match.
    assert waiting == 4
