"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import datetime
import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from jobsift.operators import archive as archive_ops
from jobsift.operators import graph, similarity
from jobsift.plans import archive, extraction, landing


def current(rows):
    latest = {}
    for r in rows:
        if r.path not in latest or r.modified_at > latest[r.path].modified_at:
            latest[r.path] = r
    name = lambda p: p.rsplit("/", 1)[-1]
    return [r for r in latest.values() if not name(r.path).startswith(("_", ".")) and len(r.value) > 0]


def first_landed(rows):
    first = {}
    for r in rows:
        if r.path not in first or r.modified_at < first[r.path].modified_at:
            first[r.path] = r
    name = lambda p: p.rsplit("/", 1)[-1]
    return [r for r in first.values() if not name(r.path).startswith(("_", ".")) and len(r.value) > 0]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_near_duplicates_against_all_pairs(spark, data_root, scale):
    rows = current(spark.read.parquet(f"{data_root}/{scale}/bulletin_files.parquet").collect())
    sets = {}
    for r in rows:
        words = [w.lower() for w in re.findall(r"[^\W_]+", r.value)]
        sh = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
        if sh:
            sets[r.path] = sh
    target = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            target[(a, b)] = j
    got = {(r.path_a, r.path_b): r.similarity for r in landing.near_duplicate_bulletins(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(target)
    for k, j in got.items():
        assert abs(j - target[k]) < 1e-9


def test_bursts_against_python(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = landing.landing_bursts_per_class(spark, tables_dir).collect()
    coded = extraction.extract_class_code(spark, tables_dir).collect()
    code_of = {(r.path, r.modified_at): r.classcode for r in coded}
    rows = first_landed(spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect())
    by_class = defaultdict(list)
    for r in rows:
        c = code_of[(r.path, r.modified_at)]
        if c is not None:
            by_class[c].append(r.modified_at)
    expected = []
    for c, times in by_class.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 7 * 86400:
                expected.append((c, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((c, start, prev, n))
    assert_same([tuple(r) for r in got], expected)


def test_related_classes_against_union_find(spark, data_root):
    tables_dir = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables_dir}/posting_archive.parquet").collect()
    ws = "\t\n\x0b\x0c\r \x85\xa0                　"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = defaultdict(set)
    for r in rows:
        if r.classcode is None:
            continue
        parent.setdefault(r.classcode, r.classcode)
        if r.file_name is not None:
            t = re.sub("[" + ws + "]+", " ", r.file_name.strip(ws)).upper()
            if t:
                by_title[t].add(r.classcode)
    for codes in by_title.values():
        codes = sorted(codes)
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = [(c, min(g), len(g)) for g in groups.values() for c in g]
    got = archive.group_related_classes(spark, tables_dir).collect()
    assert_same([tuple(r) for r in got], expected)


def test_approximate_aggregates_within_bounds(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{tables_dir}/posting_archive.parquet").collect()
    values = sorted(r.salary_start for r in rows if r.salary_start is not None)
    n = len(values)
    import math

    for r in archive.salary_percentiles_approx(spark, tables_dir).collect():
        exact = values[math.ceil(r.q * n) - 1]
        lo = values[max(1, min(n, math.ceil((r.q - 0.01) * n))) - 1]
        hi = values[max(1, min(n, math.ceil((r.q + 0.01) * n))) - 1]
        assert abs(r.value - exact) <= 0.05 * abs(exact) or lo <= r.value <= hi
    per_year = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        if r.start_date is not None:
            counts[r.start_date.year] += 1
            if r.classcode is not None:
                per_year[r.start_date.year].add(r.classcode)
    for r in archive.distinct_classes_approx(spark, tables_dir).collect():
        assert r.postings == counts[r.year]
        exact = len(per_year[r.year])
        assert abs(r.classes - exact) <= 0.05 * exact


def test_job_type_model_learns_from_unseen_records(spark, data_root):
    from jobsift.operators import classify

    recs = spark.read.parquet(f"{data_root}/sf0.1/job_records.parquet").where(F.col("job_type").isNotNull())
    # Split by text, so that copies of a record are on one side.
    side = F.pmod(F.xxhash64("req", "notes", "duties"), F.lit(5)) == 0
    test = recs.where(side)
    model = classify.fit_job_type(recs.where(~side))
    scored = classify.predict_job_type(model, test.withColumnRenamed("job_type", "truth"), keep=("truth",))
    accuracy = scored.where(F.col("truth") == F.col("job_type")).count() / scored.count()
    majority = test.groupBy("job_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.1


def test_coverage_report_counts_filled_fields(spark, data_root):
    import rules_python

    tables_dir = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect()
    filled = defaultdict(int)
    for r in rows:
        for k, v in rules_python.fields(r.value).items():
            filled[k] += v is not None
    expected = [(k, filled[k], len(rows)) for k in rules_python.fields("").keys()]
    got = landing.extraction_coverage_report(spark, tables_dir).collect()
    assert_same([tuple(r) for r in got], expected)


def test_quarantine_splits_current_record_files(spark, data_root):
    from jobsift.operators.files import current_files as spark_current

    tables_dir = f"{data_root}/odd"
    landings = spark.read.parquet(f"{tables_dir}/record_files.parquet")
    quarantined, accepted = landing.quarantine_split(landings)
    q = quarantined.collect()
    assert {r.reason for r in q} <= {"empty", "invalid", "several", "bad_fields"}
    files = spark_current(landings, "body", keep_empty=True)
    assert len(q) + accepted.count() == files.count()
    got = landing.quarantine_record_files(spark, tables_dir).collect()
    assert_same([tuple(r) for r in got], [tuple(r) for r in q])


def test_position_variants(spark, data_root):
    import rules_python

    tables_dir = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect()
    expected = [
        (r.path, r.modified_at, rules_python.file_name(r.value), rules_python.file_name(rules_python.flat(r.value)))
        for r in rows
    ]
    got = extraction.extract_position(spark, tables_dir).collect()
    assert_same([tuple(r) for r in got], expected)


def test_long_chain_of_titles_is_one_group(spark):
    rows = [(f"{i:04d}", f"TITLE {i + step}") for i in range(300) for step in (0, 1)]
    groups = graph.connected_codes(spark.createDataFrame(rows, "classcode string, file_name string")).collect()
    assert {(r.group_code, r.group_size) for r in groups} == {("0000", 300)}


def test_union_and_flattened_texts(spark, data_root):
    import rules_python

    tables_dir = f"{data_root}/odd"
    flat = extraction.flatten_newlines(spark, tables_dir)
    text = [c for c, kind in flat.dtypes if kind == "string" and c != "path"][0]
    bodies = [r.value for r in spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect()]
    assert sorted(r[text] for r in flat.collect()) == sorted(b.replace("\n", " ").replace("\r", " ") for b in bodies)
    both = extraction.union_feeds(spark, tables_dir)
    codes = [r.classcode for r in both.where("path like '%.txt'").collect()]
    assert sorted(map(str, codes)) == sorted(str(rules_python.fields(b)["classcode"]) for b in bodies)
    records = extraction.conform_records(spark, tables_dir)
    assert both.count() == len(bodies) + records.count()


def test_missing_class_codes_come_from_the_most_frequent_code(spark):
    rows = [("A  b", "2"), ("a b", "1"), ("A B ", "1"), ("A B", None), ("A B", ""), (None, None), ("C", None), ("D", "5"), ("D", "4"), ("d", None)]
    got = archive_ops.fill_missing_codes(spark.createDataFrame(rows, "file_name string, classcode string"))
    want = [(a, {3: "1", 9: "4"}.get(i, b), i in (3, 9)) for i, (a, b) in enumerate(rows)]
    assert_same(got.collect(), want)
