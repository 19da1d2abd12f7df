"""Versions, job openings, the archive's audit and repair, schema drift: against plain Python.

Rows that don't come from the test tables are made up for the test.
"""

import collections
import datetime
import json
import math
import re

import pytest
from pyspark.sql.types import StructType

import rules_python
from compare import assert_same
from jobsift.operators import archive as archive_ops
from jobsift.operators import drift, extract, openings, related, versions
from jobsift.plans import archive, landing
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA

NOON = datetime.datetime(2016, 3, 1, 12, tzinfo=datetime.timezone.utc)
LANDING = "path string, modified_at timestamp, {} string"


def at(day, hour=0):
    return NOON + datetime.timedelta(days=day, hours=hour)


def visible(path):
    return path.rsplit("/", 1)[-1][:1] not in ("_", ".")


def as_text(value):
    return f"{value:.2f}" if isinstance(value, float) else value if value is None else str(value)


def test_changes_of_bulletins_against_python(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/bulletin_files.parquet").collect()
    rows += spark.read.parquet(f"{data_root}/sf0.01/bulletin_files.parquet").collect()
    by_path = collections.defaultdict(set)
    for r in rows:
        if visible(r.path):
            by_path[r.path].add((r.modified_at, r.value))
    want = []
    for path, landings in by_path.items():
        before = None
        for time, value in sorted(landings):
            if value == before:
                continue
            if before is not None:
                old, new = ({c: None for c in POSTING_COLUMNS} if v == "" else rules_python.fields(v) for v in (before, value))
                want += [(path, time, 1, c, as_text(old[c]), as_text(new[c])) for c in POSTING_COLUMNS if as_text(old[c]) != as_text(new[c])]
            before = value
    table = spark.createDataFrame([(r.path, r.modified_at, r.value) for r in rows], LANDING.format("value"))
    got = versions.posting_changes(table, spark.createDataFrame([], LANDING.format("body"))).collect()
    assert want
    assert_same(got, want)


def test_changes_of_records_number_by_number(spark):
    def body(*pays):
        return json.dumps([{"file_name": "A", "salary_end": p} for p in pays])

    rows = [
        ("/a", at(0), body(1, 2)), ("/a", at(1), body(1, 2)), ("/a", at(2), body(3)), ("/a", at(3), ""), ("/a", at(4), body(3)),
        ("/b", at(0), body(1)), ("/b", at(0), body(2)), ("/_c", at(0), body(1)), ("/_c", at(1), body(2)), ("/d", at(0), body(1)),
    ]
    got = versions.posting_changes(spark.createDataFrame([], LANDING.format("value")), spark.createDataFrame(rows, LANDING.format("body")))
    assert_same(
        got.collect(),
        [
            ("/a", at(2), 1, "salary_end", "1.00", "3.00"), ("/a", at(2), 2, "salary_end", "2.00", None), ("/a", at(2), 2, "file_name", "A", None),
            ("/a", at(3), 1, "salary_end", "3.00", None), ("/a", at(3), 1, "file_name", "A", None),
            ("/a", at(4), 1, "salary_end", None, "3.00"), ("/a", at(4), 1, "file_name", None, "A"),
            ("/b", at(0), 1, "salary_end", "1.00", "2.00"),
        ],
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_openings_against_python(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    tables = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("bulletin_files", "record_files")]
    rows = landing.backfill_postings(*tables, keep=("path", "modified_at")).collect()
    groups, want = collections.defaultdict(list), []
    for i, r in enumerate(rows):
        alone = r.classcode is None or r.start_date is None
        groups[i if alone else (r.classcode, r.start_date)].append(r)
    for own in groups.values():
        own.sort(key=lambda r: (r.modified_at, r.path), reverse=True)
        merged = {c: next((r[c] for r in own if r[c] is not None), None) for c in POSTING_COLUMNS}
        paid = next((r for r in own if r.salary_start is not None or r.salary_end is not None), own[0])
        merged |= {"salary_start": paid.salary_start, "salary_end": paid.salary_end}
        want.append((*merged.values(), len(own)))
    got = landing.consolidate_postings(spark, tables_dir).collect()
    assert sum(r.announcements for r in got) == len(rows)
    # Records of one file have the same time and path, and either may be the newest.
    if scale != "odd":
        assert_same(got, want)


def posting(**values):
    return tuple(values.get(c) for c in POSTING_COLUMNS)


def test_newest_known_value_wins(spark):
    day = datetime.date(2016, 3, 1)
    rows = [
        (*posting(classcode="1", start_date=day, req="old", notes="n", salary_start=1.0, salary_end=2.0), "/a", at(0)),
        (*posting(classcode="1", start_date=day, req="", salary_end=3.0), "/b", at(1)),
        (*posting(classcode="1", start_date=day, duties="less"), "/a", at(2)),
        (*posting(classcode="1", start_date=day, duties="greater"), "/b", at(2)),
        (*posting(classcode="1"), "/c", at(2)), (*posting(start_date=day), "/d", at(2)), (*posting(), "/e", at(2)), (*posting(), "/e", at(2)),
    ]
    schema = StructType(list(POSTING_SCHEMA.fields)).add("path", "string").add("modified_at", "timestamp")
    got = openings.merge_announcements(spark.createDataFrame(rows, schema)).collect()
    merged = posting(classcode="1", start_date=day, req="", notes="n", duties="greater", salary_end=3.0)
    assert_same(got, [(*merged, 4), (*posting(classcode="1"), 1), (*posting(start_date=day), 1), (*posting(), 1), (*posting(), 1)])


def test_lost_doubled_and_unknown_postings(spark):
    lost, doubled, unknown, same = (posting(file_name=name, salary_start=1.0) for name in ("lost", "doubled", "Unknown", "unknown"))
    frame = lambda *rows: spark.createDataFrame(list(rows), POSTING_SCHEMA)
    got = openings.count_differences(frame(lost, lost, doubled, same, posting()), frame(doubled, doubled, unknown, same, posting()))
    assert_same(got.collect(), [(*lost, 2, 0), (*doubled, 1, 2), (*unknown, 0, 1)])


def test_audit_of_the_archive_adds_up(spark, data_root):
    tables_dir = f"{data_root}/odd"
    frames = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("bulletin_files", "record_files", "posting_archive")]
    ingested = landing.landed_postings(*frames[:2], landing.first_landed_files).collect()
    expected, archived = (collections.Counter(tuple(map(repr, r[:13])) for r in rows) for rows in (ingested, frames[2].select(*POSTING_COLUMNS).collect()))
    want = {k: (expected[k], archived[k]) for k in expected.keys() | archived.keys() if expected[k] != archived[k]}
    got = landing.reconcile_archive(spark, tables_dir).collect()
    assert {tuple(map(repr, r[:13])): (r.expected, r.archived) for r in got} == want


def test_alike_classes_against_python(spark, data_root):
    tables_dir = f"{data_root}/odd"
    texts = collections.defaultdict(set)
    for r in spark.read.parquet(f"{tables_dir}/posting_archive.parquet").collect():
        if r.classcode is not None and r.req is not None:
            texts[r.classcode].add(r.req)
    counts = {k: collections.Counter(w.lower() for t in own for w in re.findall("[A-Za-z]+", t)) for k, own in texts.items()}
    counts = {k: c for k, c in counts.items() if c}
    users = collections.Counter(w for c in counts.values() for w in c)
    weights = {k: {w: n * math.log(len(counts) / users[w]) for w, n in c.items()} for k, c in counts.items()}
    size = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in weights.items()}
    want = {}
    for a in weights:
        alike = [(sum(x * weights[b].get(w, 0) for w, x in weights[a].items()) / (size[a] * size[b] or 1), b) for b in weights if b != a]
        for rank, (value, b) in enumerate(sorted((-s, b) for s, b in alike if s > 0)[:5], 1):
            want[a, rank] = -value
    got = {(r.classcode, r.rank): r for r in archive.similar_classes_by_requirements(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert r.similarity == pytest.approx(want[key], abs=1e-9) and r.similar_classcode != r.classcode


def test_words_of_all_classes_weigh_nothing(spark):
    rows = spark.createDataFrame([("1", "the clerk"), ("1", "the clerk"), ("2", "The CLERK files"), ("3", "the mason"), ("4", "9")], "k string, t string")
    assert {(r.k, r.word): round(r.weight, 6) for r in related.word_weights(rows, "k", "t").collect()} == {
        ("1", "clerk"): round(math.log(1.5), 6), ("2", "clerk"): round(math.log(1.5), 6), ("2", "files"): round(math.log(3), 6), ("3", "mason"): round(math.log(3), 6)
    }
    assert related.most_alike(rows.limit(0), "k", "t").count() == 0


def test_new_keys_and_changed_types(spark):
    bodies = [
        (at(0), '{"a": 1, "b": "x", "a": "last"}'), (at(1), '[{"a": 1.5}, {"\\u0061": null}, 7, [1]]'), (at(2), '{"a": true} {"late": 1}'),
        (at(3), '{"a": 1'), (at(3), " "), (at(3), ""), (at(3), "5"), (at(3), "{}"),
        (at(40), '{"a": {"b": 1}, "c": [1], "A": 1e400}'), (at(40), '{"a": "x", "c": 2}'), (at(80), '{"c": [], "a": 12345678901234567890123}'),
    ]
    rows = [(f"/{i}.json", t, b) for i, (t, b) in enumerate(bodies)] + [("/_x.json", at(0), '{"hidden": 1}')]
    march, april, may = (datetime.date(2016, m, 1) for m in (3, 4, 5))
    want = [
        (march, "a", "string", 1, "new key"), (march, "b", "string", 1, "new key"), (march, "a", "number", 1, "new key"),
        (march, "a", "null", 1, "new key"), (march, "a", "boolean", 1, "new key"),
        (april, "a", "object", 1, "new type"), (april, "c", "array", 1, "new key"), (april, "A", "number", 1, "new key"),
        (april, "a", "string", 1, None), (april, "c", "number", 1, "new key"), (may, "c", "array", 1, None), (may, "a", "number", 1, None),
    ]
    assert_same(drift.schema_drift(spark.createDataFrame(rows, LANDING.format("body"))).collect(), want)


def test_pay_in_force_against_python(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/posting_archive.parquet").select(*POSTING_COLUMNS).collect()
    day = lambda d: datetime.date(2016, 1, d)
    inf, nan = float("inf"), float("nan")
    made = [("1", day(1), 5.0, 6.0), ("1", day(1), 5.0, 7.0), ("1", day(1), None, None), ("1", day(3), None, None), ("1", day(2), 9.0, 8.0),
            ("1", day(2), 1.0, inf), ("1", day(2), nan, nan), ("1", day(2), None, 4.0), ("2", day(3), None, None), ("", day(3), None, None), ("", day(3), 1.0, 2.0)]
    rows = [tuple(r) for r in rows] + [posting(classcode=c, start_date=d, salary_start=a, salary_end=b) for c, d, a, b in made]
    place = {c: i for i, c in enumerate(POSTING_COLUMNS)}
    code, start, low, high = (place[c] for c in ("classcode", "start_date", "salary_start", "salary_end"))
    stated = collections.defaultdict(list)
    for r in rows:
        if r[code] and r[start] and r[low] is not None and r[high] is not None and -inf < r[low] <= r[high] < inf:
            stated[r[code]].append((r[start], r[low], r[high]))
    want = []
    for r in rows:
        found = None
        if r[code] and r[start] and r[low] is None and r[high] is None:
            found = max((p for p in stated[r[code]] if p[0] <= r[start]), default=None)
        r = list(r)
        if found:
            r[low], r[high] = found[1:]
        want.append((*r, found and found[0]))
    got = archive_ops.fill_missing_pay(spark.createDataFrame(rows, POSTING_SCHEMA))
    assert got.columns == [*POSTING_COLUMNS, "pay_date"]
    assert_same(got.collect(), want)


def test_names_complete_postings(spark):
    day = datetime.date(2016, 2, 15)
    cases = {
        "/x/CLERK 1742 021516.txt": (None, None, "1742", day, ["classcode", "start_date"], []),
        "/x/CLERK 1742 021516 001.txt": ("1742", day, "1742", day, [], []),
        "/x/CLERK 0042 021516.txt": ("42", None, "42", day, ["start_date"], ["classcode"]),
        "/x/CLERK 1742 023016.txt": (None, None, "1742", None, ["classcode"], []),
        "/x/CLERK 1742 0215167.txt": (None, None, None, None, [], []),
        "/CLERK 1742 021516/a.txt": (None, None, None, None, [], []),
        "/x/A 11 1742 021599": (None, day, "1742", day, ["classcode"], ["start_date"]),
    }
    table = spark.createDataFrame([(p, c, d) for p, (c, d, *_) in cases.items()], "path string, classcode string, start_date date")
    assert_same(extract.complete_from_names(table).collect(), [(p, *want) for p, (_, _, *want) in cases.items()])


def sections_of(text):
    found = [[None, []]]
    for line in map(rules_python.ustrip, text.split("\n")):
        upper, other = sum(map(str.isupper, line)), any(c.islower() or c.isdecimal() for c in line)
        if (upper >= 3 and not other) or line.lower() in ("note:", "notes:"):
            found.append([rules_python.ustrip(re.sub(":$", "", line.upper())), []])
        elif line:
            found[-1][1].append(line)
    found = found if found[0][1] else found[1:]
    return [(i, h, "\n".join(lines)) for i, (h, lines) in enumerate(found, 1)]


def test_sections_against_python(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/bulletin_files.parquet").select("value").distinct().collect()
    texts = [r.value for r in rows] + ["", " \n", "ÀÉÎ:\r\n a \n\n b\nABC", "AB\nA-B C::\n1\nnotes:\nx", "x\nNote:\nDUTIES 2"]
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, value string")
    want = [(str(i), *s) for i, t in enumerate(texts) for s in sections_of(t)]
    assert_same(extract.split_sections(table).collect(), want)


def test_searches_against_python(spark, data_root):
    tables_dir = f"{data_root}/odd"
    latest = {}
    for r in spark.read.parquet(f"{tables_dir}/bulletin_files.parquet").collect():
        if r.path not in latest or r.modified_at > latest[r.path].modified_at:
            latest[r.path] = r
    words = {p: [w.lower() for w in re.findall(r"[^\W_]+", r.value)] for p, r in latest.items() if visible(p) and r.value}
    mean = sum(map(len, words.values())) / len(words)
    searches = landing.SEARCHES | {4: ["the the", "of the", "no such phrase"]}
    want = {}
    for search, phrases in searches.items():
        scores = collections.Counter()
        for phrase in phrases:
            own = phrase.split()
            times = {p: sum(w[i : i + len(own)] == own for i in range(len(w))) for p, w in words.items()}
            having = sum(n > 0 for n in times.values())
            for p, f in times.items():
                if f:
                    scores[p] += math.log(1 + (len(words) - having + 0.5) / (having + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words[p]) / mean))
        best = sorted((-round(s, 6), p) for p, s in scores.items())[:20]
        want |= {(search, rank): (p, -s) for rank, (s, p) in enumerate(best, 1)}
    got = {(r.search, r.rank): (r.path, r.score) for r in landing.rank_bulletins_for_searches(spark, tables_dir, searches).collect()}
    assert got.keys() == want.keys()
    for key, (path, score) in got.items():
        assert path == want[key][0] and score == pytest.approx(want[key][1], abs=2e-6)
