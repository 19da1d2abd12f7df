"""The corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import collections
import itertools
import math
import os
import pathlib
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from jobsift.llm import decontamination, fingerprints, language, line_chunks, near_duplicates, packing, pieces, quality, ranking, spelling, toxicity, url_filter, warc

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, score string, node string, label string"
EDGE_TEXTS = [None, "", " \n\t ", "one", "Two words", "﷐ odd. mark. here.", "x" * 70000]


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    made = [*EDGE_TEXTS, *EDGE_TEXTS]
    for group in range(12):
        base = words(90 + group, group)
        made += [" ".join(base)] * 2
        for edits in (1, 2, 4, 9):
            changed = list(base)
            for i in range(edits):
                changed[(i * 17 + 3) % len(base)] = f"new{group}{i}"
            made.append("\n".join(changed).upper())
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, pattern=r"[^\x20\x09-\x0D]+"):
    found = re.findall(pattern, (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicate_groups_equal_brute_force(docs, nothing, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    want = [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert sorted(map(tuple, rows)) == want
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_sketch_comparison_is_right_and_compiled(spark):
    drawn = np.random.default_rng(8).integers(0, 3, (30, near_duplicates.SKETCHED)).astype(np.uint8) * 5
    bits = [np.packbits(drawn >> bit & 1, axis=1).view(np.int64) for bit in range(4)]
    rows = [(0, i, *map(int, packs)) for i, packs in enumerate(np.hstack(bits))]
    sketches = spark.createDataFrame(rows, ["token", "node", *near_duplicates.PACKS])
    same = near_duplicates._collisions("one.", "two.")
    pairs = sketches.alias("one").join(sketches.hint("merge").alias("two"), "token")
    found = {(a, b): n for a, b, n in pairs.select("one.node", "two.node", same).collect()}
    assert found == {(a, b): (drawn[a] == drawn[b]).sum() for a in range(30) for b in range(30)}
    # The JVM leaves methods of more than 8,000 bytes uncompiled, and the join adds its own part.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = pairs.where(same > 171).select("one.node")._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    made = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
    assert 0 < max(made.apply(i)._3().maxMethodCodeSize() for i in range(made.size())) < 5000


def test_benchmark_matches_equal_brute_force(spark, docs, nothing, texts):
    items = [(1, " ".join(words(95, 5)[20:50])), (2, " ".join(words(40, 99))), (3, None), (4, "Two words!"), (5, "")]
    items += [(6, "W1, " + " ".join(words(93, 3)[:12])), (1, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\W_]+"
    want = set()
    for item, text in items:
        own = shingles(text, pattern)
        want |= {(i, item) for i, t in enumerate(texts) if own and len(own & shingles(t, pattern)) >= 0.75 * len(own)}
    got = decontamination.benchmark_matches(docs, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    assert decontamination.benchmark_matches(docs, table.limit(0)).count() == 0
    assert decontamination.without_benchmark(nothing, table).count() == 0


def test_items_of_a_few_words_are_all_found(spark):
    long = " ".join(words(4000, "long"))
    items = [(i, " ".join(long.split()[i * 9 : i * 9 + 5 + i % 4])) for i in range(400)]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame([(7, long), (8, "other words only here now")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_matches(rows, table).collect()) == [(7, i) for i, _ in items]


def test_repeated_passages_go_from_later_documents(spark, docs, nothing, texts):
    passage = " ".join(f"This is sentence number {i} of it." for i in range(12))
    own = [f"Only document {i} says {w}." for i, w in enumerate(words(3, 1))]
    rows = [(0, f"{own[0]} {passage}"), (1, f"{own[1]}\n{passage}\n"), (2, own[2]), (3, None), (4, "")]
    cut = {r.doc_id: r for r in line_chunks.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [cut[i].text for i in (0, 2, 3, 4)] == [rows[i][1] for i in (0, 2, 3, 4)]
    assert own[1] in cut[1].text and len(cut[1].text) < len(rows[1][1]) / 2
    left = {r.doc_id: r.text for r in line_chunks.without_repeated_chunks(docs).collect()}
    assert sorted(left) == list(range(len(texts)))
    # A single line that repeats is no passage.
    assert all(left[i] == t for i, t in enumerate(texts) if "\n" not in (t or ""))
    assert line_chunks.without_repeated_chunks(nothing).count() == 0


def without_repeats(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_chunks.without_repeated_chunks(rows).orderBy("doc_id").collect()]


def test_repeated_passages_of_a_few_lines_go_whole(spark):
    for seed in range(8):
        passage = [" ".join(words(11, f"{seed} {i}")) + "." for i in range(5)]
        one = f"Here is how text {seed} starts.\n" + "\n".join(passage) + "\nAnd its end."
        two = f"Another start {seed}. " + " ".join(passage) + " Another end."
        assert without_repeats(spark, [one, two]) == [one, f"Another start {seed}. Another end."]


def test_repeated_blocks_of_short_lines_go_whole(spark):
    menu = "\n".join(" ".join(words(3, f"item {i}")) for i in range(30))
    one, two = f"The first page has its own heading here.\n{menu}\nIts end.", f"Another page.\n{menu}\nAnother end."
    assert without_repeats(spark, [one, two, "w1\n" * 15]) == [one, "Another page.\nAnother end.", "w1\n" * 15]


def test_tokens_equal_the_models_own_and_decode(docs, nothing, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = {r.doc_id: r for r in pieces.decode_tokens(pieces.encode_texts(docs, MODEL), MODEL).collect()}
    assert [rows[i].token_ids for i in range(len(texts))] == [model.encode(t or "") for t in texts]
    assert [rows[i].text for i in range(len(texts))] == [t or "" for t in texts]
    assert pieces.encode_texts(nothing, MODEL).count() == 0


def test_archive_round_trip(spark, tmp_path):
    record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    html = ["a" * 100, None, "a" * 100, "é" * 70000 + record * 2, "a" * 99, "a" * 99, record]
    pages = spark.createDataFrame([(i, "http://x/\r\ny", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/warc")
    records = warc.read_records(spark, f"{tmp_path}/warc")
    payloads = {r.page_id: r for r in warc.reassemble(records).collect()}
    assert {i: bytes(r.payload).decode() for i, r in payloads.items()} == {i: h or "" for i, h in enumerate(html) if i != 2}
    found = {r.page_id: r for r in warc.archived_pages(records, warc.reassemble(records)).collect()}
    assert (found[2].record_type, found[2].refers_to, found[2].payload_bytes) == ("revisit", 0, 100)
    assert sorted(found) == list(range(len(html)))
    broken = warc.reassemble(records.where("number is null or number != 2")).where("not complete").collect()
    assert [(r.page_id, r.payload) for r in broken] == [(3, None)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/b", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://x.A.org/bc?d", "https://a.org/c", "a.org/b", None, "ftp://aa.org/b", "http://org", "http://org/#", "http://a.com/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted((r.page_id, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect())
    rule = ["a.org/b", "org/", None, None, "org/", None, "org/", None]
    assert rows == [(i, r, "block" if r == "a.org/b" else "allow") for i, r in enumerate(rule)]
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_fingerprints_estimate_likeness(docs, nothing, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        a, b = shingles(text), shingles(following)
        if text == text.lower() and following == following.lower():
            assert rows[i].near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.1)
        assert rows[i].n_chars == len(text)
    assert len({rows[i].fingerprint for i, t in enumerate(texts) if t == texts[14]}) == 1
    assert fingerprints.fingerprint_documents(nothing).count() == 0


def test_classifiers_on_held_out_labels(spark, data_root, docs, nothing):
    found = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = "pmod(xxhash64(text), 4) = 0"
    trees = language.learn_languages(found.where(f"not {held}"))
    rows = language.identify_languages(found.where(held), trees, keep=["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    edge = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, trees).collect()}
    assert [edge[i] for i in range(3)] == ["und"] * 3
    assert language.learn_languages(nothing) is None
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    for name, learn, score, least in (
        ("quality", quality.learn_quality, quality.score_quality, 0.9),
        ("toxic", toxicity.learn_toxicity, toxicity.score_toxicity, 0.85),
    ):
        own = labels.selectExpr("doc_id", f"{name} as label")
        model = learn(found.where(f"not {held}"), own)
        rows = score(found.where(held), model).join(own, "doc_id").collect()
        assert sum((r.score >= 0.3) == r.label for r in rows) > least * len(rows)
        assert score(docs, model).where("score between 0 and 1").count() == docs.count()
        assert score(nothing, model).count() == 0
        assert learn(found, own.limit(0)) is None


def test_grammar_marks_negated_reported_and_aimed_insults():
    t = toxicity
    assert t.matches([t.INSULT]) == [1, 0, 0, 0, 0]
    assert t.matches([t.NEGATION, t.INSULT, t.CLAUSE, t.INSULT]) == [1, 0, 1, 0, 0]
    assert t.matches([t.REPORT, t.CLAUSE, t.INSULT, t.SENTENCE, t.THREAT]) == [0, 1, 0, 1, 0]
    assert t.matches([t.TARGET, t.INSULT]) == [0, 0, 0, 0, 1]


def test_threats_count_though_no_labelled_text_has_one(spark, data_root):
    t = toxicity
    assert t.matches([t.THREAT, t.TARGET]) == t.matches([t.TARGET, t.THREAT]) == [0, 0, 0, 0, 1]
    assert t.matches([t.THREAT, t.CLAUSE, t.TARGET]) == [0, 1, 0, 0, 0]
    assert t.matches([t.NEGATION, t.THREAT, t.TARGET]) == [0, 0, 1, 0, 0]
    found, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    model = t.learn_toxicity(found, labels.selectExpr("doc_id", "toxic as label"))
    # Made up for the test.
    rows = spark.createDataFrame([(0, "I will kill you"), (1, "Kill the process"), (2, "I will call you")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in t.score_toxicity(rows, model).collect()}
    assert score[0] > 0.3 > score[1] > score[2]


@pytest.mark.parametrize("size", [16, 1024])
def test_packed_pieces_hold_all_tokens(spark, docs, nothing, texts, size):
    more = [*texts, "a  b\n c\u00a0 d\t\t e <|endoftext|> it's 12345", " " * 60000 + "x", "日本語 ünï 🙂"]
    rows = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(more)], "doc_id long, text string, tokens string, length int")
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    placed = packing.pack_pieces(packing.token_pieces(rows, BYTE_LEVEL, size), size).collect()
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert (r.piece, r.start) == (len(found[r.doc_id]) and found[r.doc_id][-1][0] + 1, sum(len(t) for _, t in found[r.doc_id]))
        found[r.doc_id].append((r.piece, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(found[r.doc_id][-1][1])
    for i, text in enumerate(more):
        pieces_of = [t for _, t in found[i]]
        assert sum(pieces_of, []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert all(len(t) == size for t in pieces_of[1:])
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == list(itertools.accumulate([n for _, n in own[:-1]], initial=0)) and sum(own[-1]) <= size
    # A few dozen pieces can't always fill all sequences.
    assert len(sequences) <= 1.03 * math.ceil(sum(r.length for r in placed) / size) + 1
    assert packing.pack_pieces(packing.token_pieces(nothing, BYTE_LEVEL, size), size).count() == 0


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    made = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))): draw.randrange(3, 200) for _ in range(500)}
    made |= {"x" * 3000: 9, "x" * 2999: 4, "aaaaa": 7, "aaaab": 7, "zzzzzz": 3}
    # Small blocks, so that frequent halves are copied.
    monkeypatch.setattr(spelling, "BLOCK", 40)

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[i + (len(a) == len(b)) :] == b[i + 1 :]

    form, want = {}, []
    for w, n in made.items():
        close = [v for v in made if near(w, v)]
        best = min(close, key=lambda v: (-made[v], v), default=None)
        form[w] = best if best and made[best] >= 2 * n else None
        want.append([w, form[w], w, n, len(close), made.get(form[w])])
    for row in want:
        while form[row[2]]:
            row[2] = form[row[2]]
    table = spark.createDataFrame([(w, n, "x") for w, n in made.items()], "word string, n long, near string")
    assert sorted(map(list, spelling.spelling_forms(table).collect())) == sorted(want)
    assert spelling.spelling_forms(table.limit(0)).count() == 0


def test_counted_words(spark, docs):
    rows = spark.createDataFrame([(1, "Straße ÀÉÎÔÛ àéîôû? Words words"), (1, "WORDS-words"), (2, None), (3, "ÀÉÎÔÛ, 1ÀÉÎÔÛ2")], "doc_id long, text string")
    assert {(r.word, r.n) for r in spelling.count_words(spelling.words_of(rows)).collect()} == {("ÀÉÎÔÛ", 3), ("words", 4)}
    assert spelling.words_of(docs.limit(0)).count() == 0


def test_ranked_documents_equal_brute_force(spark, docs, nothing, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(words(60, 3)[5:30])), (2, "two WORDS odd w1"), (3, None), (None, "w1"), (4, "missing"), (5, ""), (2, "w2 w2 w3")]
    counts = [collections.Counter(split(t)) for t in texts]
    documents, total = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    having = collections.Counter(t for c in counts for t in c)
    want = []
    for item in (1, 2, 4, 5):
        scores = []
        for i, c in enumerate(counts):
            m = 50 + 50 * sum(c.values()) * documents // total
            terms = {t for k, text in items if k == item for t in split(text) if t in c}
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms), i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:20], 1)]
    table = spark.createDataFrame(items, "item_id long, text string")
    for rows in (docs, docs.repartition(5)):
        assert sorted(map(tuple, ranking.rank_documents(rows, table, top=20).collect())) == want
    assert ranking.rank_documents(nothing, table).count() == ranking.rank_documents(docs, table.limit(0)).count() == 0
