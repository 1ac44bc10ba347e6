"""Lexical search, exact duplicates and the filter audit against plain Python. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from pyspark.sql import functions as F

from pitchlog.llm.exact_duplicates import MARKED_DDL, first_copies, group_exact_duplicates
from pitchlog.llm.filter_audit import audit_filters
from pitchlog.llm.lexical_search import search

DOCUMENTS = "doc_id long, text string, source string, _row int, rank int, bucket int"


def _documents(spark, rows):
    """Rows (doc_id, text, source) with further columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], DOCUMENTS).repartition(5)


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts(seed, n, words=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["Ça", "ÉTÉ", "x-y", "A.B", "7", "日本 語"]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, words))) for _ in range(n)]


ODD = [None, "", " ", "Same Text", "same text", "SAME TEXT", "É", "é", "same text ", "Same Text"]


@pytest.mark.parametrize("table_bytes", [1 << 25, 200])
def test_exact_duplicates(spark, table_bytes):
    texts = ODD + _texts(1, 80, 3) + ["long " * 50_000] * 2
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(None, "same text", None), (None, "alone", None), (3, "Same Text", None)]
    got = group_exact_duplicates(_documents(spark, rows), table_bytes).collect()
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(_lower(text), []).append(-1 if doc_id is None else doc_id)
    expected = []
    for text, ids in groups.items():
        last = None if max(ids) < 0 else max(ids)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(None if i < 0 else i, last, len(ids), i == max(ids), digest) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_one_of_rows_that_share_the_largest_id_is_kept(spark):
    got = group_exact_duplicates(_documents(spark, [(7, "a", None)] * 3 + [(1, "A", None)])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 7, 4, False), (7, 7, 4, False), (7, 7, 4, False), (7, 7, 4, True)]


def test_sizes_of_texts_are_summed_without_reading_the_texts(spark, tmp_path):
    rows = [(0, 5, 0, 11, 1, b"a"), (1, 6, 0, 11, 1, None), (2, 7, 2, 12, 2, b"bc")]
    spark.createDataFrame(rows, MARKED_DDL).write.parquet(str(tmp_path / "marked"))
    copies = first_copies(spark.read.parquet(str(tmp_path / "marked")))
    assert sorted(bytes(r["content"]) for r in copies.collect()) == [b"a", b"bc"]
    sizes = copies.agg(F.sum("size"))
    assert sizes.first()[0] == 3
    assert "content" not in sizes._jdf.queryExecution().executedPlan().toString()


def test_exact_duplicates_and_search_of_nothing(spark):
    none = _documents(spark, [])
    assert group_exact_duplicates(none).count() == 0
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(none, items).count() == 0
    assert search(_documents(spark, [(1, "a", None)]), items.limit(0)).count() == 0
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def _plain_search(rows, items, top):
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counts = [(doc_id, Counter(pattern.findall(_lower(text)))) for doc_id, text, _ in rows]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // total if total else 0
            score = 0
            for term in set(pattern.findall(_lower(text))) & set(c):
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 20 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item_id, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [1_000_000, 20])
def test_search(spark, block_terms):
    rows = [(i, text, "s") for i, text in enumerate(ODD + _texts(2, 300))] + [(None, "w1 w2 été", "s"), (5, "w3", "s"), (5, "w3", "s")]
    items = [(1, "w1 w2 W3 w3"), (2, None), (3, "?!"), (4, "nowhere"), (5, "é ÉTÉ ça 語"), (6, " ".join(f"w{i}" for i in range(40))), (6, "same")]
    queries = spark.createDataFrame([(*item, 9) for item in items], "item_id long, text string, score int")
    got = sorted((tuple(r) for r in search(_documents(spark, rows), queries, 20, block_terms).collect()), key=str)
    assert got == _plain_search(rows, items, 20)


def _fails(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def test_filter_audit(spark):
    rng = random.Random(3)
    long = [" ".join(f"{rng.choice(['', 'A', 'B#'])}v{rng.randrange(rng.choice([20, 900]))}" for _ in range(80)) for _ in range(60)]
    texts = ODD + long + long[:20] + ["plain words " + " ".join(f"u{i}" for i in range(70))] * 2
    rows = [(i, text, rng.choice(["x", "y", None, ""])) for i, text in enumerate(texts)] + [(None, "Same Text", "x"), (None, "new", "x"), (3, "Same Text", "z")]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    labels = spark.createDataFrame(marks + marks[:3], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(_documents(spark, rows), labels).collect()}

    place = lambda doc_id: math.inf if doc_id is None else doc_id
    smallest, marked = {}, {i: (int(q == 1), t) for i, q, t in marks}
    for doc_id, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", math.inf), place(doc_id))
    documents = [(source or "", _fails(text or "") | {"E": smallest[text or ""] < place(i)}, marked.get(i, (0, 0))) for i, text, source in rows]
    expected = {}
    for part in {part for part, _, _ in documents}:
        mine, shapley = [d for d in documents if d[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                out = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                fails = sum(d[1][name] for d in mine)
                alone = sum(d[1][name] and sum(d[1].values()) == 1 for d in mine)
                shapley[name] += len(out)
                expected[part, order, step] = (len(left), len(out), fails - len(out), alone, sum(d[2][0] for d in out), sum(d[2][1] for d in out))
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                expected[part, order, step] += (shapley[name],)
    assert got == expected
