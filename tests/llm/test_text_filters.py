"""Quality rules, personal data and fingerprints on small texts made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pitchlog.llm import fingerprints, pii, quality_rules

ODD = [None, "", " \t\n ", "one", "a b c d e " * 40, "x" * 60_000, "é😀 " * 20 + "\nline\nline\n", "1 2\x0b3\x0c4\r\n5"]
SCHEMA = "doc_id long, text string, lang string, source string, stats string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "kept as it is") for i, t in enumerate(texts)], SCHEMA)


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice("abc#") for _ in range(rng.randint(0, 80))) for _ in range(60)]
    rows = quality_rules.measure(_docs(spark, texts)).select("doc_id", f"{quality_rules.STATS}.*", "stats").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: _statistics(t) for i, t in enumerate(texts)}
    assert {r["stats"] for r in rows} == {"kept as it is"}


def test_learned_rules_reject_junk_and_keep_clean_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [" ".join(word() + ("$%" if i % 4 == 0 else "") for _ in range(40)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.filter_documents(_docs(spark, texts), labels).collect()}
    assert kept == {i for i in range(240) if i % 4}


def test_without_labels_or_rows_only_the_base_checks_reject(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.filter_documents(_docs(spark, ODD), none)
    assert kept.columns == ["doc_id", "text", "lang", "source", "stats"]
    assert quality_rules.filter_documents(_docs(spark, []), none).count() == 0


# Invented addresses, numbers and keys; the card and account numbers only pass their checks.
PERSONAL = [
    ("mail a.b+c@x-y.example.com now", ["email:5:26"]),
    ("a@b.cc_d@e.ff", ["email:0:6", "email:6:13"]),
    ("from 10.0.0.255 or 10.0.0.256", ["ip:5:15"]),
    ("card 4111 1111 1111 1111.", ["card:5:24"]),
    ("card 4111 1111 1111 1112.", []),
    ("call +1 (555) 010-9999 ok", ["phone:5:22"]),
    ("😀 a@b.cc", ["email:2:8"]),
    ("IBAN GB82 WEST 1234 5698 7654 32 end", ["iban:5:32"]),
    ("GB83 WEST 1234 5698 7654 32", []),
    ("IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", ["iban:5:34"]),
    ("IBAN BE68539007547034 BIC GKCCBEBB", ["iban:5:21"]),
    ("password=hunter2hunter2", ["secret:0:23"]),
    ("the password = something else", []),
    ("9" * 50_000 + " " + "a" * 50_000 + " " + "1.1." * 9_000, None),
]


def test_personal_data_spans(spark):
    found = pii.find_personal_data(_docs(spark, [t for t, _ in PERSONAL] + ODD))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    got = {r[0]: r[1] for r in found.select("doc_id", F.transform(pii.SPANS, line)).collect()}
    for i, (text, spans) in enumerate(PERSONAL):
        assert spans is None or got[i] == spans, text[:60]
    assert all(got[i] == [] for i in range(len(PERSONAL), len(got)))


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    texts = ["x a@b.cc y +1 555 010 9999 z", "nothing here", None]
    rows = pii.mask_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["x <email> y <phone> z", "nothing here", None]


def test_fingerprints_tell_equality_and_locate_edits(spark):
    a = "First line. It goes on.\nSecond line.\nThird line!"
    frame = spark.createDataFrame([(a, a.replace("Second", "Other")), (a, a), ("", None), ("", "b")], "a string, b string")
    x, y = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    rows = frame.select(x.alias("x"), y.alias("y")).select(
        (F.col("x") == F.col("y")).alias("equal"),
        fingerprints.likeness(F.col("x"), F.col("y")).alias("near"),
        fingerprints.changed_paragraphs(F.col("x"), F.col("y")).alias("changed"),
    ).collect()
    assert [r["equal"] for r in rows] == [False, True, True, False]
    assert rows[0]["near"] == pytest.approx(0.75) and [r["near"] for r in rows[1:]] == [1.0, 1.0, 0.0]
    assert [r["changed"] for r in rows] == [[1], [], [], [0]]


def _tree(text):
    """The root and the short leaf hashes of a text, built plainly from the bottom up."""
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    leaves = [[f"{xxhash.xxh64_intdigest(piece, 42):016x}" for piece in re.findall(r"[^.!?\n]{1,48}[.!?]*|[.!?]+", line)] for line in text.split("\n")]
    hashes = [sha("".join(line)) for line in leaves]
    root = sha("".join(sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)))
    return root[:32], {leaf[-6:] for line in leaves for leaf in line}


def _near(a, b):
    (x, p), (y, q) = _tree(a), _tree(b)
    return 1.0 if x == y else 2 * len(p & q) / max(1, len(p) + len(q))


def test_fingerprints_of_edited_texts_match_trees_built_plainly(spark, tmp_path):
    rng = random.Random(8)
    sentences = ["Short one.", "Is it? No!", "a line without an end that is a good deal longer than one leaf can be", "é😀 ok...", "\n", "\n\n"]
    texts = [" ".join(rng.choice(sentences) for _ in range(rng.randint(0, 40))) for _ in range(60)] + ODD + ["same"] * 2
    _docs(spark, texts).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in fingerprints.fingerprints_job(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = rows[i]
        assert (row["n_chars"], row["next_id"]) == (len(text), (i - 1) % len(texts))
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"].split(":")[0] == _tree(text)[0] and row["edited_fingerprint"].split(":")[0] == _tree(edited)[0]
        assert (row["near_edited"], row["near_next"]) == (pytest.approx(_near(text, edited)), pytest.approx(_near(text, following)))


def test_each_document_meets_the_next_lower_id_across_blocks(spark):
    ids = [3, 4, 511, 512, 5_000, 900_000, 900_001, 10_000_000]
    docs = spark.createDataFrame([(i, f"text {i} " * 3) for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: (r["next_id"], r["next_text"]) for r in fingerprints.with_next(docs).collect()}
    for k, i in enumerate(ids):
        n, text = ids[k - 1], f"text {ids[k - 1]} " * 3
        assert got[i] == (n, text[: len(f"text {i} " * 3) // 2])


def test_repeated_and_missing_ids_give_one_fingerprint_row_each(spark, tmp_path):
    ids = [4, 5, 5, 6, None, None]
    docs = spark.createDataFrame([(i, f"text {k} " * 3) for k, i in enumerate(ids)], "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rows = fingerprints.fingerprints_job(spark, str(tmp_path)).collect()
    assert collections.Counter(r["doc_id"] for r in rows) == collections.Counter(ids)
    assert len({r["fingerprint"] for r in rows}) == len({r["edited_sha256"] for r in rows}) == len(ids)
