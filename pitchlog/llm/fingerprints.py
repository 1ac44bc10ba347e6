"""Merkle-tree fingerprints of documents.

A text is a tree: lines are paragraphs, and up to ``SECTION`` paragraphs form a
section. A paragraph is cut after each sentence mark and at the latest after
``LEAF`` characters; each cut is a leaf with a 64-bit hash. A paragraph's hash
is that of its leaves, a section's that of its paragraphs, and the root that of
its sections. Equal roots mean equal texts; where two trees differ, following
the differing hashes down finds the edited paragraphs.

The fingerprint is the tree in text form: the root, then the last digits of each
leaf's hash with ``/`` after each section and ``.`` after each other paragraph.

Defined results: a null text is empty, with one empty paragraph; equal texts
have equal fingerprints in any row; every row gives one row, also where ids
repeat or are missing; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.llm.words import bind
from pitchlog.session import new_run_dir

LEAF = 48
SECTION = 8
DIGITS = 6
ROOT = 32
PIECE = rf"(?s)[^.!?\n]{{1,{LEAF}}}[.!?]*|[.!?]+"


def _leaves(part: Column) -> Column:
    """The leaf hashes of a paragraph, 16 hexadecimal digits each, in one text."""
    digits = lambda piece: F.lpad(F.lower(F.hex(F.xxhash64(piece))), 16, "0")
    return F.array_join(F.transform(F.regexp_extract_all(part, F.lit(PIECE), F.lit(0)), digits), "")


def root_hash(paragraphs: Column) -> Column:
    """The hash of the sections' hashes, which are those of their paragraphs' hashes, and so on down to the leaves."""

    def over_sections(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes), F.lit(SECTION))
        return F.sha2(F.array_join(F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(hashes, i, SECTION), ""), 256)), ""), 256)

    return F.substring(bind(F.transform(paragraphs, lambda leaves: F.sha2(leaves, 256)), over_sections), 1, ROOT)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""

    def tree(paragraphs: Column) -> Column:
        end = lambda i: F.when(i % SECTION == SECTION - 1, "/").otherwise(".")
        short = lambda leaves: F.regexp_replace(leaves, f".{{{16 - DIGITS}}}(.{{{DIGITS}}})", "$1")
        return F.concat(root_hash(paragraphs), F.lit(":"), F.array_join(F.transform(paragraphs, lambda p, i: F.concat(short(p), end(i))), ""))

    return bind(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _leaves), tree)


def _leaf_hashes(print_: Column) -> Column:
    leaves = F.regexp_replace(F.substring_index(print_, ":", -1), "[/.]", "")
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit(f".{{{DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, from 0 to 1; 1 if their roots are equal."""

    def shared(x: Column) -> Column:
        both = F.size(F.array_intersect(x["a"], x["b"]))
        return F.coalesce(F.try_divide(2.0 * both, F.size(x["a"]) + F.size(x["b"])), F.lit(0.0))

    equal = F.substring(a, 1, ROOT) == F.substring(b, 1, ROOT)
    leaves = F.struct(_leaf_hashes(a).alias("a"), _leaf_hashes(b).alias("b"))
    return F.when(equal, 1.0).otherwise(bind(leaves, shared))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs in which two fingerprints differ; sections with equal hashes are skipped."""

    def paragraphs(print_: Column) -> Column:
        sections = F.split(F.substring_index(print_, ":", -1), "/")
        return F.transform(sections, lambda s: F.struct(F.xxhash64(s).alias("hash"), F.split(s, r"\.").alias("parts")))

    def differing(x: Column, i: Column) -> Column:
        pair = F.zip_with(x["a"]["parts"], x["b"]["parts"], lambda p, q: ~p.eqNullSafe(q))
        places = F.transform(pair, lambda changed, j: F.when(changed, i * SECTION + j))
        none = F.array().cast("array<int>")
        return F.when(x["a"]["hash"] == x["b"]["hash"], none).otherwise(F.coalesce(F.filter(places, lambda p: p.isNotNull()), F.array(i * SECTION)))

    zipped = F.arrays_zip(paragraphs(a).alias("a"), paragraphs(b).alias("b"))
    return F.flatten(F.transform(zipped, differing))


def with_next(documents: DataFrame, row: str = "doc_id") -> DataFrame:
    """(row, doc_id, text, next_row, next_id, next_text): each document with the one before it, the first with the last.

    Documents are ordered by id, then by the column ``row``, with missing ids
    last. ``row`` identifies a row: its values are unique, not null and the same
    at every read. ``next_text`` has as many characters as half of the text,
    which is all an edit takes. Both joins below read the same columns of the
    texts by the same key, so one exchange of the texts serves both as long as
    the caller keeps ``next_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(row).alias("row"), "doc_id", "text")
    order = [F.col("doc_id").asc_nulls_last(), F.col("row").asc()]
    ids = texts.select("row", "doc_id", F.floor(F.length("text") / 2).alias("need"))
    ordered = ids.repartitionByRange(*order).sortWithinPartitions(*order)
    path = new_run_dir(spark, "document-order")
    ordered.select("row", "need", F.monotonically_increasing_id().alias("number")).write.parquet(path)
    ordered = spark.read.parquet(path)
    # Numbers follow the order and have no gaps within a part; the first row of a part follows the last of the part before.
    part, first = F.shiftright("number", 33).alias("part"), F.col("number").bitwiseAND((1 << 33) - 1) == 0
    tops = ordered.groupBy(part).agg(F.max("number").alias("top"))
    before = F.coalesce(F.lag("top").over(Window.orderBy("part")), F.max("top").over(Window.partitionBy()))
    takers = ordered.select("*", part).join(F.broadcast(tops.select("part", before.alias("before"))), "part").select(
        F.when(first, F.col("before")).otherwise(F.col("number") - 1).alias("number"), F.col("row").alias("taker"), "need"
    )
    pairs = ordered.select("number", "row").join(takers, "number").drop("number")
    given = texts.join(pairs, "row").select(
        F.col("taker").alias("row"),
        F.col("row").alias("next_row"),
        F.col("doc_id").alias("next_id"),
        F.expr("substring(text, 1, cast(need as int))").alias("next_text"),
    )
    return texts.join(given, "row")


def fingerprints_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edit that replaces its second half, and how alike they are."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("row")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(place, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    prints = with_next(documents, "row").select(
        "row", "next_row", "next_id", "doc_id", n.cast("long").alias("n_chars"), "text", F.concat(kept, F.coalesce("next_text", F.lit(""))).alias("edited")
    )
    prints = prints.select(
        "row", "next_row", "next_id", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
    )
    path = new_run_dir(spark, "fingerprints")
    prints.write.parquet(path)
    prints = spark.read.parquet(path)
    following = prints.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following, "next_row").select(
        "doc_id", "next_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
