"""Exact duplicates by Grace hash partitioning with full comparison of contents.

Texts are equal when they are identical after lower-casing A to Z. The work is
done in passes that each keep only bounded tables in memory:

1. Where texts are read, an open-addressing table finds copies within the task,
   so a text leaves a task about once, however many copies the task holds.
2. The texts that are left are dealt to buckets by their hash. A bucket whose
   distinct texts exceed ``TABLE_BYTES`` is written to a spill table and dealt
   again by another hash, until every bucket fits.
3. Each bucket's table compares complete texts and gives equal ones one number.

Groups are then summed up over these numbers, and documents look up their group
by the copy found in their own task, so no key of a join collects a large group.

Defined results: a null text is empty; missing ids count as smaller than all
others; among rows with the largest id one row is kept; an empty table gives no
rows. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.session import saved

TABLE_BYTES = 32 << 20

MARKED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("hash", pa.int64()), ("size", pa.int64()), ("content", pa.binary())]
)
MARKED_DDL = "row long, doc_id long, first long, hash long, size long, content binary"
MERGED = pa.schema([("first", pa.int64()), ("root", pa.int64()), ("text_sha256", pa.string())])
MERGED_DDL = "first long, root long, text_sha256 string"


class ContentTable:
    """An open-addressing hash table of complete contents, numbered in the order they came."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0

    def _slot(self, hash_: int, content: bytes) -> int:
        """The slot that holds the content, or the free one where it belongs."""
        mask = len(self.slots) - 1
        slot = hash_ & mask
        while (number := self.slots[slot]) >= 0:
            if self.hashes[number] == hash_ and self.contents[number] == content:
                break
            slot = (slot + 1) & mask
        return slot

    def find(self, hash_: int, content: bytes) -> int:
        """The content's number; a new content gets the next one."""
        slot = self._slot(hash_, content)
        if self.slots[slot] < 0:
            self.slots[slot] = len(self.contents)
            self.hashes.append(hash_)
            self.contents.append(content)
            self.bytes += len(content)
            if 2 * len(self.contents) > len(self.slots):
                self._grow()
            return len(self.contents) - 1
        return self.slots[slot]

    def _grow(self) -> None:
        mask = 4 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for number, hash_ in enumerate(self.hashes):
            slot = hash_ & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = number


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each row to the first row of this task with its content; only first rows carry the content on."""
    table, firsts = ContentTable(), []
    for batch in batches:
        first, hashes, sizes, contents = [], [], [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            content = (text or b"").lower()  # bytes.lower changes A to Z only
            hash_ = xxhash.xxh3_64_intdigest(content) - 2**63
            if table.bytes > TABLE_BYTES:
                table, firsts = ContentTable(), []
            number = table.find(hash_, content)
            if new := number == len(firsts):
                firsts.append(row)
            first.append(firsts[number])
            hashes.append(hash_)
            sizes.append(len(content))
            contents.append(content if new else None)
        columns = [batch["row"], batch["doc_id"], *(pa.array(c, t) for c, t in zip((first, hashes, sizes, contents), MARKED.types[2:]))]
        yield pa.RecordBatch.from_arrays(columns, schema=MARKED)


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number equal contents alike, one bucket after the other; ``root`` is the first row that had the content."""
    table, roots, current = ContentTable(), [], None
    for batch in batches:
        found = []
        for bucket, first, hash_, content in zip(*(batch[c].to_pylist() for c in ("bucket", "first", "hash", "content"))):
            if bucket != current:
                table, roots, current = ContentTable(), [], bucket
            number = table.find(hash_, content)
            if number == len(roots):
                roots.append((first, hashlib.sha256(content).hexdigest()))
            found.append((first, *roots[number]))
        columns = [pa.array(c, t) for c, t in zip(zip(*found), MERGED.types)] if found else [pa.array([], t) for t in MERGED.types]
        yield pa.RecordBatch.from_arrays(columns, schema=MERGED)


def first_copies(marked: DataFrame) -> DataFrame:
    """The rows that carry a content on; told by their numbers, so that sizes are summed without reading any content."""
    return marked.where("first = row").select("first", "hash", "size", "content")


def merge_contents(contents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(first, root, text_sha256) for rows (first, hash, size, content): rows with equal contents share a root."""
    merged, level = None, 0
    while True:
        buckets = 1 + 2 * (contents.agg(F.sum("size")).first()[0] or 0) // table_bytes
        dealt = contents.withColumn("bucket", F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(buckets)))
        distinct = dealt.groupBy("bucket", "hash").agg(F.max("size").alias("size"))
        # A bucket of one hash cannot be dealt further. Full buckets number at most one for each ``table_bytes`` of texts.
        full = distinct.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        full = saved(full.where((F.col("bytes") > table_bytes) & (F.col("n") > 1)).select("bucket"), "full-buckets")
        done = full.isEmpty()
        fitting = dealt if done else dealt.join(full, "bucket", "left_anti")
        tables = fitting.select("bucket", "first", "hash", "content").repartition("bucket").sortWithinPartitions("bucket")
        part = tables.mapInArrow(_merge_buckets, MERGED_DDL)
        merged = part if merged is None else merged.unionByName(part)
        if done:
            return merged
        contents = saved(dealt.join(full, "bucket", "left_semi").drop("bucket"), "spilled-contents")
        level += 1


def group_exact_duplicates(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each document (doc_id, text) with the id that stays of its group, the group's size and whether it is kept."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = saved(rows.mapInArrow(_mark_copies, MARKED_DDL), "marked-copies")
    merged = merge_contents(first_copies(marked), table_bytes)
    merged = saved(merged, "merged-contents")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    local = marked.groupBy("first").agg(last, F.count("*").alias("n"))
    groups = local.join(merged, "first").groupBy("root").agg(F.max("last").alias("last"), F.sum("n").alias("group_size"))
    placed = merged.join(groups, "root").select("first", "last", "group_size", "text_sha256")
    return marked.select("row", "doc_id", "first").join(placed, "first").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays among its exact copies."""
    return group_exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
