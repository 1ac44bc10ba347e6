"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are tokenized where they are read. Texts longer than a sequence are
cut into full sequences, of which only the first piece may be shorter. Pieces
are then dealt at random into groups of up to about ``GROUP`` and each group is
packed best-fit decreasing: the longest piece first, into the open sequence
with the least room that still holds it, which a segment tree over remaining
room finds in logarithmic time. Groups pack independently, which costs at most
about one part-filled sequence per group.

Defined results: a null text is empty and gives the closing id alone; repeated
rows are packed as separate documents; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.bpe import MEMORY, default_tokenizer, encoder

LENGTH = 2048
CLOSING_ID = 0
GROUP = 8192
#: Documents whose pieces a task holds before it hands them on.
SLICE = 512


class OpenSequences:
    """Open sequences by remaining room, in a segment tree whose nodes count the sequences below them."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``size``."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.at[room].pop(), room


def best_fit(sizes: list[int], length: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each size, given in descending order."""
    open_sequences, sequence, offset, used = OpenSequences(length), [], [], 0
    for size in sizes:
        found = open_sequences.take(size)
        if found is None:
            found, used = (used, length), used + 1
        sequence.append(found[0])
        offset.append(length - found[1])
        if found[1] > size:
            open_sequences.put(found[0], found[1] - size)
    return sequence, offset


def _narrow(ids: bytes) -> bytes:
    """32-bit ids as 16-bit ones if all fit, for the way between tasks."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else ids


def _widen(ids: bytes, length: int) -> bytes:
    """The 32-bit ids that ``_narrow`` was given, ``length`` of them."""
    return ids if len(ids) == 4 * length else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def _cut(path: str, length: int, keep_ids: bool, memory: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = encoder(path, memory).encode, np.array([CLOSING_ID], "<u4").tobytes()
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            rows = []
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"], batch["text"]):
                ids = encode(text.as_py() or "") + closing
                n = len(ids) // 4
                edges = [0, *range(n % length or length, n + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((row, doc_id.as_py(), k, a, b - a, zlib.crc32(part), _narrow(part) if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)] if rows else [pa.array([], t) for t in PIECES.types]
            yield pa.RecordBatch.from_arrays(columns, schema=PIECES)

    return run


PIECES = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
)
PIECES_DDL = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def _pack_group(length: int, keep_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        row, piece, size = (group[c].to_numpy() for c in ("row", "piece", "length"))
        order = np.lexsort((piece, row, -size))
        placed = np.empty((2, len(order)), np.int64)
        placed[:, order] = best_fit(size[order].tolist(), length)
        placed[0] += group["part"][0].as_py() * 2**32
        group = group.drop_columns(["row", "part"]).append_column("sequence_id", pa.array(placed[0])).append_column("offset", pa.array(placed[1]))
        for batch in group.to_batches(SLICE):
            if keep_ids:
                ids = [_widen(i.as_py(), n.as_py()) for i, n in zip(batch["ids"], batch["length"])]
                batch = batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
            yield batch

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    length: int = LENGTH,
    keep_ids: bool = False,
    memory: int = MEMORY,
) -> DataFrame:
    """One row per piece of each document (doc_id, text) with its sequence and its place there.

    ``keep_ids`` adds the piece's ids as little-endian unsigned 32-bit integers.
    ``memory`` is how many words a worker remembers with their ids: fewer take less room and more time.
    """
    # A token has at least one byte, which bounds the number of pieces without tokenizing twice.
    n, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).head()
    parts = max(1, -(-(n + (n + (size or 0)) // length) // GROUP))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(_cut(tokenizer or default_tokenizer(), length, keep_ids, memory), PIECES_DDL)
    part = F.pmod(F.xxhash64("row", "piece"), F.lit(parts))
    packed = (
        pieces.withColumn("part", part)
        .groupBy("part")
        .applyInArrow(_pack_group(length, keep_ids), PIECES_DDL.removeprefix("row long, ") + ", sequence_id long, offset long")
    )
    return packed if keep_ids else packed.drop("ids")


def packed_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
