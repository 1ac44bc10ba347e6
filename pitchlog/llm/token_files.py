"""Token-id files: documents tokenized, compressed and stored in id order, and read back.

A file starts with ``MAGIC`` and holds blocks. A block has a header (documents,
those without id, token ids, bytes, vocabulary, checksum), the documents' ids and
lengths, and the token ids as coded by ``id_coder``. Blocks are coded independently, so a
damaged one is noticed by its checksum and costs no other, and files are read
one block at a time.

Each task writes one file for one range of document ids under a name of its
own; only files listed in the manifest count, so retried tasks do no harm.

Defined results: a null text is empty and holds the end id alone; rows that
repeat a document id are stored one after the other; rows without id come first;
an empty table gives no documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.llm import id_coder
from pitchlog.llm.bpe import default_tokenizer, encoder
from pitchlog.session import new_run_dir

MAGIC = b"IDBLOCK2"
HEADER = struct.Struct("<QQQQQI")
END_ID = 2
BLOCK_IDS = 1 << 21
MANIFEST = "name string, first_id long, last_id long, n_ids long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if urlparse(folder).scheme:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def pack_block(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One block for documents given by id, missing ones first, and little-endian 32-bit token ids."""
    stream = np.frombuffer(b"".join(ids), "<u4")
    vocabulary, missing = int(stream.max(initial=0)) + 1, doc_ids.count(None)
    lengths = np.fromiter((len(x) // 4 for x in ids), "<u4", len(ids)).tobytes()
    known = np.array([0] * missing + doc_ids[missing:], "<i8").tobytes()
    body = known + lengths + id_coder.encode(stream, vocabulary)
    return HEADER.pack(len(ids), missing, len(stream), len(body), vocabulary, zlib.crc32(body)) + body


def read_blocks(file: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, lengths, token ids) of each block of an open file; a damaged block raises ValueError."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token-id file")
    while header := file.read(HEADER.size):
        if len(header) != HEADER.size:
            raise ValueError("the file ends within a block")
        documents, missing, n_ids, size, vocabulary, checksum = HEADER.unpack(header)
        body = file.read(size)
        if len(body) != size or zlib.crc32(body) != checksum:
            raise ValueError("damaged block")
        doc_ids = pa.array(np.frombuffer(body, "<i8", documents), mask=np.arange(documents) < missing)
        yield doc_ids, np.frombuffer(body, "<u4", documents, 8 * documents), id_coder.decode(body[12 * documents :], n_ids, vocabulary)


def _write(folder: str, tokenizer: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = encoder(tokenizer).encode_all, np.array([END_ID], "<u4").tobytes()
        store, root = _store(folder)
        name, first, last, total, out = f"{uuid.uuid4().hex}.ids", None, None, 0, None
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"])):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out, first = store.open_output_stream(f"{root}/{name}"), doc_id
                    out.write(MAGIC)
                last = doc_id
                doc_ids.append(doc_id)
                ids.append(text_ids + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    out.write(pack_block(doc_ids, ids))
                    doc_ids, ids, total, size = [], [], total + size, 0
        if out is not None:
            if ids:
                out.write(pack_block(doc_ids, ids))
            out.close()
            yield pa.RecordBatch.from_pylist([{"name": name, "first_id": first, "last_id": last, "n_ids": total + size}])

    return run


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    for doc_ids, lengths, ids in read_blocks(file):
                        ends = np.cumsum(lengths, dtype=np.int64)
                        view = memoryview(ids.tobytes())
                        checks = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array(start + ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(checks, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        start += len(ids)

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents (doc_id, text) as token-id files in ``folder``; the manifest has one row per file."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = new_run_dir(documents.sparkSession, "token-manifest")
    ordered.mapInArrow(_write(folder, tokenizer or default_tokenizer()), MANIFEST).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document; ``start`` counts the ids before it."""
    order = Window.orderBy("first_id", "last_id", "name")
    files = manifest.withColumn("start", F.sum("n_ids").over(order) - F.col("n_ids")).select("name", "start")
    spread = files.repartition(max(1, manifest.count()), "name")
    return spread.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document lies in the stored stream of token ids, read back from its files."""
    folder = new_run_dir(spark, "token-files")
    return read_token_files(write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder), folder)
