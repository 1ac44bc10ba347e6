"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its word shingles, lower-cased. Documents with equal
sets are one from the start. The rest enter several trees: each sorts the
documents by its own sequence of MinHash values, so documents with the longest
common prefix become neighbours. A region is what shares the first ``ROOT``
values of a tree.

Candidates are drawn as deep as each region needs. Direct neighbours in every
tree come first, which joins large groups of copies with about one comparison
per document and tree. Then regions of up to ``REACH`` further documents are
compared throughout, where components still differ and signatures agree often
enough for the similarity asked; these links are confirmed on the full sets.
Denser regions that hold more than one component are split into blocks, and
every two blocks are compared in one task by counting common shingles with a
matrix product. Of the links found there, only as many as join the documents
leave the task.

Defined results: a null or blank text has no shingles and links with nothing; a
text shorter than a shingle is one shingle; rows that share a document id are
one document; a row without id belongs to documents with the same shingles, and
is kept, without a component, if there are none; an empty table gives no rows;
other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.components import connected_components
from pitchlog.session import saved, temporary_tables, written

TREES = 16
DEPTH = 8
ROOT = 3
REACH = 32
# Hashes of this many words of up to 32 bytes are remembered in each task.
MEMORY = 1 << 17
# Documents and shingles that two blocks of a dense region should hold at most.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 4 << 20
COLUMNS = 2048
BROADCAST_BYTES = 32 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS: dict[bytes, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _word_hash(word: bytes) -> int:
    known = _WORDS.get(word)
    if known is None:
        known = xxhash.xxh64_intdigest(word)
        if len(word) <= 32:
            if len(_WORDS) >= MEMORY:
                _WORDS.clear()
            _WORDS[word] = known
    return known


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    ids = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    width = min(width, len(ids))
    if not width:
        return ids
    out = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        out = _mixed(out + ids[k : len(ids) - width + 1 + k])
    return np.unique(out)


def _signature(values: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        hashed = short[None, at : at + 2048] * factors[:, None] + shifts[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def _sketch(values: np.ndarray) -> np.ndarray:
    """Two bits of every signature value, eight values to a number."""
    bits = (values.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(30)
    places = np.arange(0, 16, 2, dtype=np.uint16)
    return (bits.astype(np.uint16).reshape(len(values), -1, 8) << places).sum(axis=2, dtype=np.uint16)


def _most_differing(percent: int) -> float:
    """How many of a sketch's values may differ: four standard deviations above what links of least similarity have."""
    n, differ = TREES * DEPTH, 0.75 * (1 - percent / 100)
    return n * differ + 4 * (n * differ * (1 - differ)) ** 0.5


def _profile(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, signature = [], [], []
            for text in batch["text"]:
                values = shingles(text.as_py(), width)
                n.append(len(values))
                key.append(xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None)
                signature.append(_signature(values).astype(">u4").tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "key", "signature"],
            )

    return run


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: the region, and the rest of the path and the sketch as sortable bytes."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u4").reshape(n, TREES, DEPTH)
        region = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (n, TREES))
        for k in range(ROOT):
            region = _mixed(region + values[:, :, k].astype(np.uint64))
        sketch = np.repeat(_sketch(values.reshape(n, -1))[:, None, :], TREES, axis=1)
        path = np.concatenate([values[:, :, ROOT:] >> 16, sketch], axis=2).astype(">u2")
        paths = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * path.shape[2]), n * TREES, [None, pa.py_buffer(path.tobytes())])
        each = lambda name: pa.array(np.repeat(batch[name].to_numpy(), TREES))
        yield pa.RecordBatch.from_arrays(
            [pa.array(region.reshape(-1).view(np.int64)), paths.cast(pa.binary()), each("doc_id"), each("component")],
            ["region", "path", "doc_id", "component"],
        )


def _neighbours(reach: int, percent: int) -> Callable:
    """Pairs of rows up to ``reach`` apart in one region that lie in different components.

    Their sketches must fit a similarity of ``percent``, which those of texts
    that only have a passage in common rarely do.
    """
    most = _most_differing(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = [np.zeros(0, np.int64)] * 3 + [np.zeros((0, TREES * DEPTH // 8), np.uint16)]
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch[c].to_numpy() for c in ("region", "doc_id", "component")]
            new.append(np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint16).reshape(batch.num_rows, -1)[:, DEPTH - ROOT :])
            region, doc, component, sketch = (np.concatenate(x) for x in zip(tail, new))
            fresh, a, b = len(tail[0]), [], []
            for step in range(1, min(reach, len(doc) - 1) + 1):
                hit = (region[step:] == region[:-step]) & (component[step:] != component[:-step])
                hit[: max(0, fresh - step)] = False
                at = np.flatnonzero(hit)
                other = sketch[at] ^ sketch[at + step]
                at = at[np.bitwise_count((other | other >> 1) & 0x5555).sum(axis=1) <= most]
                a.append(np.minimum(doc[at], doc[at + step]))
                b.append(np.maximum(doc[at], doc[at + step]))
            tail = [x[-reach:] for x in (region, doc, component, sketch)]
            if a:
                pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shingles(text.as_py(), width).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.binary())], ["doc_id", "shingles"])

    return run


def _confirm(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                a, b = (a, b) if len(a) < len(b) else (b, a)
                both = 0
                if 100 * len(a) >= percent * len(b):
                    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def small(frame: DataFrame, bytes_per_row: int) -> DataFrame:
    """The frame marked for broadcast if its counted rows fit; otherwise Spark joins it by shuffling."""
    return F.broadcast(frame) if frame.count() * bytes_per_row <= BROADCAST_BYTES else frame


def _joining_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links of a symmetric matrix that join the same rows as all of them, one less than the rows of each group."""
    links, waiting = [], np.ones(len(similar), bool)
    for start in np.flatnonzero(similar.any(axis=1)):
        if not waiting[start]:
            continue
        waiting[start], reached = False, [start]
        while reached:
            row = reached.pop()
            new = np.flatnonzero(similar[row] & waiting)
            waiting[new] = False
            links += [(row, other) for other in new]
            reached.extend(new)
    return links


def _compare_all(percent: int) -> Callable:
    """Links between the documents of a group (doc_id, component, shingles), enough to join all that are linked."""

    def run(group: pa.Table) -> pa.Table:
        doc, component = group["doc_id"].to_numpy(), group["component"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        size = np.array([len(s) for s in sets])
        _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sets)), size), times > 1
        number, use = np.cumsum(shared) - 1, shared[shingle]
        owner, shingle = owner[use], number[shingle[use]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(shingle, [start, start + COLUMNS])
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[owner[a:b], shingle[a:b] - start] = 1
            common += held @ held.T
        both = common.astype(np.int64)
        similar = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        similar &= component[:, None] != component[None, :]
        links = np.array(_joining_links(similar), np.int64).reshape(-1, 2)
        return pa.table({"a": doc[links[:, 0]], "b": doc[links[:, 1]]})

    return run


BRANCHES = "region long, path binary, doc_id long, component long"


def _confirmed(ordered: DataFrame, texts: DataFrame, reach: int, width: int, percent: int) -> DataFrame:
    """Confirmed links between rows up to ``reach`` apart, for branches ordered within their regions."""
    pairs = saved(ordered.mapInArrow(_neighbours(reach, percent), "a long, b long").distinct(), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _shingle_sets(texts, ids, width)
    x, y = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(s)) for k, s in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long")


def _shingle_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    sets = texts.join(small(ids, 16), "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles binary")
    return saved(sets.dropDuplicates(["doc_id"]), "shingles")


def _in_order(branches: DataFrame) -> DataFrame:
    return branches.repartition("region").sortWithinPartitions("region", "path", "doc_id")


def _dense_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within regions of any size, from (region, blocks, doc_id, component)."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # Every two blocks meet once; a region of one block is compared as it is.
    other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1)))
    dealt = members.withColumn("own", own).select("*", other.alias("other"))
    dealt = dealt.select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component")
    sets = _shingle_sets(texts, members.select("doc_id").distinct(), width)
    return dealt.join(sets, "doc_id").groupBy("region", "i", "j").applyInArrow(_compare_all(percent), "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document (doc_id, text).

    Documents are linked if their sets of ``width``-word shingles have a
    similarity of at least ``percent`` per cent; a component is named by its
    smallest id, and that document is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = "doc_id long, n_shingles long, key binary, signature binary"
    profiles = saved(texts.mapInArrow(_profile(width), profile), "profiles")
    sets = profiles.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    sets = saved(sets, "distinct-sets")
    nodes = profiles.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    nodes = saved(nodes.select("doc_id", F.col("doc_id").alias("component"), "n_shingles", "signature"), "nodes")

    links = saved(_confirmed(_in_order(nodes.mapInArrow(_branches, BRANCHES)), texts, 1, width, percent), "links")
    found = connected_components(links)
    named = nodes.drop("component").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "doc_id")), "nodes")
    branches = named.mapInArrow(_branches, BRANCHES)
    # A region is dense if some of its rows lie more than REACH apart.
    regions = branches.select("region", "doc_id", "component").groupBy("region").agg(
        F.count("*").alias("n"), (F.min("component") != F.max("component")).alias("open")
    )
    dense = small(saved(regions.where(F.col("n") > REACH + 1), "dense-regions"), 32)
    more = _confirmed(_in_order(branches.join(dense, "region", "left_anti")), texts, REACH, width, percent)
    members = branches.select("region", "doc_id", "component").join(dense.where("open"), "region")
    members = saved(members.join(named.select("doc_id", "n_shingles"), "doc_id"), "dense-members")
    blocks = members.groupBy("region").agg(
        F.ceil(F.greatest(2 * F.count("*") / BLOCK_DOCUMENTS, 2 * F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, F.lit(1)).otherwise(F.col("blocks")).cast("long"))
    within = _dense_links(members.join(small(blocks, 32), "region"), texts, width, percent)
    found = connected_components(links.unionByName(more).unionByName(within))

    first = sets.join(found.withColumnRenamed("id", "first"), "first", "left")
    first = first.select("key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return profiles.drop("signature").join(first, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of every component: the one of smallest id, and of a row without id only if no other has one.

    Here every row is a document of its own, so copies go whether they share an
    id, differ in it or have none. Of rows without shingles, those that share an
    id leave one.
    """
    spark = documents.sparkSession
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    numbered = saved(documents.select(F.monotonically_increasing_id().alias("row"), own.alias("document")), "numbered")
    # Signatures, shingles and links go as soon as it is known which rows to drop.
    with temporary_tables(spark):
        found = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "document.text"), width, percent)
        rows = found.withColumnRenamed("doc_id", "row").join(numbered.select("row", "document.doc_id"), "row")
        blank = F.col("n_shingles") == 0
        group = F.struct(
            F.when(~blank | F.col("doc_id").isNull(), F.col("component_id")).alias("component"), F.when(blank, F.col("doc_id")).alias("id")
        )
        rows = saved(rows.select("row", "doc_id", group.alias("group")), "groups")
        best = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))["row"]
        kept = rows.groupBy("group").agg(best.alias("row")).select("row")
        dropped = written(rows.select("row").join(kept, "row", "left_anti"), "dropped")
    return numbered.join(small(dropped, 16), "row", "left_anti").select("document.*")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity of 85 per cent or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=85)
