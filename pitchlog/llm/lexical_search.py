"""Ranked lexical search with hashed max-sketches.

Texts are read once per block of queries: each document keeps its length and how
often it holds every term that some query asks for. With the collection's counts
known, a term's impact on a document follows. A document's impacts fold into a
sketch of ``SLOTS`` coordinatewise maxima, at the hash of each term. Adding up
the slots of a query's terms bounds the document's score from above, for a whole
block of documents at once. Documents are then scored exactly in descending
order of their bounds, until the bound falls below the last of the best found so
far. Each task passes on its best per query, and the best of those are ranked.

Defined results: a null or termless text matches nothing but is no error, and a
null or termless query has no rows; equal scores are ordered by document id,
missing ids last; repeated documents each take a rank, and repeated query ids
are ranked separately; an empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.session import saved

TOP = 50
SLOTS = 4096
BLOCK_DOCUMENTS = 2048
BLOCK_TERMS = 1_000_000
STEP = 64
# Sketches hold impacts in units of 2^16, rounded up, which keeps their sums above the exact scores.
UNIT_BITS = 16
NO_ID = 2**63 - 1

# Letters, digits and everything beyond ASCII belong to terms; all else separates them. A to Z become lower-case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

PROFILE = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]
)
PROFILE_DDL = "row long, doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = pa.schema([("query", pa.int64()), ("score", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64())])
FOUND_DDL = "query long, score long, doc_id long, row long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(TERM_BYTES).split()


def _profile(vocabulary: dict[bytes, int]) -> Callable:
    """Count each document's terms, and apart those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            lengths, known = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms_of(text)
                lengths.append(len(words))
                known.append(np.array([n for n in map(number, words) if n is not None], np.int64))
            place = np.repeat(np.arange(len(known)), [len(k) for k in known])
            pairs, counts = np.unique(place * (len(vocabulary) + 1) + np.concatenate([*known, np.empty(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(known) + 1) * (len(vocabulary) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (pairs % (len(vocabulary) + 1), counts)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(lengths, pa.int64()), *lists], schema=PROFILE)

    return run


class _Best:
    """The best documents for one query so far, by score and then by id."""

    def __init__(self, top: int) -> None:
        self.top, self.rows, self.least = top, np.empty((0, 3), np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        keep = scores >= self.least
        if keep.any():
            found = np.concatenate([self.rows, np.stack([scores, ids, rows], axis=1)[keep]])
            self.rows = found[np.lexsort((found[:, 2], found[:, 1], -found[:, 0]))[: self.top]]
            if len(self.rows) == self.top:
                self.least = int(self.rows[-1, 0])


def _search(queries: list[np.ndarray], weights: np.ndarray, n_documents: int, all_terms: int, top: int) -> Callable:
    """Find the best documents of a task for each query, given as numbers of its terms."""
    slots = (np.arange(len(weights)) * 2654435761 >> 8) % SLOTS

    def block(part: pa.RecordBatch, best: list[_Best]) -> None:
        terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        sizes = part["terms"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        ids, rows = part["doc_id"].fill_null(NO_ID).to_numpy(), part["row"].to_numpy()
        spread = 50 + 50 * part["n_terms"].to_numpy() * n_documents // all_terms
        document = np.repeat(np.arange(len(sizes)), sizes)
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * spread[document]))
        sketch = np.zeros((SLOTS, len(sizes)), np.int32)
        np.maximum.at(sketch, (slots[terms], document), -(-impacts >> UNIT_BITS))
        wanted = np.zeros(len(weights), bool)
        for query, found in zip(queries, best):
            bounds = sketch[slots[query]].sum(axis=0, dtype=np.int64) << UNIT_BITS
            order = np.flatnonzero(bounds >= found.least)
            order = order[np.argsort(-bounds[order], kind="stable")]
            wanted[query] = True
            for i in range(0, len(order), STEP):
                chosen = order[i : i + STEP]
                if bounds[chosen[0]] < found.least:
                    break
                # All entries of the chosen documents in one array, and which document each belongs to.
                owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
                entry = np.arange(len(owner)) + (starts[chosen] - (np.cumsum(sizes[chosen]) - sizes[chosen]))[owner]
                hit = wanted[terms[entry]]
                scores = np.zeros(len(chosen), np.int64)
                np.add.at(scores, owner[hit], impacts[entry[hit]])
                found.add(scores, ids[chosen], rows[chosen])
            wanted[query] = False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                block(batch.slice(start, BLOCK_DOCUMENTS), best)
        found = np.concatenate([np.insert(b.rows, 0, q, axis=1) for q, b in enumerate(best)] or [np.empty((0, 4), np.int64)])
        ids = pa.array(found[:, 2], mask=found[:, 2] == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), ids, pa.array(found[:, 3])], schema=FOUND)

    return run


def _search_block(documents: DataFrame, texts: list[bytes | None], top: int) -> DataFrame:
    """(query, score, doc_id, row): each task's best documents for queries given by their texts."""
    spark = documents.sparkSession
    words = [set(terms_of(text)) for text in texts]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*words)))}
    profiles = saved(documents.select("row", "doc_id", "text").mapInArrow(_profile(vocabulary), PROFILE_DDL), "term-profiles")
    size = profiles.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    if not size["terms"]:
        return spark.createDataFrame([], FOUND_DDL)
    # One count per term of this block of queries, so at most BLOCK_TERMS and those of one long query.
    held = profiles.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    df = np.zeros(len(vocabulary), np.int64)
    df[held["term"]] = held["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = [np.array(sorted(vocabulary[w] for w in query), np.int64) for query in words]
    return profiles.mapInArrow(_search(queries, weights, size["documents"], size["terms"], top), FOUND_DDL)


def search(documents: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Queries are taken in blocks of about ``block_terms`` terms, so that neither
    the driver nor a task ever holds more of them.
    """
    documents = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = saved(queries.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "queries")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * block_terms)
    results = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).orderBy("item").collect()
        names = documents.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(block)], f"query long, item_id {dict(items.dtypes)['item_id']}")
        found = _search_block(documents, [None if r["text"] is None else r["text"].encode() for r in block], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        results.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionByName(result)
    return whole


def lexical_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
