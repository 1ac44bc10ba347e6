"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts up to five bytes deep. Each context
predicts its next byte from its counts; a byte it has not met costs an escape,
after which the next shorter context predicts with the bytes of the longer one
excluded. A text is scored as its lower-cased words, each closed by a space,
and one end mark; contexts run across the spaces, so word order counts.

Counts cover all training texts and every byte sequence in them. They stay in
Spark tables: sequences that share the last ``SHARED`` bytes of their context
are scored together in one task, which also gets the sequences of the shorter
orders, few at any corpus size. Every distinct sequence is scored once. Scores
of frequent sequences and counts of frequent words reach the documents through
a table each task holds, all others through a join.

Defined results: a null text is empty and holds only the end mark; repeated
rows are scored separately and alike; an empty table gives no rows; with no
training text every byte is equally likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.session import new_run_dir

ORDER = 5
SHARED = 3
CAPACITY = 100_000
HELD = 2_000_000
SLOTS = 22
END = b"\n"
FLUSH = 400_000
CHUNK = 4 << 20
COUNTS = "word binary, gram long, c long, n long"


def _tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _chunks(texts: Iterable[list[bytes]]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts' bytes in lists of about ``CHUNK`` bytes, each with the position of its first text."""
    first, size, chunk = 0, 0, []
    for tokens in texts:
        chunk.append(b" ".join(tokens))
        size += len(chunk[-1])
        if size > CHUNK or len(chunk) >> 14:
            yield first, chunk
            first, size, chunk = first + len(chunk), 0, []
    if chunk:
        yield first, chunk


def _positions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to predict: five bytes of context and the byte as one integer; and how many each text has.

    Contexts reach back to a space before the text, which is repeated where
    there are too few bytes. A text without end mark is closed by a space.
    """
    pad = b" " * ORDER
    ends = [t[-1:] == END for t in texts]
    data = np.frombuffer(b"".join(pad + t + (b"" if end else b" ") for t, end in zip(texts, ends)), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + ~np.array(ends, bool)
    n = max(0, len(data) - ORDER)
    gram = data[:n].astype(np.int64)
    for k in range(1, ORDER + 1):
        gram <<= 8
        gram |= data[k : n + k]
    keep = np.ones(n, bool)
    starts = np.cumsum(lengths + ORDER)[:-1]
    for k in range(ORDER):
        keep[starts - 1 - k] = False
    return gram[keep], lengths


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, gram, count in training texts, count in all texts) of words (gram -1) and byte sequences (no word).

    Both repeat in later batches.
    """
    train, other = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        words = list(train.keys() | other.keys())
        a = np.fromiter((train[w] for w in words), np.int64, len(words))
        b = np.fromiter((other[w] for w in words), np.int64, len(words))
        train.clear(), other.clear()
        return batch_of(pa.array(words, pa.binary()), np.full(len(words), -1), a, a + b)

    def batch_of(words: pa.Array, grams: np.ndarray, c: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([words, pa.array(grams), pa.array(c), pa.array(n)], ["word", "gram", "c", "n"])

    def counted(texts: pa.Array, held_out: np.ndarray) -> Iterator[list[bytes]]:
        for text, held in zip(texts, held_out):
            tokens = _tokens(text.as_py())
            (other if held else train).update(tokens)
            yield tokens

    for batch in batches:
        held_out = np.array(batch["held_out"].to_pylist(), bool)
        for first, chunk in _chunks(counted(batch["text"], held_out)):
            grams, lengths = _positions(chunk)
            grams = grams << 1 | np.repeat(held_out[first : first + len(chunk)], lengths)
            grams, n = np.unique(grams, return_counts=True)
            yield batch_of(pa.array([b""] * len(grams), pa.binary()), grams >> 1, np.where(grams & 1, 0, n), n)
            if len(train) + len(other) > FLUSH:
                yield flush()
    yield flush()


def _levels(gram: np.ndarray, count: np.ndarray, orders: Iterable[int]) -> list[dict[str, np.ndarray]]:
    """The trie's arrays for contexts of the given lengths, from counts of longer sequences."""

    def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[starts], np.add.reduceat(values, starts) if len(starts) else values, np.diff(starts, append=len(keys))

    levels = []
    for k in orders:
        key = gram & ((1 << 8 * (k + 1)) - 1)
        by = np.argsort(key)
        grams, counts, _ = summed(key[by], count[by])
        _, total, size = summed(grams >> 8, counts)
        levels.append({"gram": grams, "count": counts, "total": np.repeat(total, size)})
    return levels


class Trie:
    """Static PPM probabilities from (gram, count, total) arrays per order, longest order last.

    Every kept byte of a context gives half a count to the escape.
    """

    def __init__(self, levels: list[dict[str, np.ndarray]]) -> None:
        self.levels = []
        for k, level in enumerate(levels):
            by = np.argsort(level["gram"])
            gram, count = level["gram"][by], level["count"][by] - 0.5
            context = gram >> 8
            starts = np.flatnonzero(np.diff(context, prepend=-1)) if len(gram) else np.zeros(0, np.int64)
            add = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
            kept = add(count)
            escape = level["total"][by][starts] - kept
            shorter = np.zeros(0)
            if k and len(gram):
                below = self.levels[k - 1]
                shorter = add(below["count"][np.searchsorted(below["gram"], gram & ((1 << 8 * k) - 1))])
            self.levels.append(
                {"gram": gram, "count": count, "context": context[starts], "kept": kept, "escape": escape, "shorter": shorter}
            )

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the bytes before it."""
        out, excluded, left = np.zeros(len(grams)), np.zeros(len(grams)), np.arange(len(grams))
        for k in range(len(self.levels) - 1, -1, -1):
            level, key = self.levels[k], grams[left] & ((1 << 8 * (k + 1)) - 1)
            node, known = self._find(level["context"], key >> 8)
            if not known.any():
                continue
            gram, hit = self._find(level["gram"], key)
            rows, node = left[known], node[known]
            mass = level["kept"][node] + level["escape"][node] - excluded[rows]
            part = np.where(hit[known], level["count"][gram[known]], level["escape"][node])
            out[rows] += np.log10(part / mass)
            excluded[rows] = level["shorter"][node] if k else 0.0
            left = left[~(known & hit)]
        symbols = 256 - len(self.levels[0]["gram"])
        out[left] -= np.log10(symbols)
        return out


def _score_grams(shorter) -> Callable:
    """Scores of all byte sequences of a task, which has every sequence whose context ends like one of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b[name].to_numpy() for name in ("gram", "c", "n")] for b in batches if b.num_rows]
        if parts:
            gram, c, n = (np.concatenate(x) for x in zip(*parts))
            seen = c > 0
            trie = Trie(shorter.value + _levels(gram[seen], c[seen], range(SHARED, ORDER + 1)))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n), pa.array(trie.log10(gram))], ["gram", "n", "score"])

    return run


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, n, score) from (gram, c, n): log10 probability of each sequence's last byte after the others."""
    spark = grams.sparkSession
    low = F.col("gram").bitwiseAND((1 << 8 * SHARED) - 1).alias("gram")
    low = grams.where("c > 0").groupBy(low).agg(F.sum("c").alias("c")).toArrow()
    shorter = spark.sparkContext.broadcast(_levels(low["gram"].to_numpy(), low["c"].to_numpy(), range(SHARED)))
    ending = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    path = new_run_dir(spark, "ppm-scored-grams")
    grams.repartition(ending).mapInArrow(_score_grams(shorter), "gram long, n long, score double").write.parquet(path)
    return spark.read.parquet(path)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


def _lookup(table: np.ndarray) -> Callable:
    """Finds numbers in a sorted table, most of them by one look at a slot."""
    slots = np.zeros(1 << SLOTS, np.int32)
    slots[_slot(table)] = np.arange(len(table), dtype=np.int32)

    def find(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return Trie._find(table, grams)
        at = slots[_slot(grams)]
        hit = table[at] == grams
        left = np.flatnonzero(~hit)
        at[left], hit[left] = Trie._find(table, grams[left])
        return at, hit

    return find


def _most_frequent(scored: DataFrame) -> int:
    """The least count, a power of two, from which on at most ``HELD`` sequences are."""
    sizes = scored.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, held = 64, 0
    for power, size in sorted(sizes, reverse=True):
        held += size
        if held > HELD:
            break
        least = power
    return 1 << min(least, 62)


def _score_documents(words, grams) -> Callable:
    """One row per document with the sums over frequent words and sequences, and one per other distinct one of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, logs, known = words.value
        table, scores = grams.value
        find = _lookup(table)

        def looked_up(rows: np.ndarray, texts: pa.Array, out: list) -> Iterator[list[bytes]]:
            for key, text in zip(rows.tolist(), texts):
                tokens = _tokens(text.as_py())
                at = np.fromiter((place.get(t, -1) for t in tokens), np.int64, len(tokens))
                found = at[at >= 0]
                rest = Counter(t for t, i in zip(tokens, at.tolist()) if i < 0) if len(found) < len(at) else {}
                out.append((len(tokens), logs[found].sum(), int(known[found].sum()), key, rest))
                yield tokens

        for batch in batches:
            rows, documents = batch["row"].to_numpy(), []
            for first, chunk in _chunks(looked_up(rows, batch["text"], documents)):
                gram, lengths = _positions(chunk)
                at, hit = find(gram)
                score = np.add.reduceat(np.where(hit, scores[at], 0.0) if len(table) else np.zeros(len(gram)), np.cumsum(lengths) - lengths)
                other = np.repeat(np.arange(len(chunk)), lengths)[~hit] << 48 | gram[~hit]
                other, times = np.unique(other, return_counts=True)
                done, documents[:] = documents[:], []
                rest = [(key, w, n) for *_, key, words_left in done for w, n in words_left.items()]
                n, m, k = len(done), len(rest), len(other)
                zeros = np.zeros(m + k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows[first : first + n], np.array([r[0] for r in rest], np.int64), rows[first + (other >> 48)]])),
                        # No word is a space, so a document's own row meets nothing in the join.
                        pa.array([b" "] * n + [r[1] for r in rest] + [b""] * k, pa.binary()),
                        pa.array(np.concatenate([rows[first : first + n], np.full(m, -1), other & ((1 << 48) - 1)])),
                        pa.array(np.concatenate([np.array([d[0] for d in done], np.int64), np.array([r[2] for r in rest], np.int64), times])),
                        pa.array(np.concatenate([np.array([d[1] for d in done], float), zeros])),
                        pa.array(np.concatenate([np.array([d[2] for d in done], np.int64), zeros.astype(np.int64)])),
                        pa.array(np.concatenate([score, zeros])),
                    ],
                    ["row", "word", "gram", "times", "log_count", "n_known", "score"],
                )

    return run


def score_documents(documents: DataFrame, held_out, capacity: int = CAPACITY) -> DataFrame:
    """Score all ``documents`` (doc_id, text), learning from those where the condition ``held_out`` is false.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its tokens under smoothed single-word frequencies. Tasks hold the words
    that make up at least one in ``capacity`` of all.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counted = rows.select("text", "held_out").mapInArrow(_counts, COUNTS)
    path = new_run_dir(spark, "ppm-counts")
    counted.groupBy("word", "gram").agg(F.sum("c").alias("c"), F.sum("n").alias("n")).write.parquet(path)
    counted = spark.read.parquet(path)
    vocabulary = counted.where("gram < 0")
    trained, distinct, everything = vocabulary.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.sum("n")).head()
    trained, everything = trained or 0, everything or 0
    frequent = F.col("n") * capacity >= everything
    top = vocabulary.where(frequent).select("word", "c").toArrow()
    counts = top["c"].to_numpy()
    place = {w: i for i, w in enumerate(top["word"].to_pylist())}
    words = spark.sparkContext.broadcast((place, np.log10(counts + 1.0), counts > 0))

    scored = score_grams(counted.where("gram >= 0").select("gram", "c", "n"))
    common = F.col("n") >= _most_frequent(scored)
    top = scored.where(common).select("gram", "score").toArrow()
    by = np.argsort(top["gram"].to_numpy())
    grams = spark.sparkContext.broadcast((top["gram"].to_numpy()[by], top["score"].to_numpy()[by]))

    parts = rows.select("row", "text").mapInArrow(
        _score_documents(words, grams),
        "row long, word binary, gram long, times long, log_count double, n_known long, score double",
    )
    rare = vocabulary.where(~frequent).select("word", "gram", "c", F.lit(0.0).alias("gram_score")).unionByName(
        scored.where(~common).select(F.lit(b"").alias("word"), "gram", F.lit(0).cast("long").alias("c"), F.col("score").alias("gram_score"))
    )
    is_document = F.col("word") == F.lit(b" ")
    times = F.when(is_document, 0).otherwise(F.col("times"))
    sums = (
        parts.join(rare, ["word", "gram"], "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(is_document, F.col("times"))).alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("c") > 0, times).otherwise(0)).alias("n_known"),
            F.sum(F.col("log_count") + times * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("log_count"),
            F.sum(F.col("score") + times * F.coalesce("gram_score", F.lit(0.0))).alias("score"),
        )
    )
    smallest = float(np.log10(trained + distinct + 1))
    return rows.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * F.lit(smallest)).alias("base_score"),
        "score",
    )


def language_model_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """PPM and single-word log probabilities of every document, one document in seven held out of training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
