"""How text filters overlap, and what their order changes.

Each document's failed checks form a bit mask, and documents are counted per
part of the collection and mask, so at most 32 counts describe a part. For a
mask and an order of the filters, the step that removes the document is the
smallest position among the failed filters: a min-plus product of the mask
matrix (0 where a filter fails, beyond the last step where it passes) and the
matrix of filter positions, the inverse permutations. Scattering the counts to
those steps gives every order's removals, and what a filter fails but an
earlier one removed is redundant.

Defined results: a null text is empty; a null source is the part ''; a text
counts as a copy only if a smaller document id holds it, missing ids are larger
than all others, and rows that share the smallest id are all originals; labels
given twice count if either says so; an empty table gives no rows. Columns other
than doc_id, text and source are not read.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.words import words_of
from pitchlog.session import saved

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LAST_ID = 2**63 - 1
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_checks(text: Column) -> Column:
    """Bits of the failed checks that need only the text: few words (A), repetition (B), capitals (C), symbols (D)."""
    words = words_of(text)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    failed = [
        F.size(words) < 50,
        F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 65,
        capitals * 100 > F.length(text).cast("long") * 5,
        F.regexp_like(text, F.lit(r"[#$%&*|]")),
    ]
    bits = [F.when(check, 1 << i).otherwise(0) for i, check in enumerate(failed)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """(orders, steps): all orders of the filters, and for [mask, order] the step that removes such a document.

    Steps count from 0; ``n_filters`` stands for documents that pass everything.
    """
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(2**n_filters)[:, None] >> np.arange(n_filters) & 1
    masks = np.where(fails == 1, 0, n_filters)
    return orders, np.minimum((masks[:, None, :] + positions[None, :, :]).min(axis=2), n_filters)


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its rows (failed, n, good, toxic)."""
    n_filters = len(FILTERS)
    orders, steps = removal_steps(n_filters)
    masks = counts["failed"].to_numpy()

    def lost(weight: str) -> np.ndarray:
        at = np.zeros((len(orders), n_filters + 1), np.int64)
        np.add.at(at, (np.arange(len(orders))[None, :], steps[masks]), counts[weight].to_numpy()[:, None])
        return at[:, :n_filters]

    n, removed = counts["n"].to_numpy(), lost("n")
    fails = masks[:, None] >> np.arange(n_filters) & 1
    failing = (n[:, None] * fails).sum(axis=0)[orders]
    unique = np.array([n[masks == 1 << f].sum() for f in range(n_filters)])[orders]
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n_filters),
            "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
            "kept": (n.sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing - removed).ravel(),
            "unique_fails": unique.ravel(),
            "good_lost": lost("good").ravel(),
            "toxic_lost": lost("toxic").ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with what is kept, removed and redundant there.

    ``documents`` has doc_id, text and source; ``labels`` has doc_id, quality
    and toxic. Texts are read once; only ids, hashes and masks are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    checked = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("place"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_checks(text).alias("failed"),
    )
    checked = saved(checked, "filter-checks")
    firsts = checked.groupBy("digest").agg(F.min("place").alias("place")).withColumn("copy", F.lit(0))
    failed = F.col("failed") + F.coalesce("copy", F.lit(COPY))
    rows = checked.join(firsts, ["digest", "place"], "left").select("doc_id", "part", failed.alias("failed"))
    is_one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long")).alias(name)
    marks = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    counted = rows.select("part", "failed", one.alias("n"), zero.alias("good"), zero.alias("toxic"))
    labelled = rows.join(marks, "doc_id").select("part", "failed", zero.alias("n"), F.col("quality").alias("good"), "toxic")
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    counts = counted.unionByName(labelled).groupBy("part", "failed").agg(*sums)
    return counts.groupBy("part").applyInPandas(_audit_part, AUDIT)


def filter_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """The interaction of five text filters in every order, for each source of documents."""
    return audit_filters(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
